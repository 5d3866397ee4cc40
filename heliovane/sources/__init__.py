"""Data lake I/O: layout, tables, raw files and scratch space."""
