"""Batch jobs for the data lake. Each takes its paths as arguments and returns its output, read back from storage."""
