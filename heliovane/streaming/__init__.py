"""Structured Streaming jobs for the lake.

These jobs don't use watermarks: readings can arrive days late or be future-dated by clock skew, and none
may be dropped. Each job keeps its state in its output table to avoid unbounded state store growth.
"""
