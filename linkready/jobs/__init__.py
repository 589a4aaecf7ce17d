"""Batch jobs that write files or maintain persisted tables."""
