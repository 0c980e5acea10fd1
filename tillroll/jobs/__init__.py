"""Batch jobs that read a source, write tables, and return a report of what was written."""
