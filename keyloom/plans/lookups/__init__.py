"""Batch lookup jobs that resolve a table of requests against the stores."""
