"""Batch jobs that write tables: the full refresh stages, exports and the trusted table."""
