"""Incremental tables that handle late, corrected and replayed data without a full refresh."""
