"""Maintenance of an existing lake: reporting, migration, correction and compaction."""
