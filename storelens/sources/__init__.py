"""I/O for feeds, CSV directories, lake tables and scratch storage."""
