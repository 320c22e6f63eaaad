"""Structured Streaming jobs that update tables incrementally as files arrive.

A job's ``writers`` can be started with any trigger and checkpoint their progress in its lake.
"""
