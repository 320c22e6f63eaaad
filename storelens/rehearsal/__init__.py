"""Fault injection into a retail chain's data, for testing the cleaning logic and its checks."""
