"""Retail analytics on Spark for measuring in-store visitor-to-buyer conversion."""

__version__ = "0.1.0"
