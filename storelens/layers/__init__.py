"""Transformations from raw feeds to the Bronze, Silver and Gold layers. Nothing is persisted here."""
