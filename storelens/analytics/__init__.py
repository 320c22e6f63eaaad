"""Business analytics for footfall, conversion and revenue."""
