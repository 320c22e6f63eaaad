"""Models of traffic, conversion and counter faults.

Each model is fitted with a few passes of distributed aggregation. Only a fixed number of
coefficients is collected to the driver; per-store and per-format parameters stay in DataFrames.
"""
