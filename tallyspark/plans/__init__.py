"""Query plans: each function maps DataFrames to a result DataFrame."""
