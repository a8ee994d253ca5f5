"""Query plans: each function takes DataFrames and returns the result DataFrame."""
