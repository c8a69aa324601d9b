"""Report and table operators: pure functions from DataFrames to a DataFrame."""
