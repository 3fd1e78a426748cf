"""Business logic that transforms tables into DataFrames without publishing the results."""
