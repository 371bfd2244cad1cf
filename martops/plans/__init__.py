"""Query plans: each function takes (spark, folder) and returns the result DataFrame."""
