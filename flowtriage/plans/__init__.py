"""Jobs: each function takes (spark, base folder) and returns a DataFrame."""
