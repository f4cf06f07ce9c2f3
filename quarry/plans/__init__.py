"""Jobs over the stored tables: each function takes (spark, root folder) and returns a DataFrame."""
