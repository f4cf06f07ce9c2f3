"""DataFrame operators: each takes DataFrame(s) and column names and returns a DataFrame."""
