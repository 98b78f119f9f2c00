"""Jobs: each reads a data folder's tables and returns a result DataFrame."""
