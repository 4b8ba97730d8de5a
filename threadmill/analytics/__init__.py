"""Reports on raw and cleaned records. Each report takes DataFrames and returns a DataFrame."""
