"""Reports on the warehouse tables. Each report takes DataFrames and returns a DataFrame."""
