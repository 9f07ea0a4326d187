"""Named jobs, each a function of (spark, data folder) returning a DataFrame, with DuckDB statements in sql/."""
