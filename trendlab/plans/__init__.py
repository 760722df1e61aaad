"""The jobs: one function of (spark, tables_dir) per query, each returning a DataFrame."""
