"""Reading and writing tables: Parquet inputs, source-shaped CSV, published
result sets, the typed warehouse table and once-only delivery batches."""
