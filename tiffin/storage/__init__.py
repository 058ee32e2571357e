"""Table definitions, Parquet storage, and incremental load cursors."""
