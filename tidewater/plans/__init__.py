"""Ready-made queries over a folder of Parquet tables, one function per query."""
