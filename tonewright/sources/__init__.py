"""I/O for text files, Parquet tables, CSV reports and scratch directories."""
