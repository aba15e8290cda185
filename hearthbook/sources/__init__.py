"""Table readers and writers for Parquet directories, delimited files, databases and versioned outputs."""
