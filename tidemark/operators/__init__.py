"""Table-level operators: DataFrames in, DataFrames out, all streams at once."""
