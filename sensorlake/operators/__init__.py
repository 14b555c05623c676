"""Table-in, table-out operators. Each takes and returns DataFrames and adds
no action; callers compose them with ``DataFrame.transform`` or directly."""
