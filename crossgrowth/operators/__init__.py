"""Table-level operators of the report, each a DataFrame -> DataFrame function."""
