"""Column-level helpers: class ladders, tolerant time and duration parsing, and UDF forms."""
