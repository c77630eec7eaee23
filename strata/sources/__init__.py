"""Table schemas, readers and writers, period-by-period loads, storage folders and checked joins."""
