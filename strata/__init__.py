"""strata: history-keeping analytics on Spark.

Reusable DataFrame operators that turn raw tables and event streams into
historical models (cumulative snapshots, type-2 dimensions, activity date
lists and bitmasks, reduced monthly arrays, lifecycle states, sessions) and
the reports built on them. Every operator is a plain function from
DataFrames to a DataFrame; keys, periods and thresholds are arguments.

Subpackages:

- ``operators``: the composite modelling and analytical operators.
- ``functions``: column-level helpers (tier ladders, text time parsing,
  bit packing, array helpers, example UDFs).
- ``sources``: table schemas, readers, writers and storage layout.
- ``plans``: the jobs over the project tables, one function per job taking
  ``(spark, tables_dir)``.
- ``streaming``: the Structured Streaming sessionization job.
"""

__version__ = "0.1.0"
