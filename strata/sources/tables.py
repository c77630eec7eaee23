"""Reading the raw tables.

A tables folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reads carry the explicit schema so that column pruning
and filter pushdown reach the Parquet scan and the types never drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (inferred if none is declared)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
