"""Writing tables: partition overwrite, insert-overwrite, bucketed and sorted layouts.

Parquet tables have no MERGE and no primary key, so upserts are written as a
new version (anti-join plus union) and period loads overwrite only their own
partition. Jobs continue from what they stored (a table or a path read
back), which cuts the lineage of the written plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], gather: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    A rerun of one period therefore replaces that period and leaves the rest alone.
    Rows are gathered by partition first, so that a partition gets a few files
    and not one per task; large partitions are still split. Rows of only a few
    partitions can do without this shuffle (``gather=False``).
    """
    (
        (df.hint("rebalance", *partition_cols) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partition(
    spark: SparkSession, path: str, schema: str, column: str, value: object, value_sql: str
) -> DataFrame:
    """Read the single partition ``column=value`` of a partitioned Parquet table.

    The partition folder is read directly, so a job may read period p-1 of a
    table while it writes period p of the same table. ``value_sql`` is the
    SQL literal for the partition value (for example ``DATE'2023-01-05'``).
    """
    return spark.read.schema(schema).parquet(f"{path}/{column}={value}").withColumn(
        column, F.expr(value_sql)
    )


def read_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A table that a job has written; without rows if there was nothing to write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def save_table(
    df: DataFrame,
    table: str,
    path: str,
    partition_cols: Sequence[str] = (),
    database: str | None = None,
) -> str:
    """Register ``df`` as an external catalog table stored at ``path``.

    A table stored at the same place before is replaced.
    """
    spark = df.sparkSession
    name = f"`{database}`.`{table}`" if database else f"`{table}`"
    if database:
        _ensure_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.saveAsTable(name)
    return name


def insert_overwrite(df: DataFrame, table: str) -> DataFrame:
    """Replace a catalog table's rows with ``df``, matching columns by position."""
    target_cols = df.sparkSession.table(table).columns
    if len(target_cols) != len(df.columns):
        raise ValueError(
            f"{table} has {len(target_cols)} columns, the input has {len(df.columns)}"
        )
    df.write.insertInto(table, overwrite=True)
    return df.sparkSession.table(table)


def insert_append(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to a catalog table, matching columns by position; returns the table."""
    target_cols = df.sparkSession.table(table).columns
    if len(target_cols) != len(df.columns):
        raise ValueError(
            f"{table} has {len(target_cols)} columns, the input has {len(df.columns)}"
        )
    df.write.insertInto(table, overwrite=False)
    return df.sparkSession.table(table)


def create_empty_table(
    spark: SparkSession, table: str, schema: str, path: str, database: str | None = None
) -> str:
    """Create an external Parquet table with a fixed schema and no rows; returns its name."""
    name = f"`{database}`.`{table}`" if database else f"`{table}`"
    if database:
        _ensure_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet LOCATION '{path}'")
    return name


def bucketed_table(
    df: DataFrame,
    table: str,
    key: str,
    path: str,
    buckets: int = 16,
    database: str | None = None,
) -> DataFrame:
    """Store ``df`` hash-bucketed and sorted on ``key`` so joins on it need no shuffle.

    The data is first repartitioned on the key into as many partitions as
    buckets, so each task writes one file per bucket instead of one per
    bucket per input split.
    """
    spark = df.sparkSession
    name = f"`{database}`.`{table}`" if database else f"`{table}`"
    if database:
        _ensure_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(name)
    )
    return spark.table(name)


def sorted_write(df: DataFrame, path: str, partitions: int, sort_cols: Sequence[str | Column]) -> None:
    """Write ``partitions`` files clustered and sorted by ``sort_cols``.

    Range partitioning puts each range of the sort key in one file and the
    local sort orders it, so equal values sit together and run-length and
    dictionary encodings compress them far better than an unordered layout.
    """
    (
        df.repartitionByRange(partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .write.mode("overwrite")
        .parquet(path)
    )


def stored_size(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files and their total bytes under ``path``, from file metadata."""
    return (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"))
        .distinct()
        .agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``target`` whose key is not among them.

    Keys are compared null-safely. The result is meant to be written as a new
    version; the job never overwrites the version it is reading.
    """
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = target.join(updates, cond, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
