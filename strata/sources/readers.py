"""Reading text formats with explicit schemas and a quarantine for malformed rows.

Inference scans the data and guesses types (an ``MMddHHmm`` code becomes an
integer and loses its leading zero), so every reader here takes a schema.
Malformed lines are kept, unchanged, in a separate quarantine frame rather
than silently turned into NULLs or failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import run_folder

CORRUPT = "_corrupt_record"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    header: bool = True,
    sep: str = ",",
    date_format: str | None = None,
    staging: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV or other delimited text with ``schema``: (good rows, malformed rows).

    ``path`` may be a file, a folder or a glob. Rows that do not fit the
    schema are kept in PERMISSIVE mode and returned as the quarantine, with
    their raw text in ``_corrupt_record``. The parsed rows are stored once in
    ``staging`` (a new run folder by default) and both outputs read from it.
    """
    reader = (
        spark.read.schema(f"{schema}, {CORRUPT} STRING")
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    if date_format:
        reader = reader.option("dateFormat", date_format)
    rows = reader.csv(path)
    return _split_corrupt(rows, staging)


def _split_corrupt(rows: DataFrame, staging: str | None) -> tuple[DataFrame, DataFrame]:
    # The parse is stored once before splitting: Spark refuses scans of raw text
    # whose only referenced column is the corrupt-record column (a filter on it
    # followed by a count), and the stored copy lets both outputs share one parse.
    folder = staging or run_folder(rows.sparkSession, "parsed_text")
    rows.write.mode("errorifexists").parquet(folder)
    parsed = rows.sparkSession.read.parquet(folder)
    good = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = parsed.where(F.col(CORRUPT).isNotNull())
    return good, bad


def read_json_lines(
    spark: SparkSession, path: str, schema: str, staging: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read line-delimited JSON with ``schema``: (good rows, malformed rows with their raw text)."""
    rows = (
        spark.read.schema(f"{schema}, {CORRUPT} STRING")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )
    return _split_corrupt(rows, staging)


def write_and_read(df: DataFrame, path: str, fmt: str) -> DataFrame:
    """Write ``df`` in ``fmt`` (parquet, orc, json, csv) and read it back with its own schema.

    Text formats lose types, so the original schema is applied on the way back.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write one string column as plain text lines and read them back as ``value``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)
    return df.sparkSession.read.text(path)


def date_spine(spark: SparkSession, first: dt.date, last: dt.date, name: str = "day") -> DataFrame:
    """One row per day from ``first`` to ``last``, both included."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))
