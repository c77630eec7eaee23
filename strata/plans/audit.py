"""What the raw tables really hold: keys, values, types and fields.

Parquet tables enforce no primary key, so the constraints the tables are
meant to satisfy are checked as data: rows with a NULL key column, keys
held by more than one row, and keys whose rows disagree in some column.
Types of text columns and fields of JSON messages are likewise found from
the data, before anyone declares a schema for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.json_fields import json_fields
from strata.operators.reports import count_where
from strata.operators.text_types import class_counts, fitting_types, text_columns
from strata.sources.schemas import NATURAL_KEYS, TABLE_SCHEMAS
from strata.sources.storage import run_folder
from strata.sources.tables import read_table


def key_violations(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """One row: ``null_key_rows``, ``repeated_keys`` and ``conflicting_keys`` of ``df`` on ``keys``.

    One aggregation does it all, and only keys, counts and hashes are shuffled:
    the rows of a key disagree if the smallest and largest hash of a whole row
    differ. Two hashes with their own seeds make it certain for any practical
    purpose that different rows are told apart.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    # NULL adds nothing to a hash, so its place is hashed too.
    row = [*df.columns, F.array(*[F.col(c).isNull() for c in df.columns])]
    hashes = {f"_h{seed}": F.xxhash64(F.lit(seed), *row) for seed in (1, 2)}
    per_key = df.select(*keys, *[h.alias(name) for name, h in hashes.items()]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        reduce(lambda a, b: a | b, [F.min(h) != F.max(h) for h in hashes]).alias("_differ"),
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum(F.when(null_key, F.col("_rows"))), F.lit(0)).cast("long").alias("null_key_rows"),
        count_where(~null_key & (F.col("_rows") > 1)).alias("repeated_keys"),
        count_where(~null_key & F.col("_differ")).alias("conflicting_keys"),
    )


def table_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key audit of every raw table with a natural key, one row per table."""
    parts = [
        key_violations(read_table(spark, tables_dir, name), keys, name) for name, keys in NATURAL_KEYS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# Allowed values of enumerated columns in the raw tables.
VALUE_DOMAINS = {
    "games": {"game_status_text": ["Final", "PPD"], "home_team_wins": [0, 1]},
    "game_details": {"start_position": ["F", "C", "G"]},
    "match_details": {"team_id": [0, 1], "did_win": [0, 1]},
    "fire_calls": {"Priority": ["1", "2", "3", "A", "B", "C", "E", "I"]},
}


def domain_violations(df: DataFrame, table_name: str, domains: dict[str, list]) -> DataFrame:
    """Per enumerated column: non-NULL values checked and how many fall outside the allowed set.

    One aggregation over the table computes every column's counts at once.
    """
    aggs = []
    for col, allowed in domains.items():
        c = F.col(col)
        aggs.append(F.count(c).alias(f"{col}__checked"))
        aggs.append(count_where(c.isNotNull() & ~c.isin(allowed)).alias(f"{col}__outside"))
    totals = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(col).alias("column_name"),
            F.col(f"{col}__checked").alias("checked_rows"),
            F.col(f"{col}__outside").alias("outside_domain"),
        )
        for col in domains
    ]
    return totals.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*rows)))


def value_domain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enumerated columns of the raw tables checked against their allowed values, one row per column."""
    parts = [
        domain_violations(read_table(spark, tables_dir, name), name, domains)
        for name, domains in VALUE_DOMAINS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# The raw tables whose text columns are checked.
TYPED_TABLES = [name for name in TABLE_SCHEMAS if name != "orders"]


def event_message_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of the web-event topic's JSON messages, their types and the share of messages with each."""
    folder = run_folder(spark, "event_message_fields")
    json_fields(read_table(spark, tables_dir, "event_messages"), "value").write.parquet(folder)
    fields = spark.read.parquet(folder)
    readable = fields.where(F.size("path") == 0).agg(F.max("messages")).first()[0]
    share = F.col("messages") / F.lit(readable).cast("double")
    return fields.where(F.size("path") > 0).select("path", "types", "messages", share.alias("share"))


def text_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The real type that each text column of the raw tables could take, and the values in its way."""
    tables = {name: read_table(spark, tables_dir, name) for name in TYPED_TABLES}
    columns = [(name, column) for name, df in tables.items() for column in text_columns(df)]
    counts = reduce(lambda a, b: a.unionByName(b), [class_counts(df, name) for name, df in tables.items() if text_columns(df)])
    return fitting_types(spark.createDataFrame(columns, "table_name string, column_name string"), counts)


def _audit_sql(name: str, keys: Sequence[str]) -> str:
    k = ", ".join(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    any_null = " OR ".join(f"{c} IS NULL" for c in keys)
    return (
        f"SELECT '{name}' AS table_name, "
        f"(SELECT count(*) FROM {name} WHERE {any_null}) AS null_key_rows, "
        f"(SELECT count(*) FROM (SELECT {k} FROM {name} WHERE {not_null} GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys, "
        f"(SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {name} WHERE {not_null}) "
        f"GROUP BY {k} HAVING count(*) > 1)) AS conflicting_keys"
    )


# Reference SQL (DuckDB) for the key audit: one subquery per measure and table.
TABLE_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(n, k) for n, k in NATURAL_KEYS.items())


def _domain_sql(name: str, col: str, allowed: list) -> str:
    values = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in allowed)
    return (
        f"SELECT '{name}' AS table_name, '{col}' AS column_name, count({col}) AS checked_rows, "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({values})) AS outside_domain FROM {name}"
    )


# Reference SQL (DuckDB) for the value-domain audit.
VALUE_DOMAIN_AUDIT_SQL = "\nUNION ALL\n".join(
    _domain_sql(n, c, a) for n, cols in VALUE_DOMAINS.items() for c, a in cols.items()
)

# Reference SQL (DuckDB) for the types of text columns. Values are tried against each type on its own.
_TYPE_TESTS = {
    "BOOLEAN": "v IN ('true', 'false')",
    "INT": r"CAST(TRY_CAST(v AS INT) AS VARCHAR) = v AND regexp_full_match(v, '-?[0-9]+')",
    "BIGINT": r"CAST(TRY_CAST(v AS BIGINT) AS VARCHAR) = v AND regexp_full_match(v, '-?[0-9]+')",
    **{
        f"DECIMAL(38,{s})": f"CAST(TRY_CAST(v AS DECIMAL(38,{s})) AS VARCHAR) = v AND regexp_full_match(v, '-?[0-9.]+')"
        for s in range(39)
    },
    "DATE yyyy-MM-dd": "strftime(try_strptime(v, '%Y-%m-%d'), '%Y-%m-%d') = v",
    "DATE MM/dd/yyyy": "strftime(try_strptime(v, '%m/%d/%Y'), '%m/%d/%Y') = v",
    "TIMESTAMP yyyy-MM-ddTHH:mm:ss.SSSZ": "strftime(try_strptime(v, '%Y-%m-%dT%H:%M:%S.%gZ'), '%Y-%m-%dT%H:%M:%S.%gZ') = v",
    "TIMESTAMP MM/dd/yyyy hh:mm:ss AM/PM": "strftime(try_strptime(v, '%m/%d/%Y %I:%M:%S %p'), '%m/%d/%Y %I:%M:%S %p') = v",
    "STRING": "true",
}


def _column_types_sql(table: str, column: str) -> str:
    fits = ", ".join(f"count(*) FILTER (WHERE {test}) AS f{i}" for i, test in enumerate(_TYPE_TESTS.values()))
    rows = ", ".join(f"({i}, '{name}', f{i})" for i, name in enumerate(_TYPE_TESTS))
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
  CASE WHEN n > 0 THEN (SELECT arg_min(t, i) FROM (VALUES {rows}) x(i, t, f) WHERE f = n) END AS lossless_type,
  CASE WHEN n > 0 THEN coalesce((SELECT t FROM (VALUES {rows}) x(i, t, f) WHERE t <> 'STRING' AND f * 2 > n ORDER BY f DESC, i LIMIT 1), 'STRING') END AS main_type,
  coalesce(n - (SELECT max(f) FROM (VALUES {rows}) x(i, t, f) WHERE t <> 'STRING' AND f * 2 > n), 0) AS misfits
FROM (SELECT count(*) AS n, {fits} FROM (SELECT "{column}" AS v FROM {table} WHERE "{column}" IS NOT NULL))"""


TEXT_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    _column_types_sql(table, part.split()[0])
    for table in TYPED_TABLES
    for part in TABLE_SCHEMAS[table].replace("(20,0)", "").split(", ")
    if part.split()[1] == "STRING"
)
