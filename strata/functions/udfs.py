"""User-defined functions: when and how to leave the JVM.

Built-in functions run inside whole-stage code generation and should be
preferred. These factories show the Python forms for logic the built-ins
cannot express, each handling NULL itself:

- row-at-a-time Python UDFs, also registered for SQL (slowest: one Python
  call per row);
- vectorised pandas UDFs (Series to Series, iterator of batches, Series to
  scalar aggregate), which move Arrow batches;
- table functions per group (``applyInPandas``), per batch
  (``mapInPandas``) and per pair of co-grouped groups.

Each factory defines its Python function inside itself so the function
travels with the task and executors need not import this package.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType


def cube_udf():
    """Row-at-a-time cube of a long; NULL stays NULL."""

    def cube(x):
        return None if x is None else x * x * x

    return F.udf(cube, LongType())


def area_udf():
    """Row-at-a-time product of two longs (an area); NULL if either is NULL."""

    def area(width, height):
        if width is None or height is None:
            return None
        return width * height

    return F.udf(area, LongType())


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register ``cube`` and ``area`` for use in SQL text; returns their names."""
    spark.udf.register("cube", cube_udf())
    spark.udf.register("area", area_udf())
    return ["cube", "area"]


def pandas_cube_udf():
    """Vectorised cube over Arrow batches; NULL stays NULL."""

    def cube(s: pd.Series) -> pd.Series:
        return s * s * s

    return F.pandas_udf(cube, LongType())


def pandas_cube_batches_udf():
    """Iterator form: set-up runs once per task, then each batch is cubed."""

    def cube(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            yield s * s * s

    return F.pandas_udf(cube, LongType())


def pandas_weighted_udf():
    """Iterator of several columns: value times weight per row, as double."""

    def weighted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for value, weight in batches:
            yield value.astype("float64") * weight.astype("float64")

    return F.pandas_udf(weighted, DoubleType())


def pandas_median_udf():
    """Grouped aggregate: the median of the non-NULL values (NULL if none)."""

    def median(s: pd.Series) -> float:
        s = s.dropna()
        return float(s.median()) if len(s) else None

    return F.pandas_udf(median, DoubleType())


def per_group_share(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each row's share of its group's total ``value`` (grouped map with ``applyInPandas``)."""
    out_schema = f"{', '.join(f'{k} {t}' for k, t in df.select(*keys).dtypes)}, {value} double, share double"

    def share(pdf: pd.DataFrame) -> pd.DataFrame:
        total = pdf[value].sum(skipna=True)
        out = pdf[[*keys, value]].copy()
        out[value] = out[value].astype("float64")
        out["share"] = out[value] / total if total else None
        return out

    return df.select(*keys, value).groupBy(*keys).applyInPandas(share, out_schema)


def batch_ratio(df: DataFrame, numerator: str, denominator: str, out: str) -> DataFrame:
    """Adds ``numerator / denominator`` per row, batch by batch with ``mapInPandas``; NULL on zero."""
    schema = f"{', '.join(f'{n} {t}' for n, t in df.dtypes)}, {out} double"

    def ratio(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            den = pdf[denominator].astype("float64").where(pdf[denominator] != 0)
            pdf[out] = pdf[numerator].astype("float64") / den
            yield pdf

    return df.mapInPandas(ratio, schema)


def cogrouped_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Row counts of both sides per key, from ``cogroup(...).applyInPandas``."""
    key_type = dict(left.dtypes)[key]

    def count(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        k = lpdf[key].iloc[0] if len(lpdf) else rpdf[key].iloc[0]
        return pd.DataFrame({key: [k], "left_rows": [len(lpdf)], "right_rows": [len(rpdf)]})

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(
        count, f"{key} {key_type}, left_rows long, right_rows long"
    )


def cube(col: Column) -> Column:
    """The native form of ``cube_udf``, for comparison."""
    return col * col * col
