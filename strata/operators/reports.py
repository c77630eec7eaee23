"""Report operators: counts, profiles, rankings and top-k.

All of them are single aggregations (partial aggregation on the map side,
one shuffle on the grouping keys) or a window over pre-aggregated rows, so
a hot key is combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(
    df: DataFrame,
    cols: Sequence[str | Column],
    count_name: str = "count",
    descending: bool = True,
) -> DataFrame:
    """Row count per value of ``cols`` (NULL forms its own group), most frequent first."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    order = F.col(count_name).desc() if descending else F.col(count_name).asc()
    return counts.orderBy(order)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; give a total order so ties are decided."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    n: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows whose ``measure`` is among the ``n`` highest distinct values of their group.

    Equal values share a rank with no gaps (dense rank), so ties are kept.
    The input should already be aggregated to one row per item, which keeps
    each group's window small.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    ranked = df.withColumn(rank_name, F.dense_rank().over(w))
    return ranked.where(F.col(rank_name) <= n)


def count_where(cond: Column) -> Column:
    """Number of rows meeting ``cond`` (NULL counts as not met), as BIGINT."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def period_counts(
    df: DataFrame,
    date_col: str,
    grain: str,
    year: int | None = None,
    count_name: str = "count",
) -> DataFrame:
    """Rows per month or ISO week, optionally of one calendar year, busiest first.

    ISO weeks are paired with the calendar year of the date, so the last days
    of December can fall in week 1 of that year.
    """
    d = F.col(date_col)
    rows = df.where(d.isNotNull())
    if year is not None:
        rows = rows.where(F.year(d) == year)
    if grain == "month":
        part = F.month(d)
    elif grain == "week":
        part = F.weekofyear(d)
    else:
        raise ValueError("grain must be 'month' or 'week'")
    return value_counts(rows, [F.year(d).alias("year"), part.alias(grain)], count_name)
