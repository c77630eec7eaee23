"""Fact compaction: dimension cleanup, activity date lists, bitmasks and reduced monthly arrays.

Date lists keep, per key, the days it was active (newest first) and are
advanced one day at a time from the previous day's rows and that day's
activity. Bitmasks fold a date list into one integer without exploding it.
Reduced monthly arrays hold one element per day of the month for each
metric; a day's load sets its own position, so a rerun replaces the day
instead of counting it twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row first in ``order`` (each ascending, NULLs last).

    Computed as a ``min`` over a struct that puts a NULL flag before each
    order column, so it is an ordinary aggregation with partial combining on
    the map side; a key with very many rows never has to be sorted in one
    task. Columns not in ``keys`` or ``order`` are carried along in the struct.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    parts = []
    for c in order:
        parts.append(F.col(c).isNull().alias(f"_null_{c}"))
        parts.append(F.col(c).alias(c))
    parts += [F.col(c).alias(c) for c in rest]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def datelist_step(
    prev: DataFrame,
    active_keys: DataFrame,
    keys: Sequence[str],
    day: dt.date,
    list_col: str,
    date_col: str = "date",
    nullable: Sequence[str] | None = None,
    distinct_active: bool = False,
) -> DataFrame:
    """Advance a date-list table from ``day - 1`` to ``day``.

    ``prev`` holds (keys, list) as of the previous day; ``active_keys`` the
    keys active on ``day``. Keys are matched null-safely on the whole key, so
    one key never inherits another's dates. Active keys get ``day``
    prepended; idle keys keep their list; new keys start a one-day list.
    ``nullable`` names the key columns that may be NULL (default: all).
    Pass ``distinct_active=True`` when ``active_keys`` holds each key once:
    no deduplicating shuffle is then added, and a ``prev`` stored bucketed on
    the key is joined without being shuffled.
    """
    p = prev.select(*keys, list_col).alias("_p")
    t = active_keys.select(*keys)
    if not distinct_active:
        t = t.distinct()
    t = t.withColumn("_active", F.lit(True)).alias("_t")
    # Join and projection as SQL expression text: a daily load builds its plan
    # with a few calls into the JVM.
    nullable = keys if nullable is None else nullable
    on = " AND ".join(f"_p.`{k}` {'<=>' if k in nullable else '='} _t.`{k}`" for k in keys)
    j = p.join(t, F.expr(on), "full")
    d = f"DATE'{day.isoformat()}'"
    old = f"_p.`{list_col}`"
    new_list = (
        f"CASE WHEN _t._active THEN concat(array({d}), coalesce({old}, CAST(array() AS ARRAY<DATE>))) "
        f"ELSE {old} END AS `{list_col}`"
    )
    return j.selectExpr(
        *[f"coalesce(_p.`{k}`, _t.`{k}`) AS `{k}`" for k in keys],
        new_list,
        f"{d} AS `{date_col}`",
    )


def datelist_as_of(
    activity: DataFrame,
    keys: Sequence[str],
    date_col: str,
    as_of: dt.date,
    list_col: str,
) -> DataFrame:
    """The date list of every key as of one day, in one aggregation (newest first, each date once).

    Equals the row for ``as_of`` of a table advanced day by day with
    ``datelist_step``. Each key's list holds at most one entry per day.
    """
    a = activity.where(F.col(date_col) <= F.lit(as_of).cast("date"))
    return a.groupBy(*keys).agg(F.sort_array(F.collect_set(date_col), asc=False).alias(list_col))


def datelist_bitmask(
    dates: Column,
    as_of: dt.date,
    width: int = 32,
    include_as_of: bool = True,
) -> Column:
    """Pack a date list into an integer: a date ``a`` days before ``as_of`` sets bit ``width - 1 - a``.

    The as-of day is the highest bit and dates ``0 .. width - 1`` days old
    count. With ``include_as_of=False`` the as-of day is left out and a date
    ``a`` days old sets bit ``width - a``. Repeated dates count once.
    """
    top = width - 1 if include_as_of else width
    lo = 0 if include_as_of else 1
    ref = F.lit(as_of).cast("date")
    in_range = F.filter(
        F.array_distinct(dates),
        lambda d: F.datediff(ref, d).between(lo, top),
    )
    return F.aggregate(
        in_range,
        F.lit(0).cast("long"),
        lambda acc, d: acc + F.pow(F.lit(2), F.lit(top) - F.datediff(ref, d)).cast("long"),
    )


def bits_text(mask: Column, width: int = 32) -> Column:
    """An integer mask as a ``width``-character binary string, left-padded with zeros."""
    return F.lpad(F.bin(mask), width, "0")


def days_in_month(month_start: dt.date) -> int:
    nxt = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return (nxt - month_start).days


def reduced_month_step(
    prev: DataFrame,
    day_metrics: DataFrame,
    keys: Sequence[str],
    day: dt.date,
    metrics: Sequence[str],
    month_col: str = "month_start",
) -> DataFrame:
    """Rows of a reduced monthly table changed by one day's metrics.

    ``prev`` is the month's table before the load, ``day_metrics`` one row
    per key with the day's metric values. Each returned row is a key active
    on ``day`` with its arrays (new keys start from zeros) and the day's
    position set; upsert them into ``prev`` by (month, keys).
    """
    month_start = day.replace(day=1)
    n = days_in_month(month_start)
    m = f"DATE'{month_start.isoformat()}'"
    p = prev.where(F.expr(f"`{month_col}` = {m}")).alias("_p")
    t = day_metrics.alias("_t")
    on = " AND ".join(f"_t.`{k}` <=> _p.`{k}`" for k in keys)
    j = t.join(p, F.expr(on), "left")
    # SQL expression text keeps the daily plan to a few calls into the JVM.
    zeros = f"array_repeat(CAST(0 AS BIGINT), {n})"
    position = day.day - 1
    return j.selectExpr(
        f"{m} AS `{month_col}`",
        *[f"_t.`{k}` AS `{k}`" for k in keys],
        *[
            f"transform(coalesce(_p.`{c}`, {zeros}), (x, i) -> IF(i = {position}, CAST(_t.`{c}` AS BIGINT), x)) AS `{c}`"
            for c in metrics
        ],
    )


def reduced_month_backfill(
    daily: DataFrame,
    keys: Sequence[str],
    day_col: str,
    metrics: Sequence[str],
    month_start: dt.date,
    month_col: str = "month_start",
) -> DataFrame:
    """A whole month of a reduced table in one aggregation from per-day metric rows.

    ``daily`` holds one row per key and day. Quiet days are 0. Equals the
    result of loading the month day by day with ``reduced_month_step``.
    """
    n = days_in_month(month_start)
    m = F.lit(month_start).cast("date")
    d = daily.where(F.trunc(F.col(day_col), "month") == m)
    grouped = d.groupBy(*keys).agg(
        *[
            F.map_from_entries(F.collect_list(F.struct(F.dayofmonth(day_col), F.col(c).cast("long")))).alias(c)
            for c in metrics
        ]
    )
    days = F.sequence(F.lit(1), F.lit(n))

    def dense(by_day: Column) -> Column:
        return F.transform(days, lambda i: F.coalesce(F.try_element_at(by_day, i), F.lit(0).cast("long")))

    return grouped.select(m.alias(month_col), *keys, *[dense(F.col(c)).alias(c) for c in metrics])
