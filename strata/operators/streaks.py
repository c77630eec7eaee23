"""Rolling windows and streaks over each entity's ordered history.

Both operators window over one entity's rows only (partitioned by the
entity), so the work per task is bounded by the longest single history,
never by the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    n: int,
    out: str = "best",
) -> DataFrame:
    """Per key, the largest sum of ``value`` over any ``n`` consecutive rows.

    Each row's frame is that row and up to ``n - 1`` rows before it, so the
    short frames at the start of a history count too.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - n, Window.currentRow)
    rolled = df.withColumn("_rolling", F.sum(value).over(w))
    return rolled.groupBy(*keys).agg(F.max("_rolling").cast("long").alias(out))


def longest_streak(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    passes: Column,
    out: str = "longest_streak",
) -> DataFrame:
    """Per key, the longest run of consecutive rows for which ``passes`` is true.

    NULL counts as failing. A key with no passing row gets 0. Each failing
    row starts a new streak id (a running count of failures); the passing
    rows of one id form one streak.
    """
    flag = F.coalesce(passes, F.lit(False)).cast("int")
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = df.select(*keys, *[o for o in order if isinstance(o, str) and o not in keys], flag.alias("_pass"))
    marked = marked.withColumn("_streak", F.sum(1 - F.col("_pass")).over(w))
    streaks = marked.groupBy(*keys, "_streak").agg(F.sum("_pass").alias("_len"))
    return streaks.groupBy(*keys).agg(F.max("_len").cast("int").alias(out))
