"""Gap sessions over event streams and tables.

A session is a run of events of one key where each event follows the
previous one by at most the gap (an event exactly one gap later stays in
the session). The batch form splits each key's timeline into time buckets
and sessionizes the buckets in parallel, then stitches sessions that touch
across a bucket edge, so one very busy key is spread over many tasks. The
stream form uses Spark's ``session_window`` with an event-time watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _gap_seconds(gap: str) -> int:
    amount, unit = gap.split()
    factor = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(amount) * factor


def gap_sessions(
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap: str = "5 minutes",
    count_of: Column | None = None,
    bucket: str = "hour",
) -> DataFrame:
    """Sessions per key: ``session_start``, ``session_end`` (first and last event) and ``event_count``.

    ``count_of`` is the expression counted per session (default: all rows).
    ``bucket`` is the ``date_trunc`` unit that splits each key's timeline for
    the parallel first phase. Events with a NULL time are ignored.
    """
    gap_s = _gap_seconds(gap)
    counted = F.lit(1) if count_of is None else count_of
    e = events.where(F.col(ts).isNotNull()).select(*keys, F.col(ts).alias("_ts"), counted.alias("_c"))
    # Phase 1: sessions inside each (key, time bucket); buckets of one key run in parallel.
    bucketed = e.withColumn("_bucket", F.date_trunc(bucket, "_ts"))
    partial = bucketed.groupBy(*keys, "_bucket", F.session_window("_ts", gap).alias("_sw")).agg(
        F.min("_ts").alias("_start"), F.max("_ts").alias("_last"), F.count("_c").alias("_n")
    )
    # Phase 2: stitch the partial sessions of a key whose gap is within the limit.
    w = Window.partitionBy(*keys).orderBy("_start", "_last")
    prev_last = F.max("_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap_to_prev = F.unix_micros("_start") - F.unix_micros(prev_last)
    new_session = F.when(prev_last.isNull() | (gap_to_prev > gap_s * 1_000_000), 1).otherwise(0)
    numbered = partial.withColumn("_new", new_session).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").cast("long").alias("event_count"),
    ).drop("_sid")


def session_counts(events: DataFrame, keys: Sequence[str], ts: str, gap: str, count_of: Column) -> DataFrame:
    """Gap sessions with Spark's ``session_window``; works on streaming and batch frames.

    Output: keys, ``session_time`` (earliest event), ``event_count``.
    """
    grouped = events.groupBy(*keys, F.session_window(ts, gap).alias("_sw")).agg(
        F.count(count_of).alias("event_count")
    )
    return grouped.select(*keys, F.col("_sw.start").alias("session_time"), "event_count")
