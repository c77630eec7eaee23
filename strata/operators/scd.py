"""Type-2 slowly changing dimensions.

A type-2 history holds one row per entity and run of equal tracked values,
with inclusive integer bounds ``[start, end]`` and the period it is valid as
of. Values are compared null-safely, so a change to or from NULL starts a
new run.

Three builders are offered:

- ``scd2_from_activity`` works from sparse activity facts (one row per
  entity and active period). Idle periods carry the last active values with
  the activity flag off. It never densifies entity x period, so its cost is
  proportional to the facts, not to entities times periods.
- ``scd2_backfill`` collapses a dense snapshot table (one row per entity and
  period) into runs.
- ``scd2_increment`` advances a history by one period from its open rows
  and that period's snapshot, without rereading older periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(prev: Sequence[Column], cur: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for p, c in zip(prev, cur):
        cond = cond & p.eqNullSafe(c)
    return cond


def _collapse_runs(
    segments: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    start: str,
    end: str,
) -> DataFrame:
    """Merge consecutive segments of one key whose values are equal and whose bounds touch."""
    w = Window.partitionBy(*keys).orderBy(start)
    prev_vals = [F.lag(v).over(w) for v in values]
    prev_end = F.lag(end).over(w)
    continues = prev_end.isNotNull() & (prev_end + 1 == F.col(start)) & _same(
        prev_vals, [F.col(v) for v in values]
    )
    flagged = segments.withColumn("_new_run", F.when(continues, 0).otherwise(1))
    numbered = flagged.withColumn(
        "_run",
        F.sum("_new_run").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    # Values are constant within a run, so they join the grouping keys (a plain hash aggregate).
    return numbered.groupBy(*keys, "_run", *values).agg(
        F.min(start).alias(start),
        F.max(end).alias(end),
    ).drop("_run")


def scd2_from_activity(
    facts: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    as_of: int,
    active_col: str = "is_active",
    start_col: str = "start",
    end_col: str = "end",
    as_of_col: str = "as_of",
) -> DataFrame:
    """Type-2 history from activity facts, valid as of period ``as_of``.

    ``facts`` has one row per key and active period with the tracked values
    of that period. Every period from an entity's first active period through
    ``as_of`` is covered: an active period has its own values and
    ``active_col`` true; an idle period keeps the values of the latest active
    period and ``active_col`` false. Consecutive periods with equal values
    and flag form one run.
    """
    w = Window.partitionBy(*keys).orderBy(period)
    f = facts.where(F.col(period) <= as_of).select(*keys, period, *tracked)
    nxt = F.coalesce(F.lead(period).over(w), F.lit(as_of + 1))
    with_next = f.withColumn("_next", nxt)
    p = F.col(period)
    vals = [F.col(t).alias(t) for t in tracked]
    active_seg = F.struct(*vals, F.lit(True).alias(active_col), p.alias(start_col), p.alias(end_col))
    idle_seg = F.struct(
        *vals,
        F.lit(False).alias(active_col),
        (p + 1).alias(start_col),
        (F.col("_next") - 1).alias(end_col),
    )
    segs = F.when(F.col("_next") > p + 1, F.array(active_seg, idle_seg)).otherwise(F.array(active_seg))
    segments = with_next.select(*keys, F.inline(segs))
    runs = _collapse_runs(segments, keys, [*tracked, active_col], start_col, end_col)
    return runs.select(
        *keys,
        *tracked,
        active_col,
        F.col(start_col).cast("int").alias(start_col),
        F.col(end_col).cast("int").alias(end_col),
        F.lit(as_of).cast("int").alias(as_of_col),
    )


def scd2_backfill(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    as_of: int,
    start_col: str = "start",
    end_col: str = "end",
    as_of_col: str = "as_of",
    break_on_gap: bool = False,
) -> DataFrame:
    """Collapse a snapshot table (one row per key and period) into type-2 runs.

    By default a missing period does not end a run; with ``break_on_gap`` it does.
    """
    s = snapshots.where(F.col(period) <= as_of).select(
        *keys, *tracked, F.col(period).alias(start_col), F.col(period).alias(end_col)
    )
    if not break_on_gap:
        # Stretch each row to just before the key's next snapshot so gaps join runs.
        w = Window.partitionBy(*keys).orderBy(start_col)
        s = s.withColumn(
            end_col, F.coalesce(F.lead(start_col).over(w) - 1, F.col(end_col))
        )
    runs = _collapse_runs(s, keys, tracked, start_col, end_col)
    return runs.select(
        *keys,
        *tracked,
        F.col(start_col).cast("int").alias(start_col),
        F.col(end_col).cast("int").alias(end_col),
        F.lit(as_of).cast("int").alias(as_of_col),
    )


def scd2_increment(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    period: int,
    start_col: str = "start",
    end_col: str = "end",
    as_of_col: str = "as_of",
    carry: Sequence[str] = (),
    active_col: str | None = None,
) -> DataFrame:
    """Advance a type-2 history valid as of ``period - 1`` to ``period``.

    ``snapshot`` holds one row per key for ``period`` with the tracked
    values. Closed rows are kept; an open row (end = period - 1) with equal
    values (NULL equals NULL) is extended; a changed one stays closed and a
    new ``[period, period]`` row opens; new keys open a row; keys absent from
    the snapshot keep their row unextended. Every row is restamped as of
    ``period``. Only the open rows take part in the join.

    ``carry`` names descriptive columns (not tracked) that new rows take from
    the snapshot and old rows keep.

    With ``active_col`` (one of ``tracked``), ``snapshot`` holds only the keys
    active in ``period``: an absent key goes on with its last values and the
    flag off.
    """
    prev = period - 1
    hist_cols = [*keys, *carry, *tracked, start_col, end_col]
    h = history.select(*hist_cols)
    closed = h.where(F.col(end_col) < prev)
    open_rows = h.where(F.col(end_col) >= prev)

    o = open_rows.select(
        *keys, F.struct(*[F.col(c) for c in hist_cols if c not in keys]).alias("_old")
    )
    n = snapshot.select(*keys, F.struct(*[F.col(c) for c in [*carry, *tracked]]).alias("_new"))
    joined = o.join(n, on=list(keys), how="full")
    if active_col is not None:
        idle = F.struct(
            *[(F.lit(False) if c == active_col else F.col(f"_old.{c}")).alias(c) for c in [*carry, *tracked]]
        )
        joined = joined.withColumn("_new", F.coalesce(F.col("_new"), idle))

    unchanged = _same([F.col(f"_old.{t}") for t in tracked], [F.col(f"_new.{t}") for t in tracked])
    old_fields = [F.col(f"_old.{c}").alias(c) for c in [*carry, *tracked]]
    new_fields = [F.col(f"_new.{c}").alias(c) for c in [*carry, *tracked]]

    kept_old = F.struct(*old_fields, F.col(f"_old.{start_col}").alias(start_col), F.col(f"_old.{end_col}").alias(end_col))
    extended = F.struct(*old_fields, F.col(f"_old.{start_col}").alias(start_col), F.lit(period).alias(end_col))
    opened = F.struct(*new_fields, F.lit(period).alias(start_col), F.lit(period).alias(end_col))

    rows = (
        F.when(F.col("_old").isNull(), F.array(opened))
        .when(F.col("_new").isNull(), F.array(kept_old))
        .when(unchanged, F.array(extended))
        .otherwise(F.array(kept_old, opened))
    )
    advanced = joined.select(*keys, F.inline(rows))
    out = closed.unionByName(advanced.select(*hist_cols))
    return out.select(
        *keys,
        *carry,
        *tracked,
        F.col(start_col).cast("int").alias(start_col),
        F.col(end_col).cast("int").alias(end_col),
        F.lit(period).cast("int").alias(as_of_col),
    )
