"""Lifecycle states of entities over consecutive periods.

From the periods in which each entity was active, every period from its
first activity through the last period gets a state, first match wins:

1. the first active period;
2. active after an idle period;
3. active again right after an active period;
4. the first idle period after an active one;
5. any later idle period.

The labels are parameters: players (New, Returned from Retirement,
Continued Playing, Retired, Stayed Retired) and growth accounting of users
(New, Resurrected, Retained, Churned, Stale) share the logic. Work is done
on the sparse active periods (one window per entity); each active period is
expanded to itself and the idle periods before the next one, so no entity x
period grid is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAYER_STATES = ("New", "Returned from Retirement", "Continued Playing", "Retired", "Stayed Retired")
GROWTH_STATES = ("New", "Resurrected", "Retained", "Churned", "Stale")


def activity_states(
    active: DataFrame,
    keys: Sequence[str],
    period: str,
    last_period: int,
    labels: Sequence[str] = PLAYER_STATES,
    carry_last: Sequence[str] = (),
    current_col: str = "current_period",
    last_active_col: str = "last_active_period",
) -> DataFrame:
    """States per key and integer period from the key's first active period through ``last_period``.

    ``active`` has one row per key and active period. ``carry_last`` columns
    take their latest non-NULL value up to each period.
    """
    first, returned, continued, dropped, idle = labels
    w = Window.partitionBy(*keys).orderBy(period)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = active.where(F.col(period) <= last_period).select(*keys, period, *carry_last)
    g = g.withColumn("_prev", F.lag(period).over(w)).withColumn("_next", F.lead(period).over(w))
    for c in carry_last:
        g = g.withColumn(c, F.last(c, ignorenulls=True).over(run))
    span = F.sequence(F.col(period), F.coalesce(F.col("_next") - 1, F.lit(last_period)))
    g = g.withColumn(current_col, F.explode(span))
    cur, p = F.col(current_col), F.col(period)
    state = (
        F.when((cur == p) & F.col("_prev").isNull(), first)
        .when((cur == p) & (F.col("_prev") < p - 1), returned)
        .when(cur == p, continued)
        .when(cur == p + 1, dropped)
        .otherwise(idle)
    )
    return g.select(
        *keys,
        cur.cast("int").alias(current_col),
        *carry_last,
        p.cast("int").alias(last_active_col),
        state.alias("state"),
    )
