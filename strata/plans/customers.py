"""Customer spending tiers over time.

How did each customer's spending tier change over the years? Orders are
reduced to one row per customer and year (mean price tier), and the years
from the first order through the as-of year are collapsed into type-2 runs
of equal tier and activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.tiers import SPENDING_CUTS, SPENDING_LABELS, classify_mean
from strata.operators.scd import scd2_from_activity
from strata.sources.tables import read_table

AS_OF_YEAR = 2001


def yearly_spending_tiers(orders: DataFrame, last_year: int) -> DataFrame:
    """One row per customer and year with an order: the tier of the year's exact mean price."""
    o = orders.where(
        F.col("o_custkey").isNotNull()
        & F.col("o_orderdate").isNotNull()
        & (F.year("o_orderdate") <= last_year)
    )
    price = F.col("o_totalprice").cast("decimal(18,2)")
    yearly = o.groupBy(
        F.col("o_custkey").alias("custkey"), F.year("o_orderdate").alias("year")
    ).agg(F.sum(price).alias("_total"), F.count(price).alias("_n"))
    return yearly.select(
        "custkey",
        "year",
        classify_mean(F.col("_total"), F.col("_n"), SPENDING_CUTS, SPENDING_LABELS).alias("tier"),
    )


def customer_tier_history(spark: SparkSession, tables_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Type-2 history of each customer's yearly spending tier and activity.

    Columns: custkey, tier, is_active, start_year, end_year, as_of_year.
    """
    orders = read_table(spark, tables_dir, "orders")
    tiers = yearly_spending_tiers(orders, as_of_year)
    return scd2_from_activity(
        tiers,
        keys=["custkey"],
        period="year",
        tracked=["tier"],
        as_of=as_of_year,
        start_col="start_year",
        end_col="end_year",
        as_of_col="as_of_year",
    )


# Reference SQL (DuckDB) for the customer tier history: a dense year grid per
# customer, the latest active year's tier carried forward, runs by lag.
CUSTOMER_TIER_HISTORY_SQL = """
WITH o AS (
  SELECT o_custkey AS custkey, year(o_orderdate) AS yr, o_totalprice AS price
  FROM orders
  WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND year(o_orderdate) <= 2001
), f AS (
  SELECT custkey, yr,
    CASE WHEN count(price) = 0 THEN NULL
         WHEN sum(price::DECIMAL(18,2)) > 350000 * count(price) THEN 'star'
         WHEN sum(price::DECIMAL(18,2)) > 250000 * count(price) THEN 'good'
         WHEN sum(price::DECIMAL(18,2)) > 150000 * count(price) THEN 'average'
         ELSE 'bad' END AS tier
  FROM o GROUP BY custkey, yr
), grid AS (
  SELECT custkey, unnest(generate_series(min(yr), 2001)) AS y FROM f GROUP BY custkey
), dense AS (
  SELECT g.custkey, g.y, f.yr IS NOT NULL AS is_active,
    max(CASE WHEN f.yr IS NOT NULL THEN g.y END) OVER (PARTITION BY g.custkey ORDER BY g.y) AS last_y
  FROM grid g LEFT JOIN f ON f.custkey = g.custkey AND f.yr = g.y
), carried AS (
  SELECT d.custkey, d.y, d.is_active, f.tier
  FROM dense d JOIN f ON f.custkey = d.custkey AND f.yr = d.last_y
), flagged AS (
  SELECT *, CASE WHEN lag(tier) OVER w IS NOT DISTINCT FROM tier
                  AND lag(is_active) OVER w = is_active THEN 0 ELSE 1 END AS chg
  FROM carried WINDOW w AS (PARTITION BY custkey ORDER BY y)
), runs AS (
  SELECT *, sum(chg) OVER (PARTITION BY custkey ORDER BY y) AS rid FROM flagged
)
SELECT custkey, tier, is_active, min(y)::INTEGER AS start_year, max(y)::INTEGER AS end_year,
       2001 AS as_of_year
FROM runs GROUP BY custkey, rid, tier, is_active
"""
