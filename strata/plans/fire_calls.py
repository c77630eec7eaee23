"""Emergency-call dispatch reports.

The raw call log has one row per dispatched unit with dates and times kept
as US-style text. The typed load parses them once and quarantines rows
whose dates cannot be read; the reports count and profile calls by type,
place and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.timeparse import US_DATE, US_DATETIME_12H, parse_date, parse_local_timestamp
from strata.operators.asof import asof_join
from strata.operators.reports import period_counts, value_counts
from strata.sources.delimited import load_delimited, write_delimited
from strata.sources.loads import LoadedTable
from strata.sources.schemas import FIRE_CALLS
from strata.sources.storage import run_folder
from strata.sources.tables import read_table

NEIGHBORHOOD = "NeighborhooodsAnalysisBoundaries"


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fire_calls")


def typed_fire_calls(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw call rows into (typed distinct rows, bad rows unchanged).

    A row is bad when its CallDate or ReceivedDtTm is NULL or unreadable; an
    unreadable ResponseDtTm only gives a NULL response time.
    """
    call_date = parse_date(F.col("CallDate"), US_DATE)
    received = parse_local_timestamp(F.col("ReceivedDtTm"), US_DATETIME_12H)
    flagged = raw.withColumn("_good", call_date.isNotNull() & received.isNotNull())
    bad = flagged.where(~F.col("_good")).drop("_good")
    good = flagged.where(F.col("_good")).drop("_good").distinct()
    typed = good.select(
        "CallNumber",
        "UnitID",
        "IncidentNumber",
        "CallType",
        call_date.alias("call_date"),
        received.alias("received_at"),
        parse_local_timestamp(F.col("ResponseDtTm"), US_DATETIME_12H).alias("response_at"),
        "City",
        "ZipcodeofIncident",
        "Priority",
        "UnitSequenceInCallDispatch",
        F.col(NEIGHBORHOOD).alias("neighborhood"),
        "Delay",
    )
    return typed, bad


def fire_calls_typed_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the call log into a typed Parquet table; bad rows go to a quarantine table.

    Returns the stored typed table.
    """
    out = out_dir or run_folder(spark, "fire_calls_typed_load")
    typed, bad = typed_fire_calls(_calls(spark, tables_dir))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    typed.write.mode("overwrite").parquet(f"{out}/typed")
    return spark.read.parquet(f"{out}/typed")


def call_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL call types and their row counts."""
    calls = _calls(spark, tables_dir).where(F.col("CallType").isNotNull())
    return calls.groupBy("CallType").agg(F.count(F.lit(1)).alias("rows"))


def response_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from receipt to response for every dispatched unit, slowest first (0 if unknown).

    Equal times are ordered by call and unit, so that many of them can be sorted by several tasks.
    """
    calls = _calls(spark, tables_dir)
    received = parse_local_timestamp(F.col("ReceivedDtTm"), US_DATETIME_12H)
    responded = parse_local_timestamp(F.col("ResponseDtTm"), US_DATETIME_12H)
    seconds = F.coalesce(F.timestamp_diff("SECOND", received, responded), F.lit(0)).cast("long")
    return calls.select(
        "IncidentNumber",
        "CallNumber",
        "UnitSequenceInCallDispatch",
        "ReceivedDtTm",
        "ResponseDtTm",
        seconds.alias("response_seconds"),
    ).orderBy(F.col("response_seconds").desc(), "CallNumber", "UnitSequenceInCallDispatch")


def call_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar years covered by the call log, ascending."""
    received = parse_local_timestamp(F.col("ReceivedDtTm"), US_DATETIME_12H)
    years = _calls(spark, tables_dir).select(F.year(received).alias("year")).where(F.col("year").isNotNull())
    return years.distinct().orderBy("year")


def call_type_counts_2018(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """Dispatch rows per call type for calls dated in ``year``, most frequent first."""
    calls = _calls(spark, tables_dir)
    in_year = calls.where(F.year(parse_date(F.col("CallDate"), US_DATE)) == year)
    return value_counts(in_year, ["CallType"], "calls")


def neighborhood_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch rows per neighborhood as stored, most frequent first."""
    return value_counts(_calls(spark, tables_dir), [NEIGHBORHOOD], "total_calls")


def zipcode_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch rows per incident zip code, most frequent first."""
    return value_counts(_calls(spark, tables_dir), ["ZipcodeofIncident"], "total_calls")


def busiest_call_months_2018(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """Months of ``year`` ranked by dispatch rows."""
    calls = _calls(spark, tables_dir).select(parse_date(F.col("CallDate"), US_DATE).alias("call_date"))
    counts = period_counts(calls, "call_date", "month", year, "calls")
    return counts.select(
        F.col("year").cast("int").alias("calldate_year"),
        F.col("month").cast("int").alias("calldate_month"),
        "calls",
    ).orderBy(F.col("calls").desc())


def busiest_call_weeks_2018(spark: SparkSession, tables_dir: str, year: int = 2018) -> DataFrame:
    """ISO weeks of calls dated in calendar year ``year``, ranked by dispatch rows."""
    calls = _calls(spark, tables_dir).select(parse_date(F.col("CallDate"), US_DATE).alias("call_date"))
    counts = period_counts(calls, "call_date", "week", year, "calls")
    return counts.select(
        F.col("year").cast("int").alias("calldate_year"),
        F.col("week").cast("int").alias("week_of_year"),
        "calls",
    ).orderBy(F.col("calls").desc())


def neighborhood_response_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighborhood: dispatch rows, mean and maximum response delay in minutes."""
    return _calls(spark, tables_dir).groupBy(NEIGHBORHOOD).agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("Delay").alias("avg_delay"),
        F.max("Delay").alias("max_delay"),
    )


def city_call_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch rows per city spelling and call type, as recorded."""
    counts = _calls(spark, tables_dir).groupBy("City", "CallType").agg(F.count(F.lit(1)).alias("calls"))
    return counts.orderBy(F.col("City").asc_nulls_last(), F.col("calls").desc())


def peak_overlap(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per day, the most intervals open at one moment and the earliest such moment.

    An interval holds its start but not its end. Each is cut at midnights, so
    every day is counted on its own, from at most one row per moment.
    """
    last_day = F.to_date(F.col(end) - F.expr("INTERVAL '0.000001' SECOND"))
    days = intervals.where(F.col(end) > F.col(start)).withColumn("day", F.explode(F.sequence(F.to_date(start), last_day)))
    midnight, next_midnight = (F.expr(f"cast({d} as timestamp_ntz)") for d in ("day", "date_add(day, 1)"))
    opened = F.struct(F.greatest(F.col(start), midnight).alias("moment"), F.lit(1).alias("change"))
    closed = F.struct(F.least(F.col(end), next_midnight).alias("moment"), F.lit(-1).alias("change"))
    changes = days.select("day", F.inline(F.array(opened, closed))).groupBy("day", "moment").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    open_now = changes.withColumn("less", -F.sum("change").over(so_far))
    best = open_now.groupBy("day").agg(F.min(F.struct("less", "moment")).alias("best"))
    return best.select("day", (-F.col("best.less")).alias("peak"), F.col("best.moment").alias("peak_at"))


def daily_peak_units_en_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the most units on their way at the same moment, and when that was first reached."""
    calls = _calls(spark, tables_dir).dropDuplicates(["CallNumber", "UnitSequenceInCallDispatch"])
    trips = calls.select(
        parse_local_timestamp(F.col("ReceivedDtTm"), US_DATETIME_12H).alias("received_at"),
        parse_local_timestamp(F.col("ResponseDtTm"), US_DATETIME_12H).alias("response_at"),
    )
    peaks = peak_overlap(trips, "received_at", "response_at")
    return peaks.select(F.col("day").alias("call_day"), F.col("peak").alias("peak_units"), "peak_at")


def fire_calls_csv_exchange(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the call log as delimited text files and return what loading them gives."""
    out = out_dir or run_folder(spark, "fire_calls_csv_exchange")
    calls = _calls(spark, tables_dir)
    write_delimited(calls, f"{out}/fire_calls")
    return load_delimited(spark, f"{out}/fire_calls", calls.schema)


# Reference SQL (DuckDB) for the call reports.
_US_TS = "'%m/%d/%Y %I:%M:%S %p'"

CALL_KEYS = ["CallNumber", "UnitSequenceInCallDispatch"]


def append_calls(log: LoadedTable, delivery: DataFrame, month: str) -> int:
    """Append the calls of one month's delivery that the log lacks; returns how many they were."""
    return log.append_missing(delivery, month, CALL_KEYS).rows


def call_log_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the call log month by month into an append-only table, each delivery arriving twice.

    Returns what the loads of each month added and how many rows were stored
    after them. A later run into the same ``out_dir`` adds only calls that are new.
    """
    out = out_dir or run_folder(spark, "call_log_append")
    month = F.date_format(F.trunc(parse_date(F.col("CallDate"), US_DATE), "month"), "yyyy-MM-dd")
    staged = run_folder(spark, "call-deliveries")
    calls = _calls(spark, tables_dir).withColumn("load_month", month).where("load_month is not null")
    calls.hint("rebalance", "load_month").write.partitionBy("load_month").parquet(staged)
    months = [r[0] for r in calls.select("load_month").distinct().orderBy("load_month").collect()]

    log = LoadedTable(spark, f"{out}/calls", FIRE_CALLS)
    first = len(log.loads)
    for part in months:
        for _ in range(2):
            append_calls(log, spark.read.schema(FIRE_CALLS).parquet(f"{staged}/load_month={part}"), part)
    done = [(load.part, load.rows, load.total) for load in log.loads[first:]]
    return (
        spark.createDataFrame(done, "part string, rows long, total long")
        .groupBy(F.col("part").cast("date").alias("load_month"))
        .agg(F.sum("rows").alias("rows_added"), F.max("total").alias("rows_total"))
    )


def previous_neighborhood_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call with the latest earlier call in its neighborhood and the seconds between them."""
    received = parse_local_timestamp(F.col("ReceivedDtTm"), US_DATETIME_12H)
    calls = _calls(spark, tables_dir).groupBy("CallNumber").agg(
        F.min(NEIGHBORHOOD).alias("neighborhood"), F.min(received).alias("received_at")
    )
    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
    calls = calls.where("neighborhood is not null and received_at is not null").withColumn("second", second)
    # Of calls received in the same second the one with the smallest number stands for all.
    earlier = calls.groupBy("neighborhood", "second").agg(F.min(F.struct("CallNumber", "second")).alias("previous"))
    month = 30 * 86_400
    found = asof_join(calls, earlier, by="neighborhood", time="second", take="previous", strict=True, span=month)
    return found.select(
        "CallNumber",
        "neighborhood",
        "received_at",
        F.col("previous.CallNumber").alias("previous_call"),
        (F.col("second") - F.col("previous.second")).alias("seconds_since"),
    )


FIRE_CALLS_TYPED_LOAD_SQL = f"""
SELECT CallNumber, UnitID, IncidentNumber, CallType,
  try_strptime(CallDate, '%m/%d/%Y')::DATE AS call_date,
  try_strptime(ReceivedDtTm, {_US_TS}) AS received_at,
  try_strptime(ResponseDtTm, {_US_TS}) AS response_at,
  City, ZipcodeofIncident, Priority, UnitSequenceInCallDispatch,
  NeighborhooodsAnalysisBoundaries AS neighborhood, Delay
FROM (SELECT DISTINCT * FROM fire_calls)
WHERE try_strptime(CallDate, '%m/%d/%Y') IS NOT NULL
  AND try_strptime(ReceivedDtTm, {_US_TS}) IS NOT NULL
"""

CALL_TYPE_PROFILE_SQL = """
SELECT CallType, count(*) AS rows FROM fire_calls WHERE CallType IS NOT NULL GROUP BY CallType
"""

RESPONSE_LATENCY_SQL = f"""
SELECT IncidentNumber, CallNumber, UnitSequenceInCallDispatch, ReceivedDtTm, ResponseDtTm,
  coalesce(CAST(epoch(try_strptime(ResponseDtTm, {_US_TS})) - epoch(try_strptime(ReceivedDtTm, {_US_TS})) AS BIGINT), 0)
    AS response_seconds
FROM fire_calls ORDER BY response_seconds DESC
"""

CALL_YEARS_SQL = f"""
SELECT DISTINCT year(try_strptime(ReceivedDtTm, {_US_TS}))::INTEGER AS year
FROM fire_calls WHERE try_strptime(ReceivedDtTm, {_US_TS}) IS NOT NULL ORDER BY year
"""

CALL_TYPE_COUNTS_2018_SQL = """
SELECT CallType, count(*) AS calls FROM fire_calls
WHERE year(try_strptime(CallDate, '%m/%d/%Y')) = 2018
GROUP BY CallType ORDER BY calls DESC
"""

NEIGHBORHOOD_CALL_COUNTS_SQL = """
SELECT NeighborhooodsAnalysisBoundaries, count(*) AS total_calls FROM fire_calls
GROUP BY NeighborhooodsAnalysisBoundaries ORDER BY total_calls DESC
"""

ZIPCODE_CALL_COUNTS_SQL = """
SELECT ZipcodeofIncident, count(*) AS total_calls FROM fire_calls
GROUP BY ZipcodeofIncident ORDER BY total_calls DESC
"""

BUSIEST_CALL_MONTHS_2018_SQL = """
SELECT 2018 AS calldate_year, month(try_strptime(CallDate, '%m/%d/%Y'))::INTEGER AS calldate_month,
  count(*) AS calls
FROM fire_calls WHERE year(try_strptime(CallDate, '%m/%d/%Y')) = 2018
GROUP BY 2 ORDER BY calls DESC
"""

BUSIEST_CALL_WEEKS_2018_SQL = """
SELECT 2018 AS calldate_year, weekofyear(try_strptime(CallDate, '%m/%d/%Y'))::INTEGER AS week_of_year,
  count(*) AS calls
FROM fire_calls WHERE year(try_strptime(CallDate, '%m/%d/%Y')) = 2018
GROUP BY 2 ORDER BY calls DESC
"""

NEIGHBORHOOD_RESPONSE_PROFILE_SQL = """
SELECT NeighborhooodsAnalysisBoundaries, count(*) AS units, avg(Delay) AS avg_delay, max(Delay) AS max_delay
FROM fire_calls GROUP BY NeighborhooodsAnalysisBoundaries
"""

CITY_CALL_TYPE_TOTALS_SQL = """
SELECT City, CallType, count(*) AS calls FROM fire_calls
GROUP BY City, CallType ORDER BY City NULLS LAST, calls DESC
"""

DAILY_PEAK_UNITS_EN_ROUTE_SQL = f"""
WITH u AS (
  SELECT DISTINCT CallNumber, UnitSequenceInCallDispatch,
    try_strptime(ReceivedDtTm, {_US_TS}) AS a, try_strptime(ResponseDtTm, {_US_TS}) AS b FROM fire_calls
), d AS (
  SELECT a, b, unnest(generate_series(a::DATE, (b - INTERVAL 1 SECOND)::DATE, INTERVAL 1 DAY))::DATE AS call_day
  FROM u WHERE b > a
), m AS (SELECT DISTINCT call_day, greatest(a, call_day::TIMESTAMP) AS moment FROM d),
n AS (
  SELECT m.call_day, m.moment, count(*) AS units
  FROM m JOIN d ON d.call_day = m.call_day AND d.a <= m.moment AND d.b > m.moment GROUP BY m.call_day, m.moment
)
SELECT call_day, units AS peak_units, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY call_day ORDER BY units DESC, moment) = 1
"""

FIRE_CALLS_CSV_EXCHANGE_SQL = "SELECT * FROM fire_calls"

CALL_LOG_APPEND_SQL = """
WITH c AS (
  SELECT DISTINCT CallNumber, UnitSequenceInCallDispatch, date_trunc('month', try_strptime(CallDate, '%m/%d/%Y'))::DATE AS m
  FROM fire_calls WHERE try_strptime(CallDate, '%m/%d/%Y') IS NOT NULL
)
SELECT m AS load_month, count(*) AS rows_added, sum(count(*)) OVER (ORDER BY m)::BIGINT AS rows_total FROM c GROUP BY m
"""

PREVIOUS_NEIGHBORHOOD_CALL_SQL = f"""
WITH c AS (
  SELECT CallNumber, min({NEIGHBORHOOD}) AS neighborhood, min(try_strptime(ReceivedDtTm, '%m/%d/%Y %I:%M:%S %p')) AS received_at
  FROM fire_calls GROUP BY 1
), t AS (
  SELECT neighborhood, received_at, min(CallNumber) AS first_call FROM c GROUP BY 1, 2
), p AS (
  SELECT *, lag(first_call) OVER w AS previous_call, lag(received_at) OVER w AS before
  FROM t WINDOW w AS (PARTITION BY neighborhood ORDER BY received_at)
)
SELECT CallNumber, neighborhood, received_at, previous_call, date_diff('second', before, received_at) AS seconds_since
FROM c JOIN p USING (neighborhood, received_at)
"""
