"""Web traffic: typed daily load, device dimension, activity date lists, monthly arrays and sessions.

Raw page hits carry their event time as text and arrive late or twice.
The jobs here read the time strictly (yyyy-MM-ddTHH:mm:ss.SSSZ, UTC),
quarantine what cannot be read, and compact the hits into per-key
histories: daily cumulative date lists per (user, browser) and per host,
32-day activity bitmasks, per-host monthly arrays of daily hits and
visitors, and gap sessions per (ip, host).

Daily cumulative tables are loaded one day at a time from the previous
day's partition and that day's pre-aggregated activity; one-pass
equivalents serve reports that only need the final state.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.timeparse import parse_utc_millis, utc_date_of_millis
from strata.operators.activity import (
    bits_text,
    datelist_bitmask,
    datelist_step,
    first_by_order,
    reduced_month_backfill,
    reduced_month_step,
)
from strata.operators.lifecycle import GROWTH_STATES, activity_states
from strata.operators.sessions import gap_sessions
from strata.sources.periodic import Bucketing, days, load_periods, stored_before
from strata.sources.storage import run_database, run_folder
from strata.sources.tables import read_table
from strata.sources.writers import overwrite_partitions, read_stored, upsert

MONTH_START = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)
SESSION_GAP = "5 minutes"
# Buckets of each stored period: as many as the session has shuffle partitions.
SNAPSHOT_BUCKETS = 0
DEVICE_ORDER = ["browser_type", "browser_version_major", "os_type", "device_type"]

TYPED_EVENT_COLUMNS = [
    "url", "referrer", "user_id", "device_id", "host", "ip", "event_time", "event_date", "ingested_at",
]
TYPED_EVENTS_SCHEMA = (
    "url STRING, referrer STRING, user_id DECIMAL(20,0), device_id DECIMAL(20,0), host STRING, "
    "ip STRING, event_time TIMESTAMP, ingested_at TIMESTAMP"
)
DEVICE_DATELIST_SCHEMA = "user_id DECIMAL(20,0), browser_type STRING, device_activity_datelist ARRAY<DATE>"
HOST_DATELIST_SCHEMA = "host STRING, host_activity_datelist ARRAY<DATE>"
REDUCED_SCHEMA = "month_start DATE, host STRING, hit_array ARRAY<BIGINT>, unique_visitors ARRAY<BIGINT>"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_events")


def readable_events(events: DataFrame) -> DataFrame:
    """Events whose event_time is readable, with ``event_ts`` (instant) and ``event_day`` (UTC date)."""
    ts = parse_utc_millis(F.col("event_time"))
    # A readable value has the exact layout, so its first ten characters are the UTC date.
    return events.withColumn("event_ts", ts).where(F.col("event_ts").isNotNull()).withColumn(
        "event_day", F.to_date(F.substring("event_time", 1, 10))
    )


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed distinct events, unreadable rows unchanged)."""
    ts = parse_utc_millis(F.col("event_time"))
    flagged = events.withColumn("_ts", ts)
    bad = flagged.where(F.col("_ts").isNull()).drop("_ts")
    good = flagged.where(F.col("_ts").isNotNull()).drop("_ts").distinct()
    typed = good.select(
        "url",
        "referrer",
        "user_id",
        "device_id",
        "host",
        "ip",
        parse_utc_millis(F.col("event_time")).alias("event_time"),
        utc_date_of_millis(F.col("event_time")).alias("event_date"),
        "ingested_at",
    )
    return typed, bad


def web_events_daily_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, deduplicated events written partitioned by UTC event date; bad rows quarantined.

    Each day's partition is overwritten on its own, so reloading a day
    replaces only that day.
    """
    out = out_dir or run_folder(spark, "web_events_daily_load")
    typed, bad = split_events(_events(spark, tables_dir))
    # Each load keeps its own quarantine folder, so a rerun into the same
    # output adds to the audit trail instead of failing or replacing it.
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine/load={uuid.uuid4().hex}")
    overwrite_partitions(typed, f"{out}/web_events", ["event_date"])
    stored = spark.read.schema(f"{TYPED_EVENTS_SCHEMA}, event_date DATE").parquet(f"{out}/web_events")
    return stored.select(*TYPED_EVENT_COLUMNS)


def clean_devices(devices: DataFrame) -> DataFrame:
    """One row per device id: its first row by browser, version, OS and device type (NULLs last)."""
    return first_by_order(devices, ["device_id"], DEVICE_ORDER)


def devices_dimension_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device dimension with one row per device id."""
    return clean_devices(read_table(spark, tables_dir, "devices"))


def daily_activity(events: DataFrame, devices: DataFrame, distinct: bool = True) -> DataFrame:
    """(user_id, browser_type, activity_date) of signed-in users on known devices.

    Events are reduced to distinct (user, device, day) before meeting the
    device dimension, so the join sees one row per device-day, not per hit.
    Two devices of one user can share a browser; with ``distinct=False`` the
    repeats are left for a following aggregation to absorb, saving a shuffle.
    """
    e = readable_events(events).where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    user_days = e.select("user_id", "device_id", F.col("event_day").alias("activity_date")).distinct()
    dev = clean_devices(devices).select("device_id", "browser_type")
    rows = user_days.join(dev, "device_id").select("user_id", "browser_type", "activity_date")
    return rows.distinct() if distinct else rows


def device_daily_activity(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Distinct days each signed-in user was active on each browser type."""
    return daily_activity(_events(spark, tables_dir), read_table(spark, tables_dir, "devices"), distinct)


def _stage_by_day(df: DataFrame, path: str, day_col: str) -> DataFrame:
    overwrite_partitions(df, path, [day_col])
    return read_stored(df.sparkSession, path, df.schema)


def device_activity_datelist(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    first_day: dt.date = MONTH_START,
    last_day: dt.date = MONTH_END,
    buckets: int | None = SNAPSHOT_BUCKETS,
) -> DataFrame:
    """Daily cumulative (user, browser) date lists, loaded day by day and partitioned by date.

    Each day is stored bucketed on ``user_id``, so the next day's load joins
    it without shuffling the accumulated lists.
    """
    out = out_dir or run_folder(spark, "device_activity_datelist")
    staged = _stage_by_day(device_daily_activity(spark, tables_dir), f"{out}/daily_activity", "activity_date")

    def build(prev: DataFrame, day: object) -> DataFrame:
        today = staged.where(F.col("activity_date") == F.lit(day))
        return datelist_step(
            prev, today, ["user_id", "browser_type"], day, "device_activity_datelist",
            nullable=["browser_type"], distinct_active=True,
        )

    table = load_periods(
        spark, f"{out}/active_dates_by_browser", DEVICE_DATELIST_SCHEMA, "date", "DATE",
        days(first_day, last_day), build,
        Bucketing("user_id", buckets, run_database(out), "active_dates_by_browser") if buckets is not None else None,
    )
    return table.select("user_id", "browser_type", "device_activity_datelist", "date")


def bitmask_rows(datelists: DataFrame, list_col: str, keys: list[str], as_of: dt.date) -> DataFrame:
    mask = datelist_bitmask(F.col(list_col), as_of)
    return datelists.select(
        *keys,
        F.lit(as_of).cast("date").alias("as_of"),
        mask.alias("datelist_int"),
        bits_text(mask).alias("datelist_bits"),
    )


def device_datelist_bitmask(spark: SparkSession, tables_dir: str, as_of: dt.date = MONTH_END) -> DataFrame:
    """Each (user, browser)'s activity over the 32 days to ``as_of`` packed into an integer and bit text.

    Every key active on or before ``as_of`` gets a row. Only the dates the
    mask can hold (the 32 days up to ``as_of``) are gathered, so each key's
    list stays at most 32 long however long its history is.
    """
    activity = device_daily_activity(spark, tables_dir, distinct=False)
    d = F.col("activity_date")
    window_start = F.date_sub(F.lit(as_of).cast("date"), 31)
    recent = F.when(d >= window_start, d)
    lists = (
        activity.where(d <= F.lit(as_of).cast("date"))
        .groupBy("user_id", "browser_type")
        .agg(F.collect_set(recent).alias("recent_dates"))
    )
    return bitmask_rows(lists, "recent_dates", ["user_id", "browser_type"], as_of)


# The seven highest bits of a 32-day mask: the as-of day and the six days before it.
LAST_7_DAYS_MASK = 0xFE000000


def user_weekly_monthly_active(spark: SparkSession, tables_dir: str, as_of: dt.date = MONTH_END) -> DataFrame:
    """Monthly and weekly activity flags and active days in the last week, from the bitmask."""
    masks = device_datelist_bitmask(spark, tables_dir, as_of)
    week = F.col("datelist_int").bitwiseAND(F.lit(LAST_7_DAYS_MASK).cast("long"))
    return masks.select(
        "user_id",
        "browser_type",
        (F.col("datelist_int") != 0).alias("is_monthly_active"),
        (week != 0).alias("is_weekly_active"),
        F.bit_count(week).cast("int").alias("days_active_last_7"),
    )


def user_browser_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signed-in user: sorted distinct browser types used and number of active days."""
    activity = device_daily_activity(spark, tables_dir, distinct=False)
    per_user = activity.groupBy("user_id").agg(
        F.array_sort(F.collect_set("browser_type")).alias("browsers"),
        F.count_distinct("activity_date").cast("int").alias("active_days"),
    )
    return per_user.select("user_id", "browsers", F.size("browsers").cast("int").alias("browser_count"), "active_days")


def host_days(events: DataFrame) -> DataFrame:
    """Distinct (host, day) with any readable hit, anonymous visits included."""
    return readable_events(events).select("host", F.col("event_day").alias("day")).distinct()


def host_activity_datelist(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    first_day: dt.date = MONTH_START,
    last_day: dt.date = MONTH_END,
    buckets: int | None = SNAPSHOT_BUCKETS,
) -> DataFrame:
    """Daily cumulative per-host date lists, loaded day by day and partitioned by date (bucketed on host)."""
    out = out_dir or run_folder(spark, "host_activity_datelist")
    staged = _stage_by_day(host_days(_events(spark, tables_dir)), f"{out}/host_days", "day")

    def build(prev: DataFrame, day: object) -> DataFrame:
        today = staged.where(F.col("day") == F.lit(day))
        return datelist_step(prev, today, ["host"], day, "host_activity_datelist", nullable=[], distinct_active=True)

    table = load_periods(
        spark, f"{out}/active_dates_by_host", HOST_DATELIST_SCHEMA, "date", "DATE", days(first_day, last_day), build,
        Bucketing("host", buckets, run_database(out), "active_dates_by_host") if buckets is not None else None,
    )
    return table.select("host", "host_activity_datelist", "date")


def host_daily_metrics(events: DataFrame) -> DataFrame:
    """Per host and day: hits and distinct visitors of signed-in users (copies count as hits)."""
    e = readable_events(events).where(F.col("user_id").isNotNull())
    return e.groupBy("host", F.col("event_day").alias("day")).agg(
        F.count(F.lit(1)).alias("hit_array"),
        F.count_distinct("user_id").alias("unique_visitors"),
    )


def host_activity_reduced(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    first_day: dt.date = MONTH_START,
    last_day: dt.date = MONTH_END,
) -> DataFrame:
    """Monthly per-host arrays of daily hits and visitors, upserted one day at a time.

    Each day's load writes the table as of that day from the table as of the
    day before, so a rerun replaces the day, hosts that vanished from it
    included.
    """
    out = out_dir or run_folder(spark, "host_activity_reduced")
    staged = _stage_by_day(host_daily_metrics(_events(spark, tables_dir)), f"{out}/host_daily", "day")
    versions = f"{out}/host_activity_reduced"
    previous = stored_before(spark, versions, "as_of", first_day)
    if previous is None:
        state = spark.createDataFrame([], REDUCED_SCHEMA)
    else:
        state = spark.read.schema(REDUCED_SCHEMA).parquet(f"{versions}/as_of={previous}")
    for day in days(first_day, last_day):
        today = staged.where(F.col("day") == F.lit(day)).drop("day")
        changed = reduced_month_step(state, today, ["host"], day, ["hit_array", "unique_visitors"])
        version = f"{versions}/as_of={day}"
        upsert(state, changed, ["month_start", "host"]).write.mode("overwrite").parquet(version)
        state = spark.read.schema(REDUCED_SCHEMA).parquet(version)
    return state


def reduced_month(events: DataFrame, month_start: dt.date = MONTH_START) -> DataFrame:
    """The month's reduced host arrays in one pass (same rows as the day-by-day load)."""
    daily = host_daily_metrics(events)
    return reduced_month_backfill(daily, ["host"], "day", ["hit_array", "unique_visitors"], month_start)


def _array_total(arr):
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + x)


def host_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals, first-week hits, busiest day and visitor-days from the reduced host arrays."""
    r = reduced_month(_events(spark, tables_dir))
    return r.select(
        "month_start",
        "host",
        _array_total(F.col("hit_array")).alias("total_hits"),
        _array_total(F.slice("hit_array", 1, 7)).alias("first_week_hits"),
        F.array_position("hit_array", F.array_max("hit_array")).cast("int").alias("busiest_day"),
        _array_total(F.col("unique_visitors")).alias("visitor_days"),
    )


def host_monthly_visitors_approx(
    spark: SparkSession, tables_dir: str, month_start: dt.date = MONTH_START, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct signed-in visitors per host over one month (HyperLogLog++)."""
    e = readable_events(_events(spark, tables_dir)).where(F.col("user_id").isNotNull())
    in_month = e.where(F.trunc("event_day", "month") == F.lit(month_start))
    return in_month.groupBy("host").agg(F.approx_count_distinct("user_id", rsd).alias("approx_visitors"))


def orphan_device_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, events naming a device id absent from the device dimension."""
    e = _events(spark, tables_dir).where(F.col("device_id").isNotNull())
    # One row per (host, device) with its hit count before the lookup: a device
    # with a huge share of hits reaches the join as a single row.
    per_device = e.groupBy("host", "device_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = read_table(spark, tables_dir, "devices").select("device_id").distinct()
    orphans = per_device.join(known, "device_id", "left_anti")
    return orphans.groupBy("host").agg(
        F.sum("_rows").cast("long").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_devices")
    )


def sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Gap sessions per (ip, host) over readable events; counts rows with a non-NULL url."""
    e = readable_events(events)
    s = gap_sessions(e, ["ip", "host"], "event_ts", gap, count_of=F.col("url"))
    return s.select("ip", "host", "session_start", "session_end", "event_count")


def web_sessions_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch gap sessions per (ip, host) with start, end and number of hits."""
    return sessions(_events(spark, tables_dir))


def session_avg_by_start(spark: SparkSession, tables_dir: str, domain_suffix: str = ".example") -> DataFrame:
    """Mean events per session for sessions starting at the same instant on the same host."""
    s = sessions(_events(spark, tables_dir)).where(F.col("host").endswith(domain_suffix))
    return s.groupBy("session_start", "host").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("event_count").alias("avg_events")
    )


def session_avg_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean events per session for each host."""
    s = sessions(_events(spark, tables_dir))
    return s.groupBy("host").agg(F.count(F.lit(1)).alias("sessions"), F.avg("event_count").alias("avg_events"))


def user_growth_accounting(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = MONTH_START,
    last_day: dt.date = MONTH_END,
) -> DataFrame:
    """Growth-accounting state of each signed-in user on every day from their first active day.

    States, first match wins: New (first active day), Resurrected (active
    after an idle day), Retained (active the day before too), Churned (first
    idle day), Stale (idle for longer). Days are counted from ``first_day``
    through ``last_day``.
    """
    e = readable_events(_events(spark, tables_dir)).where(
        F.col("user_id").isNotNull() & F.col("event_day").between(F.lit(first_day), F.lit(last_day))
    )
    start = F.lit(first_day).cast("date")
    active = e.select("user_id", F.datediff("event_day", start).alias("_day")).distinct()
    states = activity_states(
        active, ["user_id"], "_day", (last_day - first_day).days, GROWTH_STATES,
        current_col="_current", last_active_col="_last",
    )
    return states.select(
        "user_id",
        F.date_add(start, F.col("_current")).alias("date"),
        "state",
        F.date_add(start, F.col("_last")).alias("last_active_date"),
    )


def daily_growth_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of signed-in users in each growth-accounting state, per day."""
    g = user_growth_accounting(spark, tables_dir)
    return g.groupBy("date", "state").agg(F.count(F.lit(1)).alias("users"))


def host_weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and week (starting Monday): hits and distinct signed-in visitors.

    Distinct visitors of a week cannot be added up from daily distinct
    counts, so they are counted from the hits themselves; the count is
    combined per task before the shuffle, so a busy host stays cheap.
    """
    e = readable_events(_events(spark, tables_dir)).where(F.col("user_id").isNotNull())
    return e.groupBy("host", F.trunc("event_day", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("visitors")
    )


def host_referrer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the hits and share of hits that each referring domain sends.

    Hits without a referrer are "(direct)", referrers without a domain "(other)".
    """
    referrer = F.col("referrer")
    authority = F.regexp_extract(referrer, r"(?s)^[A-Za-z0-9+.-]+://([^/?#]*)", 1)
    domain = F.lower(F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*$", ""))
    source = F.when(referrer.isNull() | (referrer == "-"), "(direct)").when(domain == "", "(other)").otherwise(domain)
    hits = _events(spark, tables_dir).groupBy("host", source.alias("referrer_domain")).agg(F.count("*").alias("hits"))
    return hits.withColumn("share", F.col("hits") / F.sum("hits").over(Window.partitionBy("host")))


def user_browser_changes(spark: SparkSession, tables_dir: str, second_half: dt.date = dt.date(2023, 1, 16)) -> DataFrame:
    """Per signed-in user, the browsers kept, gained and dropped from ``second_half`` on."""
    days_used = device_daily_activity(spark, tables_dir)
    late = F.col("activity_date") >= F.lit(second_half)
    halves = days_used.groupBy("user_id").agg(
        F.collect_set(F.when(~late, F.col("browser_type"))).alias("first"),
        F.collect_set(F.when(late, F.col("browser_type"))).alias("second"),
    )
    return halves.select(
        "user_id",
        F.array_sort(F.array_intersect("first", "second")).alias("kept"),
        F.array_sort(F.array_except("second", "first")).alias("gained"),
        F.array_sort(F.array_except("first", "second")).alias("dropped"),
    )


def host_signup_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the sessions that reach the home page, then pricing, then sign-up.

    Hits meet their session by hour: a session covers each of its hours, and
    an hour holds at most a dozen sessions of one visitor, so a busy visitor
    never makes pairs of all hits and sessions.
    """
    events = _events(spark, tables_dir)
    visits = sessions(events)
    hour = "unix_seconds({}) div 3600"
    covered = F.sequence(F.expr(hour.format("session_start")), F.expr(hour.format("session_end")))
    page = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    hits = readable_events(events).select("ip", "host", "event_ts", page.alias("page"), F.expr(hour.format("event_ts")).alias("hour"))
    hits = hits.where(F.col("page").isin("/", "/pricing", "/signup")).distinct()
    spans = visits.select("ip", "host", "session_start", "session_end", F.explode(covered).alias("hour"))
    inside = hits.join(spans, ["ip", "host", "hour"]).where(F.col("event_ts").between(F.col("session_start"), F.col("session_end")))

    visit = ["ip", "host", "session_start"]
    at = {name: F.when(F.col("page") == path, F.col("event_ts")) for name, path in (("home", "/"), ("pricing", "/pricing"), ("signup", "/signup"))}
    own = Window.partitionBy(*visit)
    stages = (
        inside.withColumn("home", F.min(at["home"]).over(own))
        .withColumn("pricing", F.min(F.when(at["pricing"] >= F.col("home"), F.col("event_ts"))).over(own))
        .groupBy(*visit)
        .agg(F.max("home").alias("home"), F.max("pricing").alias("pricing"), F.max(F.when(at["signup"] >= F.col("pricing"), 1)).alias("signup"))
    )
    counts = ["sessions", "home_sessions", "pricing_sessions", "signup_sessions"]
    reached = stages.select("host", F.lit(0), *(F.col(c).isNotNull().cast("int") for c in ("home", "pricing", "signup")))
    rows = visits.select("host", F.lit(1), F.lit(0), F.lit(0), F.lit(0)).union(reached).toDF("host", *counts)
    return rows.groupBy("host").agg(*(F.sum(c).alias(c) for c in counts))


def load_arrivals(events: DataFrame, table: str, quarantine: str, load_date: dt.date) -> None:
    """Add the events that arrived on one UTC date to the stored table, under their event date.

    Rows of one arrival date have their own folder inside each event date: a
    rerun replaces just these, and days that received nothing stay untouched.
    The rows of one arrival date belong to few event dates, so every task writes
    its own rows right after copies are dropped.
    """
    start, end = (F.expr(f"TIMESTAMP'{d}T00:00:00Z'") for d in (load_date, load_date + dt.timedelta(days=1)))
    arrived = events.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
    typed, bad = split_events(arrived)
    bad.write.mode("overwrite").parquet(f"{quarantine}/load_date={load_date}")
    typed = typed.withColumn("load_date", F.lit(load_date))
    overwrite_partitions(typed, table, ["event_date", "load_date"], gather=False)


def web_events_arrival_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load events one arrival date at a time, late ones included, and report which days each load changed.

    Returns per load and event date the rows added and the rows stored for that
    event date afterwards.
    """
    out = out_dir or run_folder(spark, "web_events_arrival_load")
    events = _events(spark, tables_dir)
    load_date = F.expr("date_from_unix_date(int(unix_seconds(ingested_at) div 86400))")
    for (day,) in events.select(load_date.alias("day")).distinct().orderBy("day").collect():
        load_arrivals(events, f"{out}/web_events", f"{out}/quarantine", day)
    stored = read_stored(spark, f"{out}/web_events", f"{TYPED_EVENTS_SCHEMA}, event_date DATE, load_date DATE")
    added = stored.groupBy("load_date", "event_date").agg(F.count("*").alias("rows_added"))
    so_far = Window.partitionBy("event_date").orderBy("load_date")
    return added.withColumn("rows_total", F.sum("rows_added").over(so_far))


# Days after the first active day at which retention is measured.
RETENTION_DAYS = (1, 7, 14)


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-N retention of signed-in users, by the day they were first active.

    A user's cohort is their first day with a readable event. For each cohort:
    cohort_users, and for N in 1, 7 and 14 the users active again exactly N
    days later (retained_dN) and their share of the cohort (share_dN), both
    NULL if that day lies behind the last day in the data.
    """
    e = readable_events(_events(spark, tables_dir)).where(F.col("user_id").isNotNull())
    user_days = e.select("user_id", F.col("event_day").alias("day")).distinct()
    # Each user's first day comes from a window over that user's few active days,
    # so no separate aggregate has to be joined back.
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    last_day = user_days.agg(F.max("day")).first()[0]
    offsets = user_days.select(
        "user_id", first_day.alias("cohort_date"), F.datediff("day", first_day).alias("_offset")
    )
    agg = offsets.groupBy("cohort_date").agg(
        F.count_if(F.col("_offset") == 0).alias("cohort_users"),
        *[F.count_if(F.col("_offset") == n).alias(f"retained_d{n}") for n in RETENTION_DAYS],
    )
    for n in RETENTION_DAYS:
        observed = F.date_add("cohort_date", n) <= F.lit(last_day)
        agg = agg.withColumn(f"retained_d{n}", F.when(observed, F.col(f"retained_d{n}")))
    return agg.select(
        "cohort_date",
        "cohort_users",
        *[F.col(f"retained_d{n}") for n in RETENTION_DAYS],
        *[(F.col(f"retained_d{n}") / F.col("cohort_users")).alias(f"share_d{n}") for n in RETENTION_DAYS],
    )


# Reference SQL (DuckDB) for the web jobs. A readable event time is exactly
# yyyy-MM-ddTHH:mm:ss.SSSZ, read as UTC.
_READABLE = r"regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')"
_TS = "(strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC')"
_READABLE_EVENTS = f"""
  SELECT *, {_TS} AS ts, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events WHERE {_READABLE} AND try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
"""

WEB_EVENTS_DAILY_LOAD_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM web_events)
SELECT url, referrer, user_id, device_id, host, ip, {_TS} AS event_time,
  CAST(substr(event_time, 1, 10) AS DATE) AS event_date, ingested_at
FROM d WHERE {_READABLE} AND try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
"""

DEVICES_DIMENSION_CLEAN_SQL = """
SELECT device_id, browser_type, browser_version_major, os_type, device_type FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY browser_type ASC NULLS LAST,
    browser_version_major ASC NULLS LAST, os_type ASC NULLS LAST, device_type ASC NULLS LAST) AS rn
  FROM devices) WHERE rn = 1
"""

DEVICE_DAILY_ACTIVITY_SQL = f"""
WITH e AS ({_READABLE_EVENTS}), d AS ({DEVICES_DIMENSION_CLEAN_SQL})
SELECT DISTINCT e.user_id, d.browser_type, e.day AS activity_date
FROM e JOIN d ON d.device_id = e.device_id WHERE e.user_id IS NOT NULL
"""

DEVICE_ACTIVITY_DATELIST_SQL = f"""
WITH a AS ({DEVICE_DAILY_ACTIVITY_SQL}),
k AS (SELECT user_id, browser_type, min(activity_date) AS first_day FROM a GROUP BY 1, 2),
g AS (SELECT user_id, browser_type, unnest(generate_series(first_day, DATE '2023-01-31', INTERVAL 1 DAY))::DATE AS date FROM k)
SELECT g.user_id, g.browser_type,
  list_sort(list(a.activity_date), 'DESC') AS device_activity_datelist, g.date
FROM g JOIN a ON a.user_id = g.user_id AND a.browser_type IS NOT DISTINCT FROM g.browser_type
  AND a.activity_date <= g.date
GROUP BY g.user_id, g.browser_type, g.date
"""

DEVICE_DATELIST_BITMASK_SQL = f"""
WITH a AS ({DEVICE_DAILY_ACTIVITY_SQL})
SELECT user_id, browser_type, DATE '2023-01-31' AS as_of,
  sum(CASE WHEN DATE '2023-01-31' - activity_date BETWEEN 0 AND 31
           THEN (1::BIGINT << (31 - (DATE '2023-01-31' - activity_date))) ELSE 0 END)::BIGINT AS datelist_int,
  lpad(bin(sum(CASE WHEN DATE '2023-01-31' - activity_date BETWEEN 0 AND 31
           THEN (1::BIGINT << (31 - (DATE '2023-01-31' - activity_date))) ELSE 0 END)::BIGINT), 32, '0') AS datelist_bits
FROM a WHERE activity_date <= DATE '2023-01-31' GROUP BY user_id, browser_type
"""

USER_WEEKLY_MONTHLY_ACTIVE_SQL = f"""
WITH a AS ({DEVICE_DAILY_ACTIVITY_SQL})
SELECT user_id, browser_type,
  bool_or(DATE '2023-01-31' - activity_date BETWEEN 0 AND 31) AS is_monthly_active,
  bool_or(DATE '2023-01-31' - activity_date BETWEEN 0 AND 6) AS is_weekly_active,
  count(*) FILTER (WHERE DATE '2023-01-31' - activity_date BETWEEN 0 AND 6)::INTEGER AS days_active_last_7
FROM a WHERE activity_date <= DATE '2023-01-31' GROUP BY user_id, browser_type
"""

USER_BROWSER_SETS_SQL = f"""
WITH a AS ({DEVICE_DAILY_ACTIVITY_SQL})
SELECT user_id, coalesce(list_sort(list(DISTINCT browser_type) FILTER (WHERE browser_type IS NOT NULL)), []) AS browsers,
  count(DISTINCT browser_type)::INTEGER AS browser_count, count(DISTINCT activity_date)::INTEGER AS active_days
FROM a GROUP BY user_id
"""

HOST_ACTIVITY_DATELIST_SQL = f"""
WITH a AS (SELECT DISTINCT host, day FROM ({_READABLE_EVENTS})),
k AS (SELECT host, min(day) AS first_day FROM a GROUP BY host),
g AS (SELECT host, unnest(generate_series(first_day, DATE '2023-01-31', INTERVAL 1 DAY))::DATE AS date FROM k)
SELECT g.host, list_sort(list(a.day), 'DESC') AS host_activity_datelist, g.date
FROM g JOIN a ON a.host = g.host AND a.day <= g.date GROUP BY g.host, g.date
"""

HOST_ACTIVITY_REDUCED_SQL = f"""
WITH e AS (SELECT * FROM ({_READABLE_EVENTS}) WHERE user_id IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
d AS (SELECT host, day, count(*) AS hits, count(DISTINCT user_id) AS visitors FROM e GROUP BY host, day),
h AS (SELECT DISTINCT host FROM d),
g AS (SELECT host, unnest(generate_series(1, 31)) AS i FROM h)
SELECT DATE '2023-01-01' AS month_start, g.host,
  list(coalesce(d.hits, 0)::BIGINT ORDER BY g.i) AS hit_array,
  list(coalesce(d.visitors, 0)::BIGINT ORDER BY g.i) AS unique_visitors
FROM g LEFT JOIN d ON d.host = g.host AND day(d.day) = g.i GROUP BY g.host
"""

HOST_MONTHLY_TOTALS_SQL = f"""
WITH r AS ({HOST_ACTIVITY_REDUCED_SQL})
SELECT month_start, host, list_sum(hit_array)::BIGINT AS total_hits,
  list_sum(hit_array[1:7])::BIGINT AS first_week_hits,
  list_position(hit_array, list_max(hit_array))::INTEGER AS busiest_day,
  list_sum(unique_visitors)::BIGINT AS visitor_days
FROM r
"""

ORPHAN_DEVICE_EVENTS_SQL = """
SELECT host, count(*) AS orphan_rows, count(DISTINCT device_id) AS orphan_devices
FROM web_events e WHERE device_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = e.device_id)
GROUP BY host
"""

WEB_SESSIONS_BATCH_SQL = f"""
WITH e AS ({_READABLE_EVENTS}),
f AS (
  SELECT ip, host, ts, url,
    CASE WHEN lag(ts) OVER (PARTITION BY ip, host ORDER BY ts) IS NULL
           OR ts - lag(ts) OVER (PARTITION BY ip, host ORDER BY ts) > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM e
), s AS (SELECT *, sum(new_s) OVER (PARTITION BY ip, host ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT ip, host, min(ts) AS session_start, max(ts) AS session_end, count(url) AS event_count
FROM s GROUP BY ip, host, sid
"""

SESSION_AVG_BY_START_SQL = f"""
WITH s AS ({WEB_SESSIONS_BATCH_SQL})
SELECT session_start, host, count(*) AS sessions, avg(event_count) AS avg_events
FROM s WHERE host LIKE '%.example' GROUP BY session_start, host
"""

SESSION_AVG_BY_HOST_SQL = f"""
WITH s AS ({WEB_SESSIONS_BATCH_SQL})
SELECT host, count(*) AS sessions, avg(event_count) AS avg_events FROM s GROUP BY host
"""

USER_GROWTH_ACCOUNTING_SQL = f"""
WITH a AS (
  SELECT DISTINCT user_id, day FROM ({_READABLE_EVENTS})
  WHERE user_id IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), k AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY user_id),
g AS (SELECT user_id, first_day, unnest(generate_series(first_day, DATE '2023-01-31', INTERVAL 1 DAY))::DATE AS date FROM k),
d AS (
  SELECT g.user_id, g.date, g.first_day, a.day IS NOT NULL AS active,
    lag(a.day IS NOT NULL) OVER (PARTITION BY g.user_id ORDER BY g.date) AS active_before,
    max(a.day) OVER (PARTITION BY g.user_id ORDER BY g.date) AS last_active_date
  FROM g LEFT JOIN a ON a.user_id = g.user_id AND a.day = g.date
)
SELECT user_id, date,
  CASE WHEN date = first_day THEN 'New'
       WHEN active AND NOT active_before THEN 'Resurrected'
       WHEN active THEN 'Retained'
       WHEN last_active_date = date - 1 THEN 'Churned'
       ELSE 'Stale' END AS state,
  last_active_date::DATE AS last_active_date
FROM d
"""

DAILY_GROWTH_SUMMARY_SQL = f"""
SELECT date, state, count(*) AS users FROM ({USER_GROWTH_ACCOUNTING_SQL}) GROUP BY date, state
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, day FROM ({_READABLE_EVENTS}) WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_date FROM d GROUP BY user_id),
o AS (SELECT d.user_id, f.cohort_date, d.day - f.cohort_date AS off FROM d JOIN f USING (user_id)),
r AS (
  SELECT cohort_date, count(*) FILTER (WHERE off = 0) AS cohort_users,
    CASE WHEN cohort_date + 1 <= (SELECT max(day) FROM d) THEN count(*) FILTER (WHERE off = 1) END AS retained_d1,
    CASE WHEN cohort_date + 7 <= (SELECT max(day) FROM d) THEN count(*) FILTER (WHERE off = 7) END AS retained_d7,
    CASE WHEN cohort_date + 14 <= (SELECT max(day) FROM d) THEN count(*) FILTER (WHERE off = 14) END AS retained_d14
  FROM o GROUP BY cohort_date
)
SELECT *, retained_d1 / cohort_users AS share_d1, retained_d7 / cohort_users AS share_d7,
  retained_d14 / cohort_users AS share_d14
FROM r
"""

HOST_WEEKLY_ROLLUP_SQL = f"""
SELECT host, date_trunc('week', day)::DATE AS week_start, count(*) AS hits, count(DISTINCT user_id) AS visitors
FROM ({_READABLE_EVENTS}) WHERE user_id IS NOT NULL GROUP BY host, date_trunc('week', day)
"""

WEB_EVENTS_ARRIVAL_LOAD_SQL = f"""
WITH e AS (
  SELECT DATE '1970-01-01' + floor(epoch(ingested_at) / 86400)::INTEGER AS load_date, event_date
  FROM ({WEB_EVENTS_DAILY_LOAD_SQL})
), a AS (SELECT load_date, event_date, count(*) AS rows_added FROM e GROUP BY load_date, event_date)
SELECT *, sum(rows_added) OVER (PARTITION BY event_date ORDER BY load_date)::BIGINT AS rows_total FROM a
"""

HOST_SIGNUP_FUNNEL_SQL = f"""
WITH s AS ({WEB_SESSIONS_BATCH_SQL}),
e AS (SELECT ip, host, ts, regexp_extract(url, '^[^?#]*') AS page FROM ({_READABLE_EVENTS})),
h AS (
  SELECT s.ip, s.host, session_start, session_end, min(ts) AS home FROM s LEFT JOIN e
    ON e.ip = s.ip AND e.host = s.host AND page = '/' AND ts BETWEEN session_start AND session_end GROUP BY ALL
), p AS (
  SELECT h.ip, h.host, session_start, session_end, home, min(ts) AS pricing FROM h LEFT JOIN e
    ON e.ip = h.ip AND e.host = h.host AND page = '/pricing' AND ts BETWEEN home AND session_end GROUP BY ALL
), q AS (
  SELECT p.ip, p.host, session_start, home, pricing, min(ts) AS signup FROM p LEFT JOIN e
    ON e.ip = p.ip AND e.host = p.host AND page = '/signup' AND ts BETWEEN pricing AND session_end GROUP BY ALL
)
SELECT host, count(*) AS sessions, count(home) AS home_sessions, count(pricing) AS pricing_sessions,
  count(signup) AS signup_sessions
FROM q GROUP BY host
"""
