"""Who visits, and when nobody does: jobs over the raw web events that look across devices and days."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timeparse import parse_utc_millis, utc_date_of_millis
from strata.operators.asof import asof_join
from strata.operators.levels import levels
from strata.sources.storage import run_folder
from strata.sources.tables import read_table


def anonymous_hit_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anonymous hit with its likely user: the one last seen signed in on the same device."""
    events = read_table(spark, tables_dir, "web_events").withColumn("event_time", parse_utc_millis(F.col("event_time")))
    events = events.where("event_time is not null").withColumn("at", F.unix_micros("event_time"))
    signed_in = events.where("user_id is not null").groupBy("device_id", "at").agg(F.min("user_id").alias("likely_user_id"))
    hits = events.where("user_id is null").drop("user_id")
    found = asof_join(hits, signed_in, by="device_id", time="at", take="likely_user_id")
    return found.select("url", "referrer", "device_id", "host", "ip", "event_time", "ingested_at", "likely_user_id")


def host_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per host and UTC day, from rows with a readable time."""
    day = utc_date_of_millis(F.col("event_time"))
    hits = read_table(spark, tables_dir, "web_events").select("host", day.alias("day")).where("day is not null")
    return hits.groupBy("host", "day").agg(F.count("*").alias("hits"))


def host_silent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and month with any traffic, the days on which the host received none."""
    days = host_days(spark, tables_dir).withColumn("month_start", F.trunc("day", "month").cast("date"))
    active = days.groupBy("host", "month_start").agg(F.collect_set("day").alias("active"))
    # A table of months is short however many events there are.
    months = F.broadcast(days.select("month_start").distinct())
    whole = F.sequence("month_start", F.last_day("month_start"))
    return (
        days.select("host").distinct().crossJoin(months).join(active, ["host", "month_start"], "left")
        .select("host", "month_start", F.array_except(whole, F.coalesce("active", F.array().cast("array<date>"))).alias("silent_days"))
    )


def host_traffic_levels(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2023, 1, 31)
) -> DataFrame:
    """The levels of each host's daily traffic in a month, and from when to when they held."""
    days = host_days(spark, tables_dir).where(F.col("day").between(first, last))
    n = (last - first).days + 1

    def split(host: pd.DataFrame) -> pd.DataFrame:
        series = [0] * n
        for day, hits in zip(host["day"], host["hits"]):
            series[(day - first).days] = int(hits)
        rows = [
            (host["host"].iloc[0], first + dt.timedelta(a), first + dt.timedelta(b), sum(series[a : b + 1]) / (b + 1 - a))
            for a, b in levels(series)
        ]
        return pd.DataFrame(rows, columns=["host", "from_date", "to_date", "daily_hits"])

    return days.groupBy("host").applyInPandas(split, "host string, from_date date, to_date date, daily_hits double")


# Devices that are looked up by a filter that reaches the files; more are joined.
MOST_LOOKUPS = 10_000


def store_by_device(events: DataFrame, path: str) -> None:
    """Store events so that a search for a few devices skips most of each file.

    Rows are put in order of device, and every part of a file says which
    devices it may hold. A device with very many events is spread over files.
    """
    (
        events.repartitionByRange("device_id", "ip", "event_time")
        .sortWithinPartitions("device_id")
        .write.option("orc.bloom.filter.columns", "device_id")
        .orc(path)
    )


def events_of_devices(events: DataFrame, devices: DataFrame) -> DataFrame:
    """The events of the given distinct devices."""
    few = [r[0] for r in devices.select("device_id").limit(MOST_LOOKUPS + 1).collect()]
    if len(few) > MOST_LOOKUPS:
        return events.join(devices, "device_id", "left_semi")
    return events.where(F.col("device_id").isin(few))


def conflicting_device_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All events of devices whose records in the device dimension contradict each other."""
    events = read_table(spark, tables_dir, "web_events")
    path = f"{out_dir or run_folder(spark, 'conflicting_device_events')}/events_by_device"
    store_by_device(events, path)
    records = read_table(spark, tables_dir, "devices").distinct().groupBy("device_id").count()
    stored = spark.read.schema(events.schema).orc(path)
    return events_of_devices(stored, records.where("count > 1")).select(*events.columns)


ANONYMOUS_HIT_ATTRIBUTION_SQL = """
WITH e AS (
  SELECT * REPLACE ((try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') AT TIME ZONE 'UTC') AS event_time) FROM web_events
  WHERE regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z')
), known AS (
  SELECT device_id, event_time, min(user_id) AS likely_user_id FROM e WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT h.url, h.referrer, h.device_id, h.host, h.ip, h.event_time, h.ingested_at, k.likely_user_id
FROM (SELECT * FROM e WHERE user_id IS NULL AND event_time IS NOT NULL) h
ASOF LEFT JOIN known k ON h.device_id = k.device_id AND h.event_time >= k.event_time
"""

_HOST_DAYS = r"""SELECT host, try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ')::DATE AS day FROM web_events
  WHERE regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')"""

HOST_SILENT_DAYS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM ({_HOST_DAYS}) WHERE day IS NOT NULL),
m AS (SELECT DISTINCT date_trunc('month', day)::DATE AS month_start FROM e),
d AS (
  SELECT host, month_start, unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DISTINCT host FROM e) CROSS JOIN m
)
SELECT host, month_start, coalesce(list(day ORDER BY day) FILTER (WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.host = d.host AND e.day = d.day)), []) AS silent_days
FROM d GROUP BY 1, 2
"""

CONFLICTING_DEVICE_EVENTS_SQL = """
SELECT * FROM web_events WHERE device_id IN (
  SELECT device_id FROM (SELECT DISTINCT * FROM devices) GROUP BY 1 HAVING count(*) > 1
)
"""
