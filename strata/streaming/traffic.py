"""Hits and visitors per host and hour, kept up to date from the web-event topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.sources.loads import LoadedTable
from strata.sources.storage import run_folder
from strata.sources.tables import table_path
from strata.sources.topic import StoredTopic
from strata.streaming.messages import decode_messages

VISITS = "host STRING, hour_start TIMESTAMP, user_id DECIMAL(20,0), hits BIGINT"
KEYS = ["host", "hour_start", "user_id"]


def topic_stream(spark: SparkSession, path: str, starting_offset: int = 0) -> DataFrame:
    """The messages of a stored topic from ``starting_offset`` on."""
    spark.dataSource.register(StoredTopic)
    return spark.readStream.format("stored_topic").option("path", path).option("startingOffset", starting_offset).load()


def summed_visits(visits: DataFrame) -> DataFrame:
    return visits.groupBy(*KEYS).agg(F.sum("hits").alias("hits"))


def visit_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each micro-batch's visits to a table, once.

    Visits are sums, so late messages simply add to their hour, however late
    they are.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        events = decode_messages(messages).where("not is_bad")
        hour = F.timestamp_seconds(F.floor(F.unix_micros("event_time") / 3_600_000_000) * 3600)
        visits = events.select("host", hour.alias("hour_start"), "user_id", F.lit(1).cast("long").alias("hits"))
        LoadedTable(messages.sparkSession, table, VISITS).append_batch(summed_visits(visits), batch_id, summed_visits)

    return write


def start_traffic_job(
    messages: DataFrame, table: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query that keeps the visits table in ``table`` up to date."""
    return (
        messages.writeStream.foreachBatch(visit_writer(table))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_traffic(spark: SparkSession, table: str) -> DataFrame:
    """Hits and distinct signed-in visitors per host and hour so far."""
    visits = summed_visits(LoadedTable(spark, table, VISITS).read())
    return visits.groupBy("host", "hour_start").agg(F.sum("hits").alias("hits"), F.count("user_id").alias("visitors"))


def topic_hourly_traffic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly traffic per host from the whole stored topic; a later run into ``out_dir`` reads only new messages."""
    out = out_dir or run_folder(spark, "topic_hourly_traffic")
    messages = topic_stream(spark, table_path(tables_dir, "event_messages"))
    start_traffic_job(messages, f"{out}/visits", f"{out}/progress", {"availableNow": True}).awaitTermination()
    return read_traffic(spark, f"{out}/visits")
