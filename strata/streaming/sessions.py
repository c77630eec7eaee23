"""Streaming sessionization of web events.

``web_event_stream`` reads the raw event table as a file stream.
``start_session_job`` decodes event time (milliseconds, UTC), sends rows
whose time cannot be read to a quarantine table, bounds lateness with an
event-time watermark and counts hits per gap session of (ip, host). Closed
sessions are appended micro-batch by micro-batch to the session table.

Recovery: both queries checkpoint their progress and state, so a restarted
job resumes after the last committed micro-batch. The session table takes
each micro-batch once, and the newest row of a key (ip, host, session_time)
counts, so neither a replayed batch nor a replayed stream double counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.timeparse import parse_utc_millis
from strata.operators.sessions import session_counts
from strata.sources.loads import LoadedTable
from strata.sources.schemas import WEB_EVENTS
from strata.sources.tables import table_path

SESSION_KEYS = ["ip", "host", "session_time"]
JSON_EVENT = (
    "url STRING, referrer STRING, user_id DECIMAL(20,0), device_id DECIMAL(20,0), host STRING, ip STRING, "
    "event_time STRING"
)
STORED_SESSIONS = "ip STRING, host STRING, session_time TIMESTAMP, event_count BIGINT, written BIGINT"


@dataclass
class SessionJob:
    sessions: StreamingQuery
    quarantine: StreamingQuery

    def await_done(self) -> None:
        self.sessions.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.sessions.stop()
        self.quarantine.stop()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


def table_stream(
    spark: SparkSession, tables_dir: str, table: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw table read as a file stream.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream source reads folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, table)
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def web_event_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw web event table read as a file stream with its declared schema."""
    return table_stream(spark, tables_dir, "web_events", WEB_EVENTS, max_files_per_trigger)


def kafka_event_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: dict[str, str] | None = None,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Web events from a Kafka topic of JSON records, with the broker's timestamp as ``ingested_at``.

    Security settings (for example ``kafka.security.protocol=SASL_SSL``,
    ``kafka.sasl.mechanism`` and ``kafka.sasl.jaas.config``) are passed in
    ``options``. Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return decode_json_events(reader.load())


def decode_json_events(messages: DataFrame) -> DataFrame:
    """Web events from messages with a JSON record in ``value`` and their arrival in ``timestamp``.

    ``payload`` keeps each record as received. A record that is not valid JSON
    gives an event without a time, so the session job quarantines it with its payload.
    """
    payload = F.col("value").cast("string")
    decoded = messages.select(
        F.from_json(payload, JSON_EVENT).alias("e"), F.col("timestamp").alias("ingested_at"), payload.alias("payload")
    )
    return decoded.select("e.*", "ingested_at", "payload")


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str]):
    """A ``foreachBatch`` function appending each micro-batch, tagged with its id, to a JDBC table.

    A replayed micro-batch appends rows with the same ``batch_id`` again;
    readers keep the rows of one batch id per session key, as
    ``read_session_table`` does for the Parquet table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.jdbc(url, table, mode="append", properties=properties)

    return write


def decode(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events with a readable ``event_ts``, rows whose event time cannot be read, unchanged)."""
    ts = parse_utc_millis(F.col("event_time"))
    flagged = events.withColumn("_ts", ts)
    good = flagged.where(F.col("_ts").isNotNull()).withColumnRenamed("_ts", "event_ts")
    bad = flagged.where(F.col("_ts").isNull()).drop("_ts")
    return good, bad


def stream_sessions(events: DataFrame, watermark: str = "15 seconds", gap: str = "5 minutes") -> DataFrame:
    """Gap sessions per (ip, host) on a stream of decoded events, emitted once closed."""
    watermarked = events.withWatermark("event_ts", watermark)
    return session_counts(watermarked, ["ip", "host"], "event_ts", gap, F.col("url"))


def newest_sessions(rows: DataFrame) -> DataFrame:
    """One row per session key: the one that was written last."""
    newest = rows.groupBy(*SESSION_KEYS).agg(F.max(F.struct("written", "event_count")).alias("last"))
    return newest.select(*SESSION_KEYS, "last.event_count", "last.written")


def session_writer(table: str):
    """A ``foreachBatch`` function merging each micro-batch into a session table by session key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = LoadedTable(batch.sparkSession, table, STORED_SESSIONS)
        rows = batch.select(*SESSION_KEYS, "event_count", F.lit(len(stored.loads)).cast("long").alias("written"))
        stored.append_batch(rows, batch_id, newest_sessions)

    return write


def start_session_job(
    events: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    watermark: str = "15 seconds",
    gap: str = "5 minutes",
    trigger: dict | None = None,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> SessionJob:
    """Start the session and quarantine queries over a stream of raw web events.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}``, or ``{"availableNow": True}`` to
    process what is there and stop). ``sink`` receives each micro-batch of
    closed sessions with its id, for example ``jdbc_batch_writer(...)``; without
    it they go to the session table in ``out_dir``.
    """
    good, bad = decode(events)
    trig = trigger or {"processingTime": "10 seconds"}
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
        .trigger(**trig)
        .start()
    )
    sessions = (
        stream_sessions(good, watermark, gap)
        .writeStream.foreachBatch(sink or session_writer(f"{out_dir}/sessions"))
        .option("checkpointLocation", f"{checkpoint_dir}/sessions")
        .outputMode("append")
        .trigger(**trig)
        .start()
    )
    return SessionJob(sessions, quarantine)


def read_session_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The session table: the newest row of each (ip, host, session_time)."""
    return newest_sessions(LoadedTable(spark, f"{out_dir}/sessions", STORED_SESSIONS).read()).drop("written")
