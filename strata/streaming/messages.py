"""Decoding the JSON messages of the web-event topic.

A message is either an event with all its fields in the right types, or it is
kept as received. One streaming query writes both, partitioned into good and
bad; the file sink commits each micro-batch once, so a restarted job neither
loses nor repeats a message.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.timeparse import parse_utc_millis
from strata.sources.schemas import EVENT_MESSAGES
from strata.sources.storage import run_folder
from strata.streaming.sessions import table_stream

EVENTS = (
    "message_offset BIGINT, is_bad BOOLEAN, url STRING, referrer STRING, user_id DECIMAL(20,0), "
    "device_id DECIMAL(20,0), host STRING, ip STRING, event_time TIMESTAMP, bad_value STRING"
)
COLUMNS = [
    "message_offset", "is_bad", "url", "referrer", "user_id", "device_id", "host", "ip", "event_time", "bad_value",
]
TEXTS = ("url", "referrer", "host", "ip", "event_time_str")
IDS = ("user_id", "device_id")
WHOLE_NUMBER = re.compile(r"-?[0-9]{1,20}")


class Number(str):
    """A JSON number as written."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def read_message(value: str | None) -> dict[str, str | None] | None:
    """The fields of an event as text, or None if the message is not exactly one well-typed object."""
    try:
        event = json.loads(value or "", parse_int=Number, parse_float=Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    if type(event) is not dict:
        return None
    texts, ids = {k: event.get(k) for k in TEXTS}, {k: event.get(k) for k in IDS}
    if any(v is not None and type(v) is not str for v in texts.values()):
        return None
    if any(v is not None and not (type(v) is Number and WHOLE_NUMBER.fullmatch(v)) for v in ids.values()):
        return None
    # Half of a surrogate pair, which JSON can escape, has no UTF-8 form.
    return {k: v if v is None else v.encode("utf-8", "replace").decode() for k, v in {**texts, **ids}.items()}


@F.pandas_udf(StructType([StructField(k, StringType()) for k in (*TEXTS, *IDS)]))
def _read_messages(values: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_message(v) or {} for v in values], columns=[*TEXTS, *IDS], dtype=object)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed events of ``message_offset`` and ``value``, and bad messages unchanged in ``bad_value``.

    Every event needs a readable ``event_time_str``; other fields may be NULL or absent.
    """
    read = messages.select("message_offset", "value", _read_messages("value").alias("e"))
    time = parse_utc_millis(F.col("e.event_time_str"))
    good = time.isNotNull()
    return read.select(
        "message_offset",
        (~good).alias("is_bad"),
        *(F.when(good, F.col(f"e.{k}")).alias(k) for k in ("url", "referrer")),
        *(F.when(good, F.col(f"e.{k}")).cast("decimal(20,0)").alias(k) for k in IDS),
        *(F.when(good, F.col(f"e.{k}")).alias(k) for k in ("host", "ip")),
        time.alias("event_time"),
        F.when(~good, F.col("value")).alias("bad_value"),
    )


def ingest_messages(messages: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None):
    """Start the query that writes events to ``is_bad=false`` and bad messages to ``is_bad=true`` in ``out_dir``."""
    return (
        decode_messages(messages)
        .writeStream.format("parquet")
        .partitionBy("is_bad")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def event_message_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode all stored messages of the web-event topic; a later run into ``out_dir`` adds only new files."""
    out = out_dir or run_folder(spark, "event_message_ingest")
    stream = table_stream(spark, tables_dir, "event_messages", EVENT_MESSAGES)
    ingest_messages(stream, f"{out}/events", f"{out}/progress", {"availableNow": True}).awaitTermination()
    return spark.read.schema(EVENTS).parquet(f"{out}/events").select(*COLUMNS)
