"""The streaming session job: equal to batch sessions, and safe across a restart."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from strata.plans.web import sessions
from strata.sources.loads import LoadedTable
from strata.sources.schemas import WEB_EVENTS
from strata.sources.tables import read_table
from strata.streaming.sessions import STORED_SESSIONS, decode_json_events, read_session_table, session_writer, start_session_job


def _run(spark, events_dir, marker_dir, out, ckpt):
    stream = spark.readStream.schema(WEB_EVENTS).parquet(events_dir).unionByName(
        spark.readStream.schema(WEB_EVENTS).parquet(marker_dir)
    )
    job = start_session_job(stream, out, ckpt, trigger={"availableNow": True})
    job.await_done()


def test_restart_neither_loses_nor_double_counts(spark, small_dir, scratch):
    base = os.path.join(scratch, "stream-restart")
    events_dir, marker_dir = os.path.join(base, "events"), os.path.join(base, "marker")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    events = read_table(spark, small_dir, "web_events")
    cut = events.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    events.where(F.col("ingested_at") < cut).write.parquet(events_dir)
    spark.createDataFrame([], WEB_EVENTS).write.parquet(marker_dir)

    _run(spark, events_dir, marker_dir, out, ckpt)
    partial = read_session_table(spark, out).count()

    events.where(F.col("ingested_at") >= cut).write.mode("append").parquet(events_dir)
    # Made-up end-of-stream row: far-future time, no url, an ip and host no event uses.
    marker = [(None, None, None, None, "end.invalid", "0.0.0.0", "2999-01-01T00:00:00.000Z", dt.datetime(2999, 1, 1))]
    spark.createDataFrame(marker, WEB_EVENTS).write.mode("append").parquet(marker_dir)
    _run(spark, events_dir, marker_dir, out, ckpt)

    streamed = read_session_table(spark, out)
    batch = sessions(events).select("ip", "host", F.col("session_start").alias("session_time"), "event_count")
    assert partial > 0
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_unreadable_times_are_quarantined(spark, odd_dir, scratch):
    base = os.path.join(scratch, "stream-quarantine")
    events = read_table(spark, odd_dir, "web_events")
    events_dir = os.path.join(base, "events")
    events.write.parquet(events_dir)
    stream = spark.readStream.schema(WEB_EVENTS).parquet(events_dir)
    job = start_session_job(stream, os.path.join(base, "out"), os.path.join(base, "ckpt"), trigger={"availableNow": True})
    job.await_done()
    quarantined = spark.read.schema(WEB_EVENTS).parquet(os.path.join(base, "out", "quarantine"))
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
    expected = events.where(~F.coalesce(F.col("event_time").rlike(pattern), F.lit(False)))
    assert quarantined.count() == expected.count() > 0


def test_late_rows_follow_the_watermark(spark, scratch):
    base = os.path.join(scratch, "stream-late")
    events_dir, out, ckpt = os.path.join(base, "events"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    batches = [
        ["00:00:00", "00:05:00"],
        ["01:00:00"],
        ["01:00:05"],
        ["00:01:00", "00:58:00"],  # 00:01 is behind the watermark; 00:58 still joins an open session
        ["03:00:00"],
    ]
    for i, times in enumerate(batches):
        rows = [
            ("/", None, None, None, "h.example", "10.0.0.1", f"2023-01-01T{t}.000Z", dt.datetime(2023, 1, 1, 3, 0, i))
            for t in times
        ]
        spark.createDataFrame(rows, WEB_EVENTS).write.mode("append").parquet(events_dir)
        stream = spark.readStream.schema(WEB_EVENTS).parquet(events_dir)
        start_session_job(stream, out, ckpt, trigger={"availableNow": True}).await_done()
    got = sorted((r.session_time, r.event_count) for r in read_session_table(spark, out).collect())
    assert got == [(dt.datetime(2023, 1, 1, 0, 0), 2), (dt.datetime(2023, 1, 1, 0, 58), 3)]


def test_json_events_reach_the_given_sink_and_broken_ones_keep_their_payload(spark, tmp_path):
    def record(time):
        return json.dumps({"url": "/", "host": "h.example", "ip": "10.0.0.1", "event_time": f"2023-01-01T{time}.000Z"})

    # Made-up records; the second is deliberately cut off.
    broken = '{"url": "/", "host": "h.exa'
    (tmp_path / "in").mkdir()
    seen = []
    for i, lines in enumerate([[record("00:00:00"), broken, record("00:01:00")], [record("02:00:00")]]):
        (tmp_path / "in" / f"{i}.json").write_text("\n".join(lines))
        messages = spark.readStream.text(str(tmp_path / "in")).withColumn("timestamp", F.current_timestamp())
        start_session_job(
            decode_json_events(messages), str(tmp_path / "out"), str(tmp_path / "ckpt"), trigger={"availableNow": True},
            sink=lambda batch, batch_id: seen.extend(batch.collect()),
        ).await_done()
    assert [(r.ip, r.session_time, r.event_count) for r in seen] == [("10.0.0.1", dt.datetime(2023, 1, 1), 2)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r.payload, r.event_time) for r in bad] == [(broken, None)]
    assert not (tmp_path / "out" / "sessions").exists()


def test_sessions_are_merged_when_written(spark, tmp_path, monkeypatch):
    """A replayed batch, and a replayed stream, leave one stored row per key and few files."""
    monkeypatch.setattr("strata.sources.loads.MOST_LOADS", 2)
    table, start = str(tmp_path / "sessions"), dt.datetime(2023, 1, 1)
    write = session_writer(table)
    schema = "ip STRING, host STRING, session_time TIMESTAMP, event_count BIGINT"
    for batch_id, count in [(0, 1), (0, 1), (1, 2), (2, 3), (3, 4)]:
        write(spark.createDataFrame([("10.0.0.1", "h.example", start, count), (None, "h", start, 1)], schema), batch_id)
    assert sorted((r.event_count) for r in read_session_table(spark, str(tmp_path)).collect()) == [1, 4]
    stored = LoadedTable(spark, table, STORED_SESSIONS)
    assert len(stored.live()) == 2 and stored.read().count() == 4
