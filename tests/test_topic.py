"""The stored topic as a stream: offsets, restarts, replays and late messages. All messages are made up."""

import json
from collections import defaultdict

import pytest

from strata.sources.topic import TopicStream
from strata.streaming import traffic
from strata.streaming.messages import read_message
from strata.streaming.traffic import read_traffic, start_traffic_job, topic_hourly_traffic, topic_stream


def message(host, time, user=None):
    return json.dumps({"host": host, "event_time_str": f"2023-01-{time}.000Z", "user_id": user})


def write(spark, path, first, values):
    rows = [(first + i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "message_offset long, value string").coalesce(1).write.mode("append").parquet(path)


def run(spark, path, out, start=0):
    start_traffic_job(topic_stream(spark, path, start), f"{out}/t", f"{out}/c", {"availableNow": True}).awaitTermination()
    return {(r.host, r.hour_start.strftime("%d %H")): (r.hits, r.visitors) for r in read_traffic(spark, f"{out}/t").collect()}


def test_a_restarted_job_counts_only_new_messages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("strata.sources.loads.MOST_LOADS", 2)
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    write(spark, topic, 0, [message("a", "05T10:00:00", 7), message("a", "05T10:59:59", 7), "no message", None])
    assert run(spark, topic, out) == {("a", "05 10"): (2, 1)}
    assert run(spark, topic, out) == {("a", "05 10"): (2, 1)}
    write(spark, topic, 4, [message("a", "05T11:00:00"), message(None, "04T00:00:00", 2**64)])
    # A late message and another user for the first hour.
    write(spark, topic, 6, [message("a", "05T10:30:00", 8)])
    want = {("a", "05 10"): (3, 2), ("a", "05 11"): (1, 0), (None, "04 00"): (1, 1)}
    assert run(spark, topic, out) == want
    write(spark, topic, 7, [message("b", "06T00:00:00")])
    assert run(spark, topic, out) == want | {("b", "06 00"): (1, 0)}
    # A new job can start anywhere.
    assert run(spark, topic, str(tmp_path / "replay"), start=6) == {("a", "05 10"): (1, 1), ("b", "06 00"): (1, 0)}


def test_tasks_follow_the_messages_and_not_their_offsets(spark, tmp_path):
    topic = str(tmp_path / "topic")
    for first in (3 * 10**9, 0, 10**9):
        write(spark, topic, first, [str(first + i) for i in range(5)])
    stream = TopicStream({"path": topic, "offsetsPerTask": "4"})
    for start, end in ((0, 3 * 10**9 + 5), (2, 10**9 + 3)):
        tasks = stream.partitions({"offset": start}, {"offset": end})
        assert len(tasks) <= 4
        got = [[r["value"] for b in stream.read(t) for r in b.to_pylist()] for t in tasks]
        assert max(map(len, got)) <= 4
        want = [str(first + i) for first in (0, 10**9, 3 * 10**9) for i in range(5) if start <= first + i < end]
        assert sorted(sum(got, []), key=int) == want


def test_a_batch_that_comes_again_is_not_counted_twice(spark, tmp_path):
    add = traffic.visit_writer(str(tmp_path))
    batch = spark.createDataFrame([(0, message("a", "05T10:00:00", 7))], "message_offset long, value string")
    for _ in range(2):
        add(batch, 0)
    assert [r.hits for r in read_traffic(spark, str(tmp_path)).collect()] == [1]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_traffic_of_the_whole_topic(spark, request, which):
    tables = request.getfixturevalue(which)
    want = defaultdict(lambda: [0, set()])
    for r in spark.read.parquet(f"{tables}/event_messages.parquet").collect():
        event = read_message(r.value)
        if event and event["event_time_str"] and len(event["event_time_str"]) == 24:
            hour = want[event["host"], event["event_time_str"][:13]]
            hour[0] += 1
            hour[1] |= {event["user_id"]} - {None}
    got = topic_hourly_traffic(spark, tables).collect()
    assert {(r.host, r.hour_start.strftime("%Y-%m-%dT%H")): (r.hits, r.visitors) for r in got} == {
        k: (n, len(users)) for k, (n, users) in want.items()
    }
