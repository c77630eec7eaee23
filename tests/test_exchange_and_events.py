"""Peaks, text exchange, separation, funnel, arrival loads and message decoding."""

import datetime as dt
import os
from collections import Counter

import pytest

from strata.plans import fire_calls, web
from strata.sources.delimited import load_delimited, write_delimited
from strata.sources.tables import read_table
from strata.streaming.messages import decode_messages, event_message_ingest
from tests.oracle import assert_same

CASES = [
    (fire_calls.daily_peak_units_en_route, fire_calls.DAILY_PEAK_UNITS_EN_ROUTE_SQL),
    (fire_calls.fire_calls_csv_exchange, fire_calls.FIRE_CALLS_CSV_EXCHANGE_SQL),
    (web.host_signup_funnel, web.HOST_SIGNUP_FUNNEL_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), sql, tables)


def test_peak_at_midnight_and_on_a_tie(spark):
    def at(day, hour):
        return dt.datetime(2020, 1, day, hour)

    trips = [(at(1, 10), at(1, 12)), (at(1, 12), at(1, 13)), (at(1, 23), at(2, 1)), (at(2, 1), at(2, 2)), (at(3, 5), at(3, 5))]
    df = spark.createDataFrame(trips, "a timestamp_ntz, b timestamp_ntz")
    assert sorted(map(tuple, fire_calls.peak_overlap(df, "a", "b").collect())) == [
        (dt.date(2020, 1, 1), 1, at(1, 10)), (dt.date(2020, 1, 2), 1, at(2, 0)),
    ]


def test_delimited_text_keeps_every_value(spark, tmp_path):
    texts = [None, "", " a ", "\\N", "\\", "\\\\n", "\\n", "a\nb\r\nc\r", 'say "hi", \\"you\\"', "é漢🙂", ",", '"', "\t", "#x", "null"]
    rows = [(t, i / 7, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "a string, n float, b string")
    write_delimited(df, str(tmp_path / "out"))
    got = load_delimited(spark, str(tmp_path / "out"), df.schema)
    assert Counter(got.collect()) == Counter(df.collect())


def test_arrivals_loaded_again_change_nothing(spark, small_dir, tmp_path):
    first = web.web_events_arrival_load(spark, small_dir, str(tmp_path)).collect()
    again = web.web_events_arrival_load(spark, small_dir, str(tmp_path))
    assert Counter(again.collect()) == Counter(first)
    assert_same(again, web.WEB_EVENTS_ARRIVAL_LOAD_SQL, small_dir)
    stored = spark.read.parquet(str(tmp_path / "web_events")).select(*web.TYPED_EVENT_COLUMNS)
    assert_same(stored, web.WEB_EVENTS_DAILY_LOAD_SQL, small_dir)


def test_messages_are_events_or_kept_unchanged(spark):
    time = '"event_time_str": "2023-01-08T03:00:52.243Z"'
    # Made-up messages, most of them deliberately broken.
    good = [
        "{%s}" % time,
        ' {"user_id": 18446744073709551615, "url": "/é\\n", "more": [1.5, {"a": 12345678901234567890123}], %s}\n' % time,
        '{"url": null, "URL": 5, %s}' % time,
    ]
    bad = [
        None, "", "5", "[]", "{%s" % time, "{%s} {%s}" % (time, time), "[{%s}]" % time, '{"url": "/"}', '{"event_time_str": "x"}',
        '{"user_id": "7", %s}' % time, '{"user_id": 1.0, %s}' % time, '{"user_id": 123456789012345678901, %s}' % time,
        '{"url": 5, %s}' % time, '{"ip": true, %s}' % time, '{"x": NaN, %s}' % time,
    ]
    df = spark.createDataFrame(list(enumerate([*good, *bad])), "message_offset long, value string")
    got = sorted(decode_messages(df).collect())
    assert [r.is_bad for r in got] == [False] * len(good) + [True] * len(bad)
    assert [r.bad_value for r in got] == [None] * len(good) + bad
    assert (int(got[1].user_id), got[1].url, got[2].url) == (18446744073709551615, "/é\n", None)
    assert all(r[2:9] == (None,) * 7 for r in got[len(good):])


def test_ingest_again_repeats_no_message(spark, odd_dir, tmp_path):
    for _ in range(2):
        got = event_message_ingest(spark, odd_dir, str(tmp_path))
    assert got.count() == read_table(spark, odd_dir, "event_messages").count() > 0
    assert {p for p in os.listdir(tmp_path / "events") if p.startswith("is_bad")} == {"is_bad=false", "is_bad=true"}
