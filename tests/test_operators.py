"""Edge cases of the operators on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F
from strata.operators.activity import (
    bits_text,
    datelist_as_of,
    datelist_bitmask,
    datelist_step,
    first_by_order,
    reduced_month_backfill,
    reduced_month_step,
)
from strata.operators.scd import scd2_backfill, scd2_from_activity, scd2_increment
from strata.operators.sessions import gap_sessions
from strata.operators.streaks import best_rolling_sum, longest_streak
from strata.plans.players import lifecycle_states

D = dt.date


def _runs(df):
    return sorted(((r.k, r.v, r.start, r.end) for r in df.collect()), key=repr)


def test_scd_backfill_runs(spark):
    snaps = spark.createDataFrame(
        [("x", "A", 1), ("x", "A", 2), ("x", "B", 3), ("x", "A", 4),
         ("y", "A", 1), ("y", None, 2), ("y", "A", 3),
         ("z", "A", 1), ("z", "A", 3)],
        "k STRING, v STRING, p INT",
    )
    got = _runs(scd2_backfill(snaps, ["k"], "p", ["v"], 4))
    assert sorted(r for r in got if r[0] == "x") == [("x", "A", 1, 2), ("x", "A", 4, 4), ("x", "B", 3, 3)]
    assert len([r for r in got if r[0] == "y"]) == 3
    assert [r for r in got if r[0] == "z"] == [("z", "A", 1, 3)]
    gaps = _runs(scd2_backfill(snaps.where("k = 'z'"), ["k"], "p", ["v"], 4, break_on_gap=True))
    assert gaps == [("z", "A", 1, 1), ("z", "A", 3, 3)]


def test_scd_increment_branches(spark):
    hist = spark.createDataFrame(
        [("w", "A", 1, 2), ("x", "A", 1, 2), ("y", "A", 1, 2)], "k STRING, v STRING, start INT, end INT"
    )
    snap = spark.createDataFrame([("w", "A"), ("x", "B"), ("z", "A")], "k STRING, v STRING")
    out = scd2_increment(hist, snap, ["k"], ["v"], 3)
    assert _runs(out) == [
        ("w", "A", 1, 3), ("x", "A", 1, 2), ("x", "B", 3, 3), ("y", "A", 1, 2), ("z", "A", 3, 3),
    ]
    assert {r.as_of for r in out.collect()} == {3}


def test_scd_from_activity_equals_step_advance(spark):
    facts = spark.createDataFrame(
        [("a", 1, "X"), ("a", 2, "X"), ("a", 5, "Y"), ("b", 3, None), ("c", 6, "X")],
        "k STRING, p INT, v STRING",
    )
    full = scd2_from_activity(facts, ["k"], "p", ["v"], 6)
    before = scd2_from_activity(facts, ["k"], "p", ["v"], 5).drop("as_of")
    state6 = facts.groupBy("k").agg(F.max_by(F.struct("p", "v"), "p").alias("l")).select(
        "k", F.col("l.v").alias("v"), (F.col("l.p") == 6).alias("is_active")
    )
    stepped = scd2_increment(before, state6, ["k"], ["v", "is_active"], 6)
    cols = ["k", "v", "is_active", "start", "end", "as_of"]
    assert sorted(full.select(cols).collect()) == sorted(stepped.select(cols).collect())
    a = sorted((r.v, r.is_active, r.start, r.end) for r in full.where("k = 'a'").collect())
    assert a == [("X", False, 3, 4), ("X", True, 1, 2), ("Y", False, 6, 6), ("Y", True, 5, 5)]


def test_datelist_keeps_each_browser_apart(spark):
    prev = spark.createDataFrame([], "u INT, b STRING, dates ARRAY<DATE>")
    day1 = spark.createDataFrame([(1, "a")], "u INT, b STRING")
    day2 = spark.createDataFrame([(1, "b")], "u INT, b STRING")
    s1 = datelist_step(prev, day1, ["u", "b"], D(2023, 1, 1), "dates").drop("date")
    s2 = datelist_step(s1, day2, ["u", "b"], D(2023, 1, 2), "dates")
    got = {r.b: r.dates for r in s2.collect()}
    assert got == {"a": [D(2023, 1, 1)], "b": [D(2023, 1, 2)]}


def test_datelist_as_of_equals_daily_steps(spark):
    rows = [(1, None, D(2023, 1, d)) for d in (1, 3, 4)] + [(2, "x", D(2023, 1, 2)), (2, "x", D(2023, 1, 2))]
    act = spark.createDataFrame(rows, "u INT, b STRING, d DATE")
    state = spark.createDataFrame([], "u INT, b STRING, dates ARRAY<DATE>")
    for day in range(1, 5):
        state = datelist_step(state, act.where(F.col("d") == D(2023, 1, day)), ["u", "b"], D(2023, 1, day), "dates").drop("date")
    one_pass = datelist_as_of(act, ["u", "b"], "d", D(2023, 1, 4), "dates")
    assert sorted(state.collect()) == sorted(one_pass.collect())


def test_bitmask_positions(spark):
    df = spark.createDataFrame([([D(2023, 1, 31), D(2023, 1, 30), D(2023, 1, 1), D(2022, 12, 1)],)], "d ARRAY<DATE>")
    r = df.select(
        datelist_bitmask(F.col("d"), D(2023, 1, 31)).alias("m"),
        datelist_bitmask(F.col("d"), D(2023, 1, 31), include_as_of=False).alias("old"),
        bits_text(datelist_bitmask(F.col("d"), D(2023, 1, 31))).alias("bits"),
    ).collect()[0]
    assert r.m == 0xC0000002
    assert r.old == 0x80000004
    assert r.bits == "11000000000000000000000000000010"
    assert r.bits.count("1") == 3


def test_reduced_month_rerun_sets_not_adds(spark):
    schema = "month_start DATE, h STRING, hits ARRAY<BIGINT>"
    state = spark.createDataFrame([], schema)
    loads = [(3, 2), (5, 1), (5, 1)]
    for day, hits in loads:
        today = spark.createDataFrame([("h1", hits)], "h STRING, hits BIGINT")
        changed = reduced_month_step(state, today, ["h"], D(2023, 1, day), ["hits"])
        kept = state.join(changed.select("month_start", "h"), ["month_start", "h"], "left_anti")
        state = spark.createDataFrame(kept.unionByName(changed).collect(), schema)
    arr = state.collect()[0].hits
    assert arr[:5] == [0, 0, 2, 0, 1] and len(arr) == 31 and sum(arr) == 3
    daily = spark.createDataFrame([("h1", D(2023, 1, 3), 2), ("h1", D(2023, 1, 5), 1)], "h STRING, day DATE, hits BIGINT")
    assert reduced_month_backfill(daily, ["h"], "day", ["hits"], D(2023, 1, 1)).collect()[0].hits == arr


def test_lifecycle_states_example(spark):
    facts = spark.createDataFrame([("p", 1, 10.0), ("p", 2, None), ("p", 5, 12.0)], "player_name STRING, season INT, pts FLOAT")
    got = lifecycle_states(facts, 5).orderBy("current_season").collect()
    assert [r.state for r in got] == ["New", "Continued Playing", "Retired", "Stayed Retired", "Returned from Retirement"]
    assert [r.points for r in got] == [10.0, 10.0, 10.0, 10.0, 12.0]
    assert [r.last_active_season for r in got] == [1, 2, 2, 2, 5]


def test_rolling_and_streaks(spark):
    wins = spark.createDataFrame([("t", i, w) for i, w in enumerate([1, 1, 0, 1, 1, 1])], "k STRING, g INT, win INT")
    assert best_rolling_sum(wins, ["k"], ["g"], "win", 3).collect()[0].best == 3
    pts = spark.createDataFrame(
        [("a", 1, 11), ("a", 2, 10), ("a", 3, 11), ("b", 1, 5), ("b", 2, 5), ("b", 3, None)],
        "k STRING, g INT, pts INT",
    )
    got = {r.k: r.longest_streak for r in longest_streak(pts, ["k"], ["g"], F.col("pts") > 10).collect()}
    assert got == {"a": 1, "b": 0}


def test_gap_sessions_boundaries(spark):
    def t(s):
        return dt.datetime.fromisoformat(f"2023-01-01T{s}")

    rows = [("k", t("00:00:00"), "/"), ("k", t("00:05:00"), "/"), ("k", t("00:10:00.001"), None),
            ("k", t("00:59:59"), "/"), ("k", t("01:00:01"), "/")]
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP, url STRING")
    got = sorted((r.session_start, r.event_count) for r in gap_sessions(df, ["k"], "ts", "5 minutes", F.col("url")).collect())
    assert got == [(t("00:00:00"), 2), (t("00:10:00.001"), 0), (t("00:59:59"), 2)]


def test_first_by_order_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, 5, "x"), (1, "Chrome", 9, "y"), (1, "Chrome", 7, None), (2, None, None, "z")],
        "id INT, browser STRING, version INT, os STRING",
    )
    got = {r.id: (r.browser, r.version, r.os) for r in first_by_order(df, ["id"], ["browser", "version", "os"]).collect()}
    assert got == {1: ("Chrome", 7, None), 2: (None, None, "z")}


def test_gap_exactly_five_minutes_stays_in_session(spark):
    rows = [("k", dt.datetime(2023, 1, 1, 0, 0, 0)), ("k", dt.datetime(2023, 1, 1, 0, 5, 0)), ("k", dt.datetime(2023, 1, 1, 0, 10, 1))]
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP")
    got = sorted(r.event_count for r in gap_sessions(df, ["k"], "ts", "5 minutes").collect())
    assert got == [1, 2]
