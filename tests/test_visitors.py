"""Levels of daily traffic, silent days and device lookups."""

import itertools
import math
import random
from fractions import Fraction

import pytest

from strata.operators.levels import levels
from strata.plans import visitors
from tests.oracle import assert_same


def plain_levels(series):
    """The best of all splits, one by one."""
    n = len(series)
    noise = sum((a - b) ** 2 for a, b in zip(series, series[1:])) / (n - 1) / 2
    best = None
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            runs = list(zip((0, *cuts), (*cuts, n)))
            parts = [series[a:b] for a, b in runs]
            error = sum(sum(v * v for v in p) - Fraction(sum(p) ** 2, len(p)) for p in parts)
            total = float(error) + 2 * noise * math.log(n) * len(runs)
            if best is None or total < best[0] - 1e-9:
                best = total, [(a, b - 1) for a, b in runs]
    return best[1]


def test_levels_are_the_best_of_all_splits():
    rng = random.Random(2)
    assert levels([5] * 31) == [(0, 30)] and levels([]) == [] and levels([3]) == [(0, 0)]
    assert levels([0] * 10 + [100] * 21) == [(0, 9), (10, 30)]
    for _ in range(150):
        series = [rng.choice([0, 10]) * rng.choice([0, 1]) + rng.choice([0, 0, 1, 30]) for _ in range(rng.choice([2, 5, 9]))]
        assert levels(series) == plain_levels(series), series


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(visitors.host_silent_days(spark, tables), visitors.HOST_SILENT_DAYS_SQL, tables)
    assert_same(visitors.conflicting_device_events(spark, tables), visitors.CONFLICTING_DEVICE_EVENTS_SQL, tables)


def test_runs_of_a_host_cover_the_month_once(spark, small_dir):
    runs = {}
    for r in visitors.host_traffic_levels(spark, small_dir).collect():
        runs.setdefault(r.host, []).append(r)
    hits = {}
    for r in visitors.host_days(spark, small_dir).where("day between '2023-01-01' and '2023-01-31'").collect():
        hits.setdefault(r.host, [0] * 31)[r.day.day - 1] = r.hits
    assert runs.keys() == hits.keys()
    for host, found in runs.items():
        found = sorted((r.from_date.day - 1, r.to_date.day - 1, r.daily_hits) for r in found)
        assert [(a, b) for a, b, _ in found] == levels(hits[host])
        assert all(mean == sum(hits[host][a : b + 1]) / (b + 1 - a) for a, b, mean in found)


def test_a_device_lookup_skips_most_of_the_stored_events(spark, tmp_path, monkeypatch):
    events = spark.range(400_000).selectExpr(
        "cast(id % 40000 as decimal(20,0)) as device_id", "'10.0.0.1' as ip", "cast(id as string) as event_time"
    )
    visitors.store_by_device(events, str(tmp_path / "events"))
    stored, wanted = spark.read.orc(str(tmp_path / "events")), events.where("device_id in (7, 7777)").select("device_id").distinct()
    found = visitors.events_of_devices(stored, wanted)
    assert found.count() == 20

    plan = found.groupBy().count()
    plan.collect()
    metrics, nodes = [], [plan._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        if hasattr(node, "plan") and "QueryStage" in node.getClass().getSimpleName():
            nodes.append(node.plan())
        if "FileSourceScan" in node.getClass().getSimpleName():
            metrics.append(node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert metrics and 20 <= sum(metrics) <= 100_000

    monkeypatch.setattr(visitors, "MOST_LOOKUPS", 1)
    assert visitors.events_of_devices(stored, wanted).count() == 20
