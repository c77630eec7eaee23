"""The points forecast beats the plain guess and never looks ahead."""

import math

import pytest
from pyspark.sql import functions as F

from strata.plans.forecast import player_points_forecast


def table(spark, rows, path):
    spark.createDataFrame(rows, "player_name string, season int, pts float").write.parquet(f"{path}/player_seasons.parquet")
    return {(r.player_name, r.season): r for r in player_points_forecast(spark, str(path)).collect()}


def test_forecast_beats_the_plain_guess(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = {(r.player_name, r.season): r.forecast for r in player_points_forecast(spark, tables).collect()}
    seasons = {(r.player_name, r.season): r.pts for r in spark.read.parquet(f"{tables}/player_seasons.parquet").collect()}
    last, want, errors = {}, set(), []
    for (name, season), pts in sorted(seasons.items(), key=lambda x: x[0][1]):
        if name in last:
            want.add((name, season))
            if pts is not None:
                errors.append((abs(got[name, season] - pts), abs(last[name] - pts)))
        if pts is not None:
            last[name] = pts
    assert got.keys() == want and len(errors) >= 1000
    assert sum(e for e, _ in errors) <= 0.95 * sum(e for _, e in errors)


def test_later_seasons_change_nothing(spark, tmp_path):
    rows = [(f"p{i}", 2000 + s, float((i * 7 + s * 3) % 20)) for i in range(30) for s in range(6)]
    odd = [("nan", 2000, math.nan), ("nan", 2001, 3.0), ("nan", 2002, math.inf), ("nan", 2003, None), ("big", 2000, 3e38), ("big", 2001, 1.0)]
    before = table(spark, rows + rows[:5] + odd, tmp_path / "a")
    changed = [(n, s, p if s < 2003 else 99.0) for n, s, p in rows + odd]
    after = table(spark, changed, tmp_path / "b")
    assert all(after[k].forecast == pytest.approx(r.forecast, rel=1e-12) for k, r in before.items() if k[1] <= 2003)
    assert ("nan", 2001) not in before and ("nan", 2002) in before and ("nan", 2003) in before
    assert all(math.isfinite(r.forecast) for r in before.values())


def test_empty_table(spark, tmp_path):
    assert table(spark, [], tmp_path / "none") == {}
