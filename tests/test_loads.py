"""Append-only tables: repeated, broken-off and competing loads."""

import pytest
from py4j.protocol import Py4JJavaError

from strata.plans.fire_calls import CALL_LOG_APPEND_SQL, call_log_append
from strata.sources.loads import LoadedTable
from tests.oracle import assert_same

SCHEMA = "id INT, v STRING"


def rows(spark, *ids):
    return spark.createDataFrame([(i, str(i)) for i in ids], SCHEMA)


def stored(table):
    return sorted(r.id for r in table.read().collect())


def test_call_log_matches_sql(spark, odd_dir):
    assert_same(call_log_append(spark, odd_dir), CALL_LOG_APPEND_SQL, odd_dir)


def test_a_second_run_of_the_call_log_adds_only_new_calls(spark, small_dir, tmp_path):
    calls = spark.read.parquet(f"{small_dir}/fire_calls.parquet")
    calls.where("CallDate like '0_/%/2016'").write.parquet(str(tmp_path / "one/fire_calls.parquet"))
    first = call_log_append(spark, str(tmp_path / "one"), str(tmp_path / "out")).collect()
    again = call_log_append(spark, str(tmp_path / "one"), str(tmp_path / "out")).collect()
    assert len(first) > 3 and {r.rows_added for r in again} == {0}
    assert {r.rows_total for r in again} == {max(r.rows_total for r in first)}


def test_a_load_that_broke_off_is_repeated_without_gaps_or_repeats(spark, tmp_path, monkeypatch):
    table = LoadedTable(spark, str(tmp_path), SCHEMA)
    table.append_missing(rows(spark, 1, 2, 2), "a", ["id"])
    with monkeypatch.context() as broken:
        # The rows are written, but their record is not.
        broken.setattr("strata.sources.loads.write_once", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.append(rows(spark, 3), "b")
    table = LoadedTable(spark, str(tmp_path), SCHEMA)
    assert stored(table) == [1, 2] and not table.has("b")
    assert table.append_missing(rows(spark, 3, 4), "b", ["id"]).total == 4
    assert table.append_missing(rows(spark, 3, 4, 5), "b", ["id"]).rows == 1
    assert stored(LoadedTable(spark, str(tmp_path), SCHEMA)) == [1, 2, 3, 4, 5]


def test_only_one_of_two_competing_loads_is_recorded(spark, tmp_path):
    one, two = (LoadedTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    one.append(rows(spark, 1), "a")
    with pytest.raises(Py4JJavaError, match="Exists"):
        two.append(rows(spark, 1), "a")
    assert stored(LoadedTable(spark, str(tmp_path), SCHEMA)) == [1]


def test_a_load_can_replace_all_earlier_ones(spark, tmp_path):
    table = LoadedTable(spark, str(tmp_path), SCHEMA)
    for i in range(3):
        table.append(rows(spark, i), str(i))
    table.append(table.read(), "merged", replaces=True)
    table.append(rows(spark, 9), "3")
    again = LoadedTable(spark, str(tmp_path), SCHEMA)
    assert stored(again) == [0, 1, 2, 9] and len(again.live()) == 2 and again.loads[-1].total == 4 and again.has("1")
