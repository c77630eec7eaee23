"""Writers: catalog inserts, upserts, bucketed tables and stored layouts."""

import os

from strata.plans import arena
from strata.sources.writers import (
    bucketed_table,
    create_empty_table,
    insert_append,
    insert_overwrite,
    overwrite_partitions,
    stored_size,
    upsert,
)


def test_insert_append_and_overwrite_by_position(spark, scratch):
    table = create_empty_table(spark, "t_insert", "k INT, v STRING", os.path.join(scratch, "t_insert"), "writers_test")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "key INT, value STRING")  # names differ: position counts
    insert_append(rows, table)
    assert insert_append(rows, table).count() == 4
    assert sorted(insert_overwrite(rows, table).collect()) == sorted(spark.createDataFrame(rows.collect(), "k INT, v STRING").collect())


def test_upsert_replaces_matching_keys_null_safely(spark):
    target = spark.createDataFrame([(1, None, "old"), (2, "x", "old"), (3, "y", "old")], "a INT, b STRING, v STRING")
    updates = spark.createDataFrame([(1, None, "new"), (4, "z", "new")], "a INT, b STRING, v STRING")
    got = sorted((r.a, r.v) for r in upsert(target, updates, ["a", "b"]).collect())
    assert got == [(1, "new"), (2, "old"), (3, "old"), (4, "new")]


def test_bucketed_table_keeps_its_bucket_spec(spark, small_dir, scratch):
    df = spark.read.parquet(os.path.join(small_dir, "match_details.parquet"))
    t = bucketed_table(df, "details_b", "match_id", os.path.join(scratch, "details_b"), 16, "writers_test")
    detail = spark.sql("DESCRIBE TABLE EXTENDED writers_test.details_b").collect()
    info = {r.col_name: r.data_type for r in detail}
    assert info.get("Num Buckets") == "16" and "match_id" in info.get("Bucket Columns", "")
    assert t.count() == df.count()


def test_layout_size_report(spark, small_dir):
    report = arena.match_layout_size_report(spark, small_dir).collect()
    assert [r.layout for r in report] and {r.layout for r in report} == set(arena.LAYOUT_SORTS)
    assert all(r.bytes > 0 and 1 <= r.files <= 10 for r in report)


def test_stored_size_counts_files(spark, scratch):
    path = os.path.join(scratch, "sized")
    spark.range(100).repartition(3).write.parquet(path)
    r = stored_size(spark, path).collect()[0]
    assert r.files == 3 and r.bytes == sum(
        os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet")
    )


def test_partitions_are_gathered_only_on_demand(spark, tmp_path):
    rows = spark.range(0, 30, 1, 3).selectExpr("id", "1 AS part")
    for gather, files in ((True, 1), (False, 3)):
        path = str(tmp_path / str(gather))
        overwrite_partitions(rows, path, ["part"], gather=gather)
        assert spark.read.parquet(path).count() == 30
        assert len(spark.read.parquet(path).inputFiles()) == files
