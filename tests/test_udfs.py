"""Each Python form equals its native expression on real rows (NULLs included)."""

from pyspark.sql import functions as F

from strata.functions import udfs
from strata.sources.tables import read_table


def _seasons(spark, tables):
    return read_table(spark, tables, "player_seasons").select(
        "player_name", "season", F.col("gp").cast("long").alias("gp"), "pts"
    )


def test_scalar_udfs_equal_native(spark, odd_dir):
    df = _seasons(spark, odd_dir)
    got = df.select(
        udfs.cube_udf()(F.col("gp")).alias("a"),
        udfs.pandas_cube_udf()(F.col("gp")).alias("b"),
        udfs.pandas_cube_batches_udf()(F.col("gp")).alias("c"),
        udfs.area_udf()(F.col("gp"), F.col("season").cast("long")).alias("d"),
        udfs.pandas_weighted_udf()(F.col("pts"), F.col("gp")).alias("e"),
        udfs.cube(F.col("gp")).alias("na"),
        (F.col("gp") * F.col("season")).alias("nd"),
        (F.col("pts").cast("double") * F.col("gp")).alias("ne"),
    ).collect()
    assert any(r.na is None for r in got)
    for r in got:
        assert r.a == r.b == r.c == r.na
        assert r.d == r.nd
        assert (r.e is None and r.ne is None) or abs(r.e - r.ne) < 1e-9


def test_sql_registration(spark, small_dir):
    udfs.register_sql_functions(spark)
    _seasons(spark, small_dir).createOrReplaceTempView("seasons_for_udf")
    bad = spark.sql(
        "SELECT count(*) FROM seasons_for_udf WHERE NOT (cube(gp) <=> gp * gp * gp) OR NOT (area(gp, 2) <=> gp * 2)"
    ).collect()[0][0]
    assert bad == 0


def test_grouped_forms_equal_native(spark, odd_dir):
    df = _seasons(spark, odd_dir)
    med = {r.season: r.m for r in df.groupBy("season").agg(udfs.pandas_median_udf()(F.col("pts")).alias("m")).collect()}
    native = {r.season: r.m for r in df.groupBy("season").agg(F.median("pts").alias("m")).collect()}
    assert med.keys() == native.keys()
    for k in med:
        assert (med[k] is None and native[k] is None) or abs(med[k] - native[k]) < 1e-6

    shares = udfs.per_group_share(df, ["season"], "pts")
    totals = df.groupBy("season").agg(F.sum("pts").alias("t"))
    check = shares.join(totals, "season").where(
        F.col("share").isNotNull() & (F.abs(F.col("share") * F.col("t") - F.col("pts")) > 1e-3)
    )
    assert check.count() == 0 and shares.count() == df.count()

    ratio = udfs.batch_ratio(df, "pts", "gp", "ppg").collect()
    for r in ratio:
        expect = None if r.pts is None or not r.gp else r.pts / r.gp
        assert (r.ppg is None and expect is None) or abs(r.ppg - expect) < 1e-6

    counts = udfs.cogrouped_counts(df, df.where("gp > 40"), "season")
    native_counts = df.groupBy("season").agg(F.count("*").alias("l"), F.count_if(F.col("gp") > 40).alias("r"))
    got = {r.season: (r.left_rows, r.right_rows) for r in counts.collect()}
    assert got == {r.season: (r.l, r.r) for r in native_counts.collect()}
