"""Jobs that run again into the same folder, and loads that start part-way."""

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from strata.plans import  games, players, web
from strata.sources.images import png_label_index
from strata.sources.storage import run_database
from strata.sources.writers import overwrite_partitions


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


LAST_DAYS = {"last_day": dt.date(2023, 1, 4)}


@pytest.mark.parametrize(
    "job, start, whole",
    [
        (players.players_cumulative_load, {"first_season": 1998, "last_season": 1998}, {"last_season": 1998}),
        (web.device_activity_datelist, {"first_day": dt.date(2023, 1, 4)} | LAST_DAYS, LAST_DAYS),
        (web.host_activity_datelist, {"first_day": dt.date(2023, 1, 4)} | LAST_DAYS, LAST_DAYS),
        (web.host_activity_reduced, {"first_day": dt.date(2023, 1, 4)} | LAST_DAYS, LAST_DAYS),
    ],
    ids=["players", "devices", "hosts", "reduced"],
)
def test_rerun_of_the_last_period_keeps_the_history(spark, small_dir, tmp_path, job, start, whole):
    before = job(spark, small_dir, str(tmp_path), **whole).collect()
    spark.catalog.clearCache()
    after = job(spark, small_dir, str(tmp_path), **start).collect()
    assert sorted(map(str, before)) == sorted(map(str, after))


def test_folders_with_a_common_beginning_have_their_own_database():
    assert run_database("/a/players_history_2021") != run_database("/a/players_history_2022")


def test_a_partition_gets_few_files(spark, tmp_path):
    rows = spark.range(4000).repartition(16).withColumn("day", F.col("id") % 5)
    overwrite_partitions(rows, str(tmp_path / "days"), ["day"])
    assert len(list((tmp_path / "days").rglob("*.parquet"))) <= 10


def test_png_header(spark):
    # The beginning of a made-up 3 x 2 colour image.
    header = b"\x89PNG\r\n\x1a\n\0\0\0\rIHDR" + bytes([0, 0, 0, 3, 0, 0, 0, 2, 8, 2, 0, 0, 0])
    good = header + zlib.crc32(header[12:]).to_bytes(4, "big")
    rows = [("f/label=4/a.png", bytearray(good)), ("f/label=4/b.png", None), ("f/label=4/c.png", bytearray(b"GIF"))]
    got = png_label_index(spark.createDataFrame(rows, "path string, content binary")).collect()
    assert [tuple(r) for r in got] == [("f/label=4/a.png", 2, 3, 3, 16, "4")]


def test_referrers(spark, tmp_path):
    seen = [None, "-", "HTTPS://u@Site.org:80/x?y", "http://site.org", "site.org", "http:///x"]
    rows = [("/", r, None, None, "h", "ip", None, None) for r in seen]
    schema = (
        "url string, referrer string, user_id decimal(20,0), device_id decimal(20,0), host string, ip string, "
        "event_time string, ingested_at timestamp"
    )
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "web_events.parquet"))
    got = {r["referrer_domain"]: (r["hits"], round(r["share"], 3)) for r in web.host_referrer_profile(spark, str(tmp_path)).collect()}
    assert got == {d: (2, 0.333) for d in ("(direct)", "site.org", "(other)")}


def test_browser_changes_hold_all_browsers(spark, small_dir):
    changes = web.user_browser_changes(spark, small_dir)
    browsers = web.device_daily_activity(spark, small_dir).where("browser_type is not null").select("user_id", "browser_type")
    listed = changes.select("user_id", F.explode(F.concat("kept", "gained", "dropped")).alias("browser_type"))
    assert same(listed, browsers.distinct())
