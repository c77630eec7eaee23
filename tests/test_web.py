import pytest

from strata.plans import web
from tests.oracle import assert_same, duck_rows

CASES = [
    (web.web_events_daily_load, web.WEB_EVENTS_DAILY_LOAD_SQL),
    (web.devices_dimension_clean, web.DEVICES_DIMENSION_CLEAN_SQL),
    (web.device_daily_activity, web.DEVICE_DAILY_ACTIVITY_SQL),
    (web.device_activity_datelist, web.DEVICE_ACTIVITY_DATELIST_SQL),
    (web.device_datelist_bitmask, web.DEVICE_DATELIST_BITMASK_SQL),
    (web.user_weekly_monthly_active, web.USER_WEEKLY_MONTHLY_ACTIVE_SQL),
    (web.user_browser_sets, web.USER_BROWSER_SETS_SQL),
    (web.host_activity_datelist, web.HOST_ACTIVITY_DATELIST_SQL),
    (web.host_activity_reduced, web.HOST_ACTIVITY_REDUCED_SQL),
    (web.host_monthly_totals, web.HOST_MONTHLY_TOTALS_SQL),
    (web.orphan_device_events, web.ORPHAN_DEVICE_EVENTS_SQL),
    (web.web_sessions_batch, web.WEB_SESSIONS_BATCH_SQL),
    (web.session_avg_by_start, web.SESSION_AVG_BY_START_SQL),
    (web.session_avg_by_host, web.SESSION_AVG_BY_HOST_SQL),
    (web.user_growth_accounting, web.USER_GROWTH_ACCOUNTING_SQL),
    (web.daily_growth_summary, web.DAILY_GROWTH_SUMMARY_SQL),
    (web.user_retention_cohorts, web.USER_RETENTION_COHORTS_SQL),
    (web.host_weekly_rollup, web.HOST_WEEKLY_ROLLUP_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), sql, tables)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_visitors_within_error(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["host"]: r["approx_visitors"] for r in web.host_monthly_visitors_approx(spark, tables).collect()}
    _, exact = duck_rows(
        f"SELECT host, count(DISTINCT user_id) FROM ({web._READABLE_EVENTS}) "
        "WHERE user_id IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' GROUP BY host",
        tables,
    )
    assert set(got) == {h for h, _ in exact}
    for host, n in exact:
        assert abs(got[host] - n) <= max(0.05 * n, 3), (host, got[host], n)


def test_daily_load_rerun_replaces_days(spark, small_dir, scratch):
    import os

    out = os.path.join(scratch, "daily-load-rerun")
    first = web.web_events_daily_load(spark, small_dir, out_dir=out).count()
    again = web.web_events_daily_load(spark, small_dir, out_dir=out)
    assert again.count() == first
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0
