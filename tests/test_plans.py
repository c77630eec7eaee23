"""Physical plan checks: shuffles, broadcasts, pushdown and the absence of Python in core jobs."""

from strata.plans import arena, games, web


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_bucketed_rollup_has_no_shuffle(spark, small_dir):
    plan = formatted(arena.match_rollup(spark, small_dir))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_core_jobs_run_without_python_workers(spark, small_dir):
    for df in [
        web.web_sessions_batch(spark, small_dir),
        web.device_datelist_bitmask(spark, small_dir),
        web.host_monthly_totals(spark, small_dir),
        games.longest_scoring_streak(spark, small_dir),
        games.best_90_game_stretch(spark, small_dir),
    ]:
        plan = formatted(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_bitmask_needs_no_extra_join(spark, small_dir):
    df = web.device_datelist_bitmask(spark, small_dir)
    tree = df._jdf.queryExecution().optimizedPlan().toString()
    # The only join is the device-dimension lookup that defines the activity rows.
    assert tree.count("Join ") == 1
