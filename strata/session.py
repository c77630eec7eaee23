"""Session construction for command-line runs and tests.

Jobs never change session settings themselves; they read what the session
provides. This module is only used where a session has to be created.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "strata",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and no web UI.

    ``checkpoint_dir`` is applied only when the session has none yet, so a
    cluster-provided shared checkpoint folder always wins.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Tables bucketed on a leading join key (match_id) then join on (match_id, player)
        # without a shuffle; bucketing on the key already co-locates both sides.
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        if not spark.conf.get("spark.checkpoint.dir", None):
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
