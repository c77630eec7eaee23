"""Forecasts of a player's points from earlier seasons.

The plain guess is that a player scores as before. How far to move away from
it is learned from all players' earlier seasons: towards their own average,
towards the league, and with the last change. Spark sums up the products of
the features once per season, and each season's weights come from the sums of
the seasons before it. So training data never leaves the cluster, and no
season can see itself or a later one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from strata.sources.tables import read_table

# Pulls the weights to 0, the plain guess, as long as there is little to learn from.
CAUTION = 10.0
FEATURES = 5


def known_before(seasons: DataFrame) -> DataFrame:
    """Each season of a player with an earlier known one: ``last`` points and the ``features``."""
    career = Window.partitionBy("player_name").orderBy("season")
    before = career.rowsBetween(Window.unboundedPreceding, -1)
    # Figures that no player reaches would drown all others in the sums.
    points = F.when(F.abs("pts") < 1e6, F.col("pts").cast("double"))
    last = F.last("usable", ignorenulls=True).over(before)
    rows = seasons.withColumn("usable", points).withColumns({
        "last": F.last("known", ignorenulls=True).over(before),
        "recent": last,
        "mean": F.avg("usable").over(before),
        "peak": F.max("usable").over(before),
        "first": F.min(F.when(F.col("known").isNotNull(), F.col("season"))).over(before),
    })
    change: list[Column] = [
        F.lit(1.0),
        F.col("recent"),
        F.col("mean") - F.col("recent"),
        F.col("peak") - F.col("recent"),
        F.least(F.col("season") - F.col("first"), F.lit(30)).cast("double"),
    ]
    features = F.transform(F.array(*change), lambda x: F.coalesce(x, F.lit(0.0)))
    return rows.where("last is not null").select("player_name", "season", "pts", "usable", "last", "recent", features.alias("features"))


@F.pandas_udf(ArrayType(DoubleType()))
def solved(products: pd.Series, targets: pd.Series) -> pd.Series:
    """Weights that fit the summed products of features to those with the target."""

    def one(xx: np.ndarray | None, xy: np.ndarray | None) -> np.ndarray:
        if xx is None or xy is None:
            return np.zeros(FEATURES)
        square = np.asarray(xx, float).reshape(FEATURES, FEATURES)
        return np.linalg.solve(square + CAUTION * np.eye(FEATURES), np.asarray(xy, float))

    return pd.Series([one(*pair) for pair in zip(products, targets)])


def season_weights(rows: DataFrame) -> DataFrame:
    """The weights of each ``season``, from all seasons before it."""
    x, k = F.col("features"), range(FEATURES)
    gain = F.col("usable") - F.col("recent")
    known = gain.isNotNull()
    sums = rows.groupBy("season").agg(
        *[F.sum(F.when(known, x[i] * x[j])).alias(f"x{i}{j}") for i in k for j in k],
        *[F.sum(F.when(known, x[i] * gain)).alias(f"y{i}") for i in k],
    )
    # One row per season, so this window is as long as the league is old.
    earlier = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(names: list[str]) -> Column:
        return F.array(*[F.coalesce(F.sum(n).over(earlier), F.lit(0.0)) for n in names])

    told = sums.select("season", so_far([f"x{i}{j}" for i in k for j in k]).alias("xx"), so_far([f"y{i}" for i in k]).alias("xy"))
    return told.select("season", solved("xx", "xy").alias("weights"))


def player_points_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per game that each player was to expect in a season, beside the real figure."""
    seasons = read_table(spark, tables_dir, "player_seasons").groupBy("player_name", "season").agg(F.min("pts").alias("pts"))
    finite = ~F.isnan("pts") & (F.abs("pts") < float("inf"))
    rows = known_before(seasons.withColumn("known", F.when(finite, F.col("pts").cast("double"))))
    change = F.aggregate(F.zip_with("features", "weights", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return rows.join(F.broadcast(season_weights(rows)), "season").select(
        "player_name", "season", "pts", (F.col("last") + F.when(F.col("recent") == F.col("last"), change).otherwise(0.0)).alias("forecast")
    )
