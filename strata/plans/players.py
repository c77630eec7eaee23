"""Player seasons: cumulative snapshots, type-2 scoring history, lifecycle states and career figures.

One row per player and season played is the fact. The cumulative table
carries, for every season from a player's debut through the last season,
the player's descriptive attributes, the full array of seasons played so
far, the latest scoring class and the seasons since the player last played.
It is loaded one season at a time. The type-2 history and lifecycle states
are computed straight from the sparse season facts, so their cost follows
the number of seasons played rather than players times seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.tiers import SCORING_CUTS, SCORING_LABELS, classify_tier
from strata.operators.cumulative import cumulate_backfill, cumulate_step, nest_items, unnest_history
from strata.operators.lifecycle import activity_states
from strata.operators.scd import scd2_from_activity, scd2_increment
from strata.sources.periodic import Bucketing, load_periods, store_version, version_before
from strata.sources.storage import run_database, run_folder
from strata.sources.tables import read_table
from strata.sources.writers import overwrite_partitions, read_stored, save_table

LAST_SEASON = 2022
# Buckets of each stored period: as many as the session has shuffle partitions.
SNAPSHOT_BUCKETS = 0
PROFILE = ["height", "college", "country", "draft_year", "draft_round", "draft_number"]
STATS = ["season", "gp", "pts", "reb", "ast"]
SNAPSHOT_SCHEMA = (
    "player_name STRING, height STRING, college STRING, country STRING, draft_year STRING, "
    "draft_round STRING, draft_number STRING, "
    "season_stats ARRAY<STRUCT<season:INT,gp:INT,pts:FLOAT,reb:FLOAT,ast:FLOAT>>, "
    "scoring_class STRING, years_since_last_season INT"
)
SNAPSHOT_COLUMNS = [
    "player_name", *PROFILE, "season_stats", "current_season", "scoring_class", "years_since_last_season",
]

# Lifecycle states, first match wins.
NEW = "New"
RETURNED = "Returned from Retirement"
CONTINUED = "Continued Playing"
RETIRED = "Retired"
STAYED_RETIRED = "Stayed Retired"


def player_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct player-season rows (exact repeats dropped)."""
    return read_table(spark, tables_dir, "player_seasons").distinct()


def scoring_class(pts) -> F.Column:
    """Scoring class of a season's points per game; NULL points count as ``bad``."""
    return classify_tier(pts, SCORING_CUTS, SCORING_LABELS, null_label="bad")


def season_rows(facts: DataFrame) -> DataFrame:
    """Player-season facts shaped for a season load: the season's item and scoring class ready."""
    return facts.select(
        "player_name",
        *PROFILE,
        "season",
        F.array(F.struct(*[F.col(c) for c in STATS])).alias("season_item"),
        scoring_class(F.col("pts")).alias("scoring_class"),
    )


def season_step(prev: DataFrame, rows: DataFrame, season: int) -> DataFrame:
    """The snapshot of ``season`` from the previous snapshot and that season's shaped rows."""
    snap = cumulate_step(
        prev,
        rows,
        keys=["player_name"],
        period_col="current_season",
        period=season,
        latest=PROFILE,
        history="season_stats",
        new_items=F.col("season_item"),
        current={"scoring_class": F.col("scoring_class")},
        idle_col="years_since_last_season",
    )
    return snap.select(*SNAPSHOT_COLUMNS)


def players_cumulative_load(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    first_season: int | None = None,
    last_season: int = LAST_SEASON,
    buckets: int | None = SNAPSHOT_BUCKETS,
) -> DataFrame:
    """Season-by-season cumulative player snapshots, partitioned by ``current_season``.

    Each season is built from the stored previous season and that season's
    rows only; a rerun of a season overwrites only its partition. Seasons are
    stored bucketed on ``player_name``, so a load joins the previous season
    without shuffling it.
    """
    out = out_dir or run_folder(spark, "players_cumulative_load")
    facts = player_facts(spark, tables_dir)
    if first_season is None:
        first_season = facts.agg(F.min("season")).first()[0] or last_season + 1
    staged_path = f"{out}/player_seasons_staged"
    rows = season_rows(facts.where(F.col("season") <= last_season))
    overwrite_partitions(rows, staged_path, ["season"])
    staged = read_stored(spark, staged_path, rows.schema)

    def build(prev: DataFrame, season: object) -> DataFrame:
        return season_step(prev, staged.where(F.col("season") == season), season)

    table = load_periods(
        spark, f"{out}/players", SNAPSHOT_SCHEMA, "current_season", "INT",
        range(first_season, last_season + 1), build,
        Bucketing("player_name", buckets, run_database(out), "players") if buckets is not None else None,
    )
    return table.select(*SNAPSHOT_COLUMNS)


def players_cumulative_backfill(
    spark: SparkSession, tables_dir: str, last_season: int = LAST_SEASON
) -> DataFrame:
    """The same snapshots as ``players_cumulative_load`` for every season, computed in one pass.

    For initial loads and rebuilds: one window over each player's seasons
    replaces the season-by-season loop. The output is as large as the
    snapshot table itself; no player x season grid is joined.
    """
    facts = player_facts(spark, tables_dir)
    snap = cumulate_backfill(
        facts,
        keys=["player_name"],
        period="season",
        last_period=last_season,
        period_col="current_season",
        latest=PROFILE,
        history="season_stats",
        item=F.struct(*[F.col(c) for c in STATS]),
        current={"scoring_class": scoring_class(F.col("pts"))},
        idle_col="years_since_last_season",
    )
    return snap.select(*SNAPSHOT_COLUMNS)


def season_classes(facts: DataFrame, last_season: int) -> DataFrame:
    """One row per player and season played with that season's scoring class."""
    return facts.where(F.col("season") <= last_season).select(
        "player_name", "season", scoring_class(F.col("pts")).alias("scoring_class")
    ).distinct()


def scoring_history(facts: DataFrame, as_of: int) -> DataFrame:
    """Type-2 runs of (scoring_class, is_active) per player as of season ``as_of``."""
    return scd2_from_activity(
        season_classes(facts, as_of),
        keys=["player_name"],
        period="season",
        tracked=["scoring_class"],
        as_of=as_of,
        start_col="start_season",
        end_col="end_season",
        as_of_col="current_season",
    )


def players_scd_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type-2 history of each player's scoring class and activity as of the last season."""
    out = out_dir or run_folder(spark, "players_scd_backfill")
    history = scoring_history(player_facts(spark, tables_dir), LAST_SEASON)
    name = save_table(history, "players_scd", f"{out}/players_scd", database=run_database(out))
    return spark.table(name)


def players_scd_incremental(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    season: int = LAST_SEASON,
    history: DataFrame | None = None,
) -> DataFrame:
    """Advance the scoring history by one season from its open rows and that season's facts.

    It starts from ``history`` (valid as of the season before), else from the
    version stored in ``out_dir``. Older facts are read only where there is
    neither, to make the first version.
    """
    path = f"{out_dir or run_folder(spark, 'players_scd_incremental')}/players_scd_versions"
    facts = player_facts(spark, tables_dir)
    if history is None:
        history = version_before(
            spark, path, "current_season", season, lambda: scoring_history(facts, season - 1)
        )
    played = season_classes(facts.where(F.col("season") == season), season)
    advanced = scd2_increment(
        history,
        played.withColumn("is_active", F.lit(True)),
        keys=["player_name"],
        tracked=["scoring_class", "is_active"],
        period=season,
        start_col="start_season",
        end_col="end_season",
        as_of_col="current_season",
        active_col="is_active",
    )
    return store_version(advanced, path, "current_season", season)


def snapshot_as_of(facts: DataFrame, season: int) -> DataFrame:
    """One player's row of the cumulative table for ``season``, computed in one aggregation."""
    f = facts.where(F.col("season") <= season)
    nested = nest_items(f, ["player_name"], ["season"], STATS, "season_stats")
    return nested


def player_history_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last snapshot's season arrays back as one row per player and season played."""
    snap = snapshot_as_of(player_facts(spark, tables_dir), LAST_SEASON)
    return unnest_history(snap, ["player_name"], "season_stats")


def player_career_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons, first and last season, best scoring, star seasons and career points per player."""
    snap = snapshot_as_of(player_facts(spark, tables_dir), LAST_SEASON)
    s = F.col("season_stats")
    seasons = F.transform(s, lambda x: x["season"])
    products = F.filter(
        F.transform(s, lambda x: x["gp"] * F.coalesce(x["pts"].cast("double"), F.lit(0.0))),
        lambda v: v.isNotNull(),
    )
    career = F.when(F.size(products) > 0, F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v))
    return snap.select(
        "player_name",
        F.size(s).cast("int").alias("seasons_played"),
        F.array_min(seasons).alias("first_season"),
        F.array_max(seasons).alias("last_season"),
        F.array_max(F.transform(s, lambda x: x["pts"])).alias("best_pts"),
        F.size(F.filter(s, lambda x: x["pts"] > 20)).cast("int").alias("star_seasons"),
        career.alias("career_points"),
    )


def lifecycle_states(facts: DataFrame, last_season: int) -> DataFrame:
    """Every player season from debut through ``last_season`` labelled with its lifecycle state.

    ``points`` is the latest non-NULL points up to the season.
    """
    f = facts.where(F.col("season") <= last_season)
    played = f.groupBy("player_name", "season").agg(F.max("pts").alias("pts"))
    states = activity_states(
        played,
        ["player_name"],
        "season",
        last_season,
        labels=(NEW, RETURNED, CONTINUED, RETIRED, STAYED_RETIRED),
        carry_last=["pts"],
        current_col="current_season",
        last_active_col="last_active_season",
    )
    return states.select(
        "player_name", "current_season", F.col("pts").cast("double").alias("points"), "last_active_season", "state"
    )


def player_lifecycle_states(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lifecycle state of every player season, written partitioned by ``current_season``."""
    out = out_dir or run_folder(spark, "player_lifecycle_states")
    states = lifecycle_states(player_facts(spark, tables_dir), LAST_SEASON)
    overwrite_partitions(states, f"{out}/players_state", ["current_season"])
    stored = spark.read.schema(
        "player_name STRING, points DOUBLE, last_active_season INT, state STRING, current_season INT"
    ).parquet(f"{out}/players_state")
    return stored.select("player_name", "current_season", "points", "last_active_season", "state")


# Reference SQL (DuckDB) for the player jobs.
_FACTS = "(SELECT DISTINCT * FROM player_seasons WHERE season <= 2022)"
_CLASS = "CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END"

PLAYERS_CUMULATIVE_LOAD_SQL = f"""
WITH f AS {_FACTS},
k AS (SELECT player_name, min(season) AS first_s FROM f GROUP BY 1),
g AS (SELECT player_name, unnest(generate_series(first_s, 2022)) AS cs FROM k),
j AS (
  SELECT g.player_name, g.cs, f.season, f.height, f.college, f.country, f.draft_year, f.draft_round,
    f.draft_number, f.gp, f.pts, f.reb, f.ast
  FROM g JOIN f ON f.player_name = g.player_name AND f.season <= g.cs
)
SELECT player_name,
  arg_max(height, season) FILTER (WHERE height IS NOT NULL) AS height,
  arg_max(college, season) FILTER (WHERE college IS NOT NULL) AS college,
  arg_max(country, season) FILTER (WHERE country IS NOT NULL) AS country,
  arg_max(draft_year, season) FILTER (WHERE draft_year IS NOT NULL) AS draft_year,
  arg_max(draft_round, season) FILTER (WHERE draft_round IS NOT NULL) AS draft_round,
  arg_max(draft_number, season) FILTER (WHERE draft_number IS NOT NULL) AS draft_number,
  list({{'season': season, 'gp': gp, 'pts': pts, 'reb': reb, 'ast': ast}} ORDER BY season) AS season_stats,
  cs AS current_season,
  arg_max({_CLASS}, season) AS scoring_class,
  (cs - max(season))::INTEGER AS years_since_last_season
FROM j GROUP BY player_name, cs
"""

PLAYERS_CUMULATIVE_BACKFILL_SQL = PLAYERS_CUMULATIVE_LOAD_SQL

_PLAYER_RUNS = """
WITH f AS {facts},
c AS (SELECT player_name, season, {cls} AS scoring_class FROM f),
k AS (SELECT player_name, min(season) AS first_s FROM c GROUP BY 1),
g AS (SELECT player_name, unnest(generate_series(first_s, {asof})) AS y FROM k),
d AS (
  SELECT g.player_name, g.y, c.season IS NOT NULL AS is_active,
    max(c.season) OVER (PARTITION BY g.player_name ORDER BY g.y) AS last_y
  FROM g LEFT JOIN c ON c.player_name = g.player_name AND c.season = g.y
), e AS (
  SELECT d.player_name, d.y, d.is_active, c.scoring_class FROM d JOIN c ON c.player_name = d.player_name AND c.season = d.last_y
), fl AS (
  SELECT *, CASE WHEN lag(scoring_class) OVER w IS NOT DISTINCT FROM scoring_class
                  AND lag(is_active) OVER w = is_active THEN 0 ELSE 1 END AS chg
  FROM e WINDOW w AS (PARTITION BY player_name ORDER BY y)
), r AS (SELECT *, sum(chg) OVER (PARTITION BY player_name ORDER BY y) AS rid FROM fl)
SELECT player_name, scoring_class, is_active, min(y)::INTEGER AS start_season, max(y)::INTEGER AS end_season,
  {asof} AS current_season
FROM r GROUP BY player_name, rid, scoring_class, is_active
"""

PLAYERS_SCD_BACKFILL_SQL = _PLAYER_RUNS.format(facts=_FACTS, cls=_CLASS, asof=2022)

PLAYERS_SCD_INCREMENTAL_SQL = PLAYERS_SCD_BACKFILL_SQL

PLAYER_HISTORY_UNNEST_SQL = f"""
SELECT DISTINCT player_name, season, gp, pts, reb, ast FROM {_FACTS}
"""

PLAYER_CAREER_METRICS_SQL = f"""
SELECT player_name, count(*)::INTEGER AS seasons_played, min(season) AS first_season, max(season) AS last_season,
  max(pts) AS best_pts, count(*) FILTER (WHERE pts > 20)::INTEGER AS star_seasons,
  sum(gp * coalesce(pts, 0)::DOUBLE) AS career_points
FROM {_FACTS} GROUP BY player_name
"""

PLAYER_LIFECYCLE_STATES_SQL = f"""
WITH f AS (SELECT player_name, season, max(pts) AS pts FROM {_FACTS} GROUP BY 1, 2),
k AS (SELECT player_name, min(season) AS first_s FROM f GROUP BY 1),
g AS (SELECT player_name, unnest(generate_series(first_s, 2022)) AS cs FROM k),
d AS (
  SELECT g.player_name, g.cs, f.season IS NOT NULL AS played,
    max(f.season) OVER (PARTITION BY g.player_name ORDER BY g.cs) AS last_active_season,
    last_value(f.pts IGNORE NULLS) OVER (PARTITION BY g.player_name ORDER BY g.cs) AS points,
    lag(f.season IS NOT NULL) OVER (PARTITION BY g.player_name ORDER BY g.cs) AS played_prev,
    k.first_s
  FROM g JOIN k USING (player_name) LEFT JOIN f ON f.player_name = g.player_name AND f.season = g.cs
)
SELECT player_name, cs::INTEGER AS current_season, points::DOUBLE AS points, last_active_season::INTEGER AS last_active_season,
  CASE WHEN cs = first_s THEN 'New'
       WHEN played AND NOT played_prev THEN 'Returned from Retirement'
       WHEN played THEN 'Continued Playing'
       WHEN last_active_season = cs - 1 THEN 'Retired'
       ELSE 'Stayed Retired' END AS state
FROM d
"""
