"""Basketball box scores: cleaning, outcomes, multi-grain totals, leaders and streaks.

Box-score rows (one per player per team per game) are deduplicated, joined
to their game for the season and the result, and summarised at several
grains in one pass. Window jobs (90-game stretches, scoring streaks) run per
team or per player, so each task holds one history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.timeparse import minutes_seconds
from strata.operators.reports import count_where, top_k
from strata.operators.streaks import best_rolling_sum, longest_streak
from strata.sources.storage import run_database, run_folder
from strata.sources.tables import read_table
from strata.sources.writers import save_table

WON = "won"
LOST = "lost"


def distinct_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_details").distinct()


def distinct_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "games").distinct()


def team_outcome(team_id, home_team_id, visitor_team_id, home_team_wins):
    """``won`` when the team is home and the home side won, or visitor and it lost; else ``lost``."""
    won = ((team_id == home_team_id) & (home_team_wins == 1)) | (
        (team_id == visitor_team_id) & (home_team_wins == 0)
    )
    return F.when(F.coalesce(won, F.lit(False)), WON).otherwise(LOST)


def outcomes(details: DataFrame, games: DataFrame) -> DataFrame:
    """Box-score lines joined to their game, with points defaulted to 0 and the team's outcome."""
    g = games.select("game_id", "season", "game_date_est", "home_team_id", "visitor_team_id", "home_team_wins")
    j = details.select("game_id", "team_id", "player_id", "player_name", "pts").join(g, "game_id")
    return j.select(
        "game_id",
        "team_id",
        "player_id",
        "player_name",
        "season",
        "game_date_est",
        F.coalesce(F.col("pts"), F.lit(0)).alias("pts"),
        team_outcome(F.col("team_id"), F.col("home_team_id"), F.col("visitor_team_id"), F.col("home_team_wins")).alias("outcome"),
    )


def game_details_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One box-score row per game, team and player, stored as the cleaned detail table."""
    out = out_dir or run_folder(spark, "game_details_dedupe")
    clean = distinct_details(spark, tables_dir)
    name = save_table(clean, "game_details_clean", f"{out}/game_details_clean", database=run_database(out))
    return spark.table(name)


def game_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's box-score line with its game's season and date and a won/lost outcome."""
    return outcomes(distinct_details(spark, tables_dir), distinct_games(spark, tables_dir))


def grain_summary(df: DataFrame) -> DataFrame:
    """Games, points and wins per (season, team, player) and per team, in one aggregation.

    Grouping sets share one scan and one shuffle. The ``grain`` label comes
    from ``grouping_id``, so a real NULL in a key is never mistaken for a
    subtotal.
    """
    gid = F.grouping_id("season", "team_id", "player_id")
    agg = df.groupingSets(
        [["season", "team_id", "player_id"], ["team_id"]], "season", "team_id", "player_id"
    ).agg(
        gid.alias("_gid"),
        F.count(F.lit(1)).alias("games"),
        F.sum("pts").cast("long").alias("total_points"),
        count_where(F.col("outcome") == WON).alias("total_wins"),
    )
    grain = F.when(F.col("_gid") == 0, "season_team_player").otherwise("team")
    return agg.select(
        grain.alias("grain"), "season", "team_id", "player_id", "games", "total_points", "total_wins"
    )


def games_grouping_sets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Games, points and wins per season-team-player and per team, stored as ``games_agg``."""
    out = out_dir or run_folder(spark, "games_grouping_sets")
    summary = grain_summary(game_outcomes(spark, tables_dir))
    name = save_table(summary, "games_agg", f"{out}/games_agg", database=run_database(out))
    return spark.table(name)


def top_scorer_for_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player with the most points for a single team over all seasons."""
    o = game_outcomes(spark, tables_dir)
    totals = o.groupBy("team_id", "player_id").agg(F.sum("pts").cast("long").alias("total_points"))
    return top_k(totals, [F.col("total_points").desc(), F.col("team_id"), F.col("player_id")], 1)


def top_scorer_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player with the most points in a single season, over all teams."""
    o = game_outcomes(spark, tables_dir)
    totals = o.groupBy("season", "player_id").agg(F.sum("pts").cast("long").alias("total_points"))
    return top_k(totals, [F.col("total_points").desc(), F.col("season"), F.col("player_id")], 1)


def most_winning_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team that won the most distinct games (each game once, whatever the roster size)."""
    o = game_outcomes(spark, tables_dir).where(F.col("outcome") == WON)
    wins = o.select("team_id", "game_id").distinct().groupBy("team_id").agg(F.count(F.lit(1)).alias("games_won"))
    return top_k(wins, [F.col("games_won").desc(), F.col("team_id")], 1)


def team_games(games: DataFrame) -> DataFrame:
    """One row per team and game it played (home or visitor) with a 0/1 win flag."""
    home = games.select(
        F.col("home_team_id").alias("team_id"),
        "game_id",
        "season",
        "game_date_est",
        F.when(F.col("home_team_wins") == 1, 1).otherwise(0).alias("win"),
    )
    away = games.select(
        F.col("visitor_team_id").alias("team_id"),
        "game_id",
        "season",
        "game_date_est",
        F.when(F.col("home_team_wins") == 0, 1).otherwise(0).alias("win"),
    )
    return home.unionByName(away)


def best_90_game_stretch(spark: SparkSession, tables_dir: str, n: int = 90) -> DataFrame:
    """For each team, the most wins in any ``n`` consecutive games it played."""
    games = read_table(spark, tables_dir, "games").dropDuplicates(["game_id"])
    tg = team_games(games)
    return best_rolling_sum(tg, ["team_id"], ["game_date_est", "game_id"], "win", n, "best_90_game_wins")


def longest_scoring_streak(spark: SparkSession, tables_dir: str, min_points: int = 10) -> DataFrame:
    """For each player, the longest run of consecutive games scoring more than ``min_points``."""
    details = read_table(spark, tables_dir, "game_details").select("game_id", "player_id", "pts")
    # One row per player and game; a game passes if the player scored more than the bar in it.
    per_game = details.groupBy("player_id", "game_id").agg(F.max("pts").alias("pts"))
    return longest_streak(per_game, ["player_id"], ["game_id"], F.col("pts") > min_points)


def box_score_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds played and games appeared per player and season, from the ``m:ss`` text."""
    details = distinct_details(spark, tables_dir).select("game_id", "player_id", "min")
    games = distinct_games(spark, tables_dir).select("game_id", "season")
    j = details.join(games, "game_id")
    secs = minutes_seconds(F.col("min"))
    return j.groupBy("player_id", "season").agg(
        F.coalesce(F.sum(secs), F.lit(0)).cast("long").alias("seconds_played"),
        F.count(secs).alias("games_played"),
    )


def player_team_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of each player's team: one row per unbroken run of games with one team.

    A player's games are ordered by date, then game id (then team id for the
    rare game with two rows); a new stint starts whenever the team differs
    from the previous game's. Columns: player_id, team_id, first_game_date,
    last_game_date, games.
    """
    details = distinct_details(spark, tables_dir).select("game_id", "team_id", "player_id")
    games = distinct_games(spark, tables_dir).select("game_id", "game_date_est")
    played = details.join(games, "game_id")
    w = Window.partitionBy("player_id").orderBy("game_date_est", "game_id", "team_id")
    changed = F.coalesce(F.lag("team_id").over(w) != F.col("team_id"), F.lit(True))
    numbered = played.withColumn("_new", changed.cast("int")).withColumn(
        "_stint", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("player_id", "_stint", "team_id").agg(
        F.min("game_date_est").alias("first_game_date"),
        F.max("game_date_est").alias("last_game_date"),
        F.count(F.lit(1)).alias("games"),
    ).drop("_stint")


def team_season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins, losses and win share per team and season, with each team's rank in its season.

    Each game counts once (repeated rows dropped); postponed games without a
    result count for neither side. Teams with the same win share share a
    rank, and the next rank follows without a gap.
    """
    games = read_table(spark, tables_dir, "games").dropDuplicates(["game_id"])
    decided = games.where(F.col("home_team_wins").isNotNull())
    standings = team_games(decided).groupBy("season", "team_id").agg(
        F.sum("win").cast("long").alias("wins"),
        F.sum(1 - F.col("win")).cast("long").alias("losses"),
    )
    share = (F.col("wins") / (F.col("wins") + F.col("losses"))).alias("win_share")
    w = Window.partitionBy("season").orderBy(F.col("win_share").desc())
    return standings.select("season", "team_id", "wins", "losses", share).withColumn(
        "season_rank", F.dense_rank().over(w).cast("int")
    )


# Reference SQL (DuckDB) for the box-score jobs.
GAME_DETAILS_DEDUPE_SQL = "SELECT DISTINCT * FROM game_details"

GAME_OUTCOMES_SQL = """
SELECT d.game_id, d.team_id, d.player_id, d.player_name, g.season, g.game_date_est,
  coalesce(d.pts, 0) AS pts,
  CASE WHEN (d.team_id = g.home_team_id AND g.home_team_wins = 1)
         OR (d.team_id = g.visitor_team_id AND g.home_team_wins = 0) THEN 'won' ELSE 'lost' END AS outcome
FROM (SELECT DISTINCT * FROM game_details) d JOIN (SELECT DISTINCT * FROM games) g USING (game_id)
"""

GAMES_GROUPING_SETS_SQL = f"""
WITH o AS ({GAME_OUTCOMES_SQL})
SELECT CASE WHEN grouping(season, team_id, player_id) = 0 THEN 'season_team_player' ELSE 'team' END AS grain,
  season, team_id, player_id, count(*) AS games, sum(pts)::BIGINT AS total_points,
  count(*) FILTER (WHERE outcome = 'won') AS total_wins
FROM o GROUP BY GROUPING SETS ((season, team_id, player_id), (team_id))
"""

TOP_SCORER_FOR_TEAM_SQL = f"""
WITH o AS ({GAME_OUTCOMES_SQL})
SELECT team_id, player_id, sum(pts)::BIGINT AS total_points FROM o GROUP BY team_id, player_id
ORDER BY total_points DESC, team_id, player_id LIMIT 1
"""

TOP_SCORER_SEASON_SQL = f"""
WITH o AS ({GAME_OUTCOMES_SQL})
SELECT season, player_id, sum(pts)::BIGINT AS total_points FROM o GROUP BY season, player_id
ORDER BY total_points DESC, season, player_id LIMIT 1
"""

MOST_WINNING_TEAM_SQL = f"""
WITH o AS ({GAME_OUTCOMES_SQL})
SELECT team_id, count(DISTINCT game_id) AS games_won FROM o WHERE outcome = 'won' GROUP BY team_id
ORDER BY games_won DESC, team_id LIMIT 1
"""

BEST_90_GAME_STRETCH_SQL = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games),
tg AS (
  SELECT home_team_id AS team_id, game_id, game_date_est, CASE WHEN home_team_wins = 1 THEN 1 ELSE 0 END AS win FROM g
  UNION ALL
  SELECT visitor_team_id, game_id, game_date_est, CASE WHEN home_team_wins = 0 THEN 1 ELSE 0 END FROM g
), r AS (
  SELECT team_id, sum(win) OVER (PARTITION BY team_id ORDER BY game_date_est, game_id
                                 ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s FROM tg
)
SELECT team_id, max(s)::BIGINT AS best_90_game_wins FROM r GROUP BY team_id
"""

LONGEST_SCORING_STREAK_SQL = """
WITH pg AS (
  SELECT player_id, game_id, CASE WHEN max(pts) > 10 THEN 1 ELSE 0 END AS p FROM game_details GROUP BY 1, 2
), s AS (
  SELECT *, sum(1 - p) OVER (PARTITION BY player_id ORDER BY game_id) AS sid FROM pg
), l AS (SELECT player_id, sid, sum(p) AS len FROM s GROUP BY 1, 2)
SELECT player_id, max(len)::INTEGER AS longest_streak FROM l GROUP BY player_id
"""

BOX_SCORE_MINUTES_SQL = """
WITH d AS (SELECT DISTINCT * FROM game_details), g AS (SELECT DISTINCT * FROM games),
j AS (
  SELECT d.player_id, g.season,
    CASE WHEN regexp_full_match(d.min, '[0-9]+:[0-9]{2}')
         THEN CAST(split_part(d.min, ':', 1) AS BIGINT) * 60 + CAST(split_part(d.min, ':', 2) AS BIGINT) END AS secs
  FROM d JOIN g USING (game_id)
)
SELECT player_id, season, coalesce(sum(secs), 0)::BIGINT AS seconds_played, count(secs) AS games_played
FROM j GROUP BY player_id, season
"""

PLAYER_TEAM_STINTS_SQL = """
WITH p AS (
  SELECT d.player_id, d.team_id, d.game_id, g.game_date_est
  FROM (SELECT DISTINCT * FROM game_details) d JOIN (SELECT DISTINCT * FROM games) g USING (game_id)
), f AS (
  SELECT *, CASE WHEN lag(team_id) OVER w IS NULL OR lag(team_id) OVER w <> team_id THEN 1 ELSE 0 END AS new_s
  FROM p WINDOW w AS (PARTITION BY player_id ORDER BY game_date_est, game_id, team_id)
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY player_id ORDER BY game_date_est, game_id, team_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM f
)
SELECT player_id, team_id, min(game_date_est) AS first_game_date, max(game_date_est) AS last_game_date,
  count(*) AS games
FROM s GROUP BY player_id, sid, team_id
"""

TEAM_SEASON_STANDINGS_SQL = """
WITH g AS (SELECT DISTINCT ON (game_id) * FROM games),
d AS (SELECT * FROM g WHERE home_team_wins IS NOT NULL),
tg AS (
  SELECT season, home_team_id AS team_id, CASE WHEN home_team_wins = 1 THEN 1 ELSE 0 END AS win FROM d
  UNION ALL
  SELECT season, visitor_team_id, CASE WHEN home_team_wins = 0 THEN 1 ELSE 0 END FROM d
), s AS (
  SELECT season, team_id, sum(win)::BIGINT AS wins, sum(1 - win)::BIGINT AS losses FROM tg GROUP BY season, team_id
)
SELECT season, team_id, wins, losses, wins / (wins + losses) AS win_share,
  dense_rank() OVER (PARTITION BY season ORDER BY wins / (wins + losses) DESC)::INTEGER AS season_rank
FROM s
"""
