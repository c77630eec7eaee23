"""Online arena matches: the bucketed match rollup and its reports.

Matches, per-player match details and medals all join on ``match_id``. The
rollup stores each input bucketed the same way on that key, so the joins
and the aggregation after them run without any shuffle. Reports rank
players, maps and playlists.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timeparse import iso_duration_seconds
from strata.operators.reports import top_k
from strata.sources.joins import join_small_dimension
from strata.sources.storage import run_database, run_folder
from strata.sources.tables import read_table
from strata.sources.writers import bucketed_table, sorted_write, stored_size

ROLLUP_BUCKETS = 16
KILLING_SPREE = "Killing Spree"


def match_rollup_from_tables(matches: DataFrame, details: DataFrame, medals: DataFrame) -> DataFrame:
    """Kills and medal totals per (match, map, playlist, player, medal).

    ``details`` has one row per (match, player); ``medals`` has the distinct
    medal rows. Medals join details on (match, player), so a player's kills
    are never multiplied by other players' medals. Equal-key medal rows
    differ only in ``count``, so summing distinct counts sums distinct rows.
    """
    m = matches.select("match_id", "mapid", "playlist_id").hint("merge")
    d = details.select("match_id", "player_gamertag", "player_total_kills").hint("merge")
    md = medals.select("match_id", "player_gamertag", "medal_id", "count").hint("merge")
    j = m.join(d, "match_id").join(md, ["match_id", "player_gamertag"])
    return j.groupBy("match_id", "mapid", "playlist_id", "player_gamertag", "medal_id").agg(
        F.first("player_total_kills").cast("long").alias("total_kills"),
        F.sum_distinct("count").cast("long").alias("total_medals"),
    )


def bucketed_inputs(
    spark: SparkSession, tables_dir: str, out: str, buckets: int = ROLLUP_BUCKETS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store matches, distinct details and distinct medal rows bucketed on ``match_id``."""
    matches = read_table(spark, tables_dir, "arena_matches")
    details = read_table(spark, tables_dir, "match_details").distinct()
    medals = read_table(spark, tables_dir, "match_medals").distinct()
    db = run_database(out)
    return (
        bucketed_table(matches, "matches_by_id", "match_id", f"{out}/matches", buckets, db),
        bucketed_table(details, "player_lines_by_match", "match_id", f"{out}/match_details", buckets, db),
        bucketed_table(medals, "medals_matches_players_bucketed", "match_id", f"{out}/match_medals", buckets, db),
    )


def match_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The bucketed three-table join, rolled up per match, player and medal."""
    out = out_dir or run_folder(spark, "match_rollup")
    matches, details, medals = bucketed_inputs(spark, tables_dir, out)
    rollup = match_rollup_from_tables(matches, details, medals)
    return rollup.select(
        "match_id", "mapid", "playlist_id", "player_gamertag", "medal_id", "total_kills", "total_medals"
    )


def top_average_kills(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` players with the highest mean kills per match."""
    d = read_table(spark, tables_dir, "match_details").distinct()
    per_player = d.groupBy("player_gamertag").agg(
        F.avg("player_total_kills").alias("avg_kills"),
        F.count_distinct("match_id").alias("matches"),
    )
    ranked = per_player.where(F.col("avg_kills").isNotNull())
    return top_k(ranked, [F.col("avg_kills").desc(), F.col("player_gamertag")], k)


def _most_played(matches: DataFrame, dim: str, k: int) -> DataFrame:
    plays = (
        matches.where(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(F.count_distinct("match_id").alias("plays"))
    )
    return top_k(plays, [F.col("plays").desc(), F.col(dim)], k)


def most_played_playlists(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` playlists with the most matches."""
    return _most_played(read_table(spark, tables_dir, "arena_matches"), "playlist_id", k)


def most_played_maps(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` maps with the most matches."""
    return _most_played(read_table(spark, tables_dir, "arena_matches"), "mapid", k)


def top_maps_by_medal(
    matches: DataFrame, match_medals: DataFrame, medals: DataFrame, medal_name: str, k: int
) -> DataFrame:
    """The ``k`` maps where players earn the most medals named ``medal_name``.

    The medal dimension is filtered to one name and broadcast behind a row
    check; medal rows are reduced to one per match before meeting the
    matches, so the shuffle carries one row per match, not per medal.
    """
    wanted = join_small_dimension(
        match_medals.distinct(),
        medals.where(F.col("name") == medal_name).select("medal_id"),
        "medal_id",
        how="left_semi",
    )
    per_match = wanted.groupBy("match_id").agg(F.sum("count").alias("medals"))
    per_map = per_match.join(matches.select("match_id", "mapid"), "match_id").groupBy("mapid").agg(
        F.sum("medals").cast("long").alias("medals")
    )
    return top_k(per_map, [F.col("medals").desc(), F.col("mapid")], k)


def killing_spree_maps(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` maps with the most Killing Spree medals."""
    return top_maps_by_medal(
        read_table(spark, tables_dir, "arena_matches"),
        read_table(spark, tables_dir, "match_medals"),
        read_table(spark, tables_dir, "medals"),
        KILLING_SPREE,
        k,
    )


def map_playlist_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished matches with a readable duration and their mean length in seconds, per map and playlist."""
    m = read_table(spark, tables_dir, "arena_matches")
    secs = iso_duration_seconds(F.col("match_duration"))
    return (
        m.select("mapid", "playlist_id", secs.alias("_secs"))
        .where(F.col("_secs").isNotNull())
        .groupBy("mapid", "playlist_id")
        .agg(F.count(F.lit(1)).alias("matches"), F.avg("_secs").alias("avg_seconds"))
    )


# The three layouts compared by the size report: sort keys within each file.
LAYOUT_SORTS = {
    "by_map": ["mapid"],
    "by_playlist": ["playlist_id"],
    "by_map_playlist": ["mapid", "playlist_id"],
}


def match_layout_size_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files: int = 10
) -> DataFrame:
    """Stored size of the match rollup under three sort orders, smallest first.

    Columns: layout, sort_columns, files, bytes.
    """
    out = out_dir or run_folder(spark, "match_layout_size_report")
    rollup = match_rollup(spark, tables_dir, f"{out}/rollup")
    rollup.write.mode("overwrite").parquet(f"{out}/rollup_table")
    # The stored rollup feeds three rewrites; keep it (spilling to disk if needed)
    # until they are done instead of decoding the Parquet files three times.
    base = spark.read.parquet(f"{out}/rollup_table").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for layout, cols in LAYOUT_SORTS.items():
            sorted_write(base, f"{out}/{layout}", files, cols)
    finally:
        base.unpersist()
    reports = []
    for layout, cols in LAYOUT_SORTS.items():
        path = f"{out}/{layout}"
        reports.append(
            stored_size(spark, path).select(
                F.lit(layout).alias("layout"), F.lit(",".join(cols)).alias("sort_columns"), "files", "bytes"
            )
        )
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result.orderBy("bytes")


# Reference SQL (DuckDB) for the arena jobs.
MATCH_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_details), md AS (SELECT DISTINCT * FROM match_medals)
SELECT m.match_id, m.mapid, m.playlist_id, d.player_gamertag, md.medal_id,
  first(d.player_total_kills)::BIGINT AS total_kills, sum(md.count)::BIGINT AS total_medals
FROM arena_matches m JOIN d ON d.match_id = m.match_id
JOIN md ON md.match_id = d.match_id AND md.player_gamertag = d.player_gamertag
GROUP BY m.match_id, m.mapid, m.playlist_id, d.player_gamertag, md.medal_id
"""

TOP_AVERAGE_KILLS_SQL = """
WITH d AS (SELECT DISTINCT * FROM match_details)
SELECT player_gamertag, avg(player_total_kills) AS avg_kills, count(DISTINCT match_id) AS matches
FROM d GROUP BY player_gamertag HAVING avg(player_total_kills) IS NOT NULL
ORDER BY avg_kills DESC, player_gamertag LIMIT 5
"""

MOST_PLAYED_PLAYLISTS_SQL = """
SELECT playlist_id, count(DISTINCT match_id) AS plays FROM arena_matches WHERE playlist_id IS NOT NULL
GROUP BY playlist_id ORDER BY plays DESC, playlist_id LIMIT 5
"""

MOST_PLAYED_MAPS_SQL = """
SELECT mapid, count(DISTINCT match_id) AS plays FROM arena_matches WHERE mapid IS NOT NULL
GROUP BY mapid ORDER BY plays DESC, mapid LIMIT 5
"""

KILLING_SPREE_MAPS_SQL = """
WITH mm AS (SELECT DISTINCT * FROM match_medals)
SELECT m.mapid, sum(mm.count)::BIGINT AS medals
FROM mm JOIN medals d ON d.medal_id = mm.medal_id AND d.name = 'Killing Spree'
JOIN arena_matches m ON m.match_id = mm.match_id
GROUP BY m.mapid ORDER BY medals DESC, m.mapid LIMIT 5
"""

MAP_PLAYLIST_DURATIONS_SQL = r"""
WITH s AS (
  SELECT mapid, playlist_id,
    coalesce(TRY_CAST(nullif(regexp_extract(match_duration, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?$', 1), '') AS DOUBLE), 0) * 3600
  + coalesce(TRY_CAST(nullif(regexp_extract(match_duration, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?$', 2), '') AS DOUBLE), 0) * 60
  + coalesce(TRY_CAST(nullif(regexp_extract(match_duration, '^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?$', 3), '') AS DOUBLE), 0) AS secs
  FROM arena_matches
  WHERE regexp_full_match(match_duration, 'PT(\d+H)?(\d+M)?(\d+(\.\d+)?S)?') AND match_duration <> 'PT'
)
SELECT mapid, playlist_id, count(*) AS matches, avg(secs) AS avg_seconds FROM s GROUP BY mapid, playlist_id
"""
