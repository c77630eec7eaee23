import pytest

from strata.plans import arena as ar
from strata.plans import games as gm
from tests.oracle import assert_same

CASES = [
    (gm.game_details_dedupe, gm.GAME_DETAILS_DEDUPE_SQL),
    (gm.game_outcomes, gm.GAME_OUTCOMES_SQL),
    (gm.games_grouping_sets, gm.GAMES_GROUPING_SETS_SQL),
    (gm.top_scorer_for_team, gm.TOP_SCORER_FOR_TEAM_SQL),
    (gm.top_scorer_season, gm.TOP_SCORER_SEASON_SQL),
    (gm.most_winning_team, gm.MOST_WINNING_TEAM_SQL),
    (gm.best_90_game_stretch, gm.BEST_90_GAME_STRETCH_SQL),
    (gm.longest_scoring_streak, gm.LONGEST_SCORING_STREAK_SQL),
    (gm.box_score_minutes, gm.BOX_SCORE_MINUTES_SQL),
    (gm.player_team_stints, gm.PLAYER_TEAM_STINTS_SQL),
    (gm.team_season_standings, gm.TEAM_SEASON_STANDINGS_SQL),
    (ar.match_rollup, ar.MATCH_ROLLUP_SQL),
    (ar.top_average_kills, ar.TOP_AVERAGE_KILLS_SQL),
    (ar.most_played_playlists, ar.MOST_PLAYED_PLAYLISTS_SQL),
    (ar.most_played_maps, ar.MOST_PLAYED_MAPS_SQL),
    (ar.killing_spree_maps, ar.KILLING_SPREE_MAPS_SQL),
    (ar.map_playlist_durations, ar.MAP_PLAYLIST_DURATIONS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), sql, tables)


def test_grouping_keeps_real_nulls_apart_from_subtotals(spark):
    rows = [(2020, 1, None, 10, "won"), (2020, 1, 7, 5, "lost")]
    df = spark.createDataFrame(rows, "season INT, team_id BIGINT, player_id BIGINT, pts INT, outcome STRING")
    got = {(r.grain, r.player_id): (r.games, r.total_points, r.total_wins) for r in gm.grain_summary(df).collect()}
    assert got[("season_team_player", None)] == (1, 10, 1)
    assert got[("season_team_player", 7)] == (1, 5, 0)
    assert got[("team", None)] == (2, 15, 1)


def test_rollup_does_not_multiply_kills_by_other_players_medals(spark):
    matches = spark.createDataFrame([("m1", "map", "pl")], "match_id STRING, mapid STRING, playlist_id STRING")
    details = spark.createDataFrame([("m1", "a", 3), ("m1", "b", 5)], "match_id STRING, player_gamertag STRING, player_total_kills INT")
    medals = spark.createDataFrame([("m1", "a", 9, 1), ("m1", "b", 9, 2)], "match_id STRING, player_gamertag STRING, medal_id BIGINT, count INT")
    got = {r.player_gamertag: (r.total_kills, r.total_medals) for r in ar.match_rollup_from_tables(matches, details, medals).collect()}
    assert got == {"a": (3, 1), "b": (5, 2)}
