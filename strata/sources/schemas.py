"""Explicit schemas of the raw tables, as Spark DDL strings.

Readers use these instead of inference so that text codes keep their
leading zeros and every job sees the same types whatever the file format.
"""

PLAYER_SEASONS = (
    "player_name STRING, age INT, height STRING, weight INT, college STRING, country STRING, "
    "draft_year STRING, draft_round STRING, draft_number STRING, season INT, gp INT, "
    "pts FLOAT, reb FLOAT, ast FLOAT"
)

ACTOR_FILMS = (
    "actor STRING, actorid STRING, year INT, film STRING, votes INT, rating DOUBLE, filmid STRING"
)

GAMES = (
    "game_id BIGINT, game_date_est DATE, game_status_text STRING, season INT, "
    "home_team_id BIGINT, visitor_team_id BIGINT, pts_home INT, pts_away INT, home_team_wins INT"
)

GAME_DETAILS = (
    "game_id BIGINT, team_id BIGINT, team_abbreviation STRING, team_city STRING, player_id BIGINT, "
    "player_name STRING, start_position STRING, comment STRING, min STRING, pts INT, reb INT, "
    "ast INT, plus_minus INT"
)

WEB_EVENTS = (
    "url STRING, referrer STRING, user_id DECIMAL(20,0), device_id DECIMAL(20,0), host STRING, "
    "ip STRING, event_time STRING, ingested_at TIMESTAMP"
)

DEVICES = (
    "device_id DECIMAL(20,0), browser_type STRING, browser_version_major INT, os_type STRING, "
    "device_type STRING"
)

ARENA_MATCHES = (
    "match_id STRING, mapid STRING, is_team_game BOOLEAN, playlist_id STRING, "
    "game_variant_id STRING, is_match_over BOOLEAN, completion_date TIMESTAMP, "
    "match_duration STRING, game_mode STRING, map_variant_id STRING"
)

MATCH_DETAILS = (
    "match_id STRING, player_gamertag STRING, previous_spartan_rank INT, spartan_rank INT, "
    "previous_total_xp INT, total_xp INT, player_total_kills INT, player_total_deaths INT, "
    "player_total_assists INT, team_id INT, did_win INT"
)

MATCH_MEDALS = "match_id STRING, player_gamertag STRING, medal_id BIGINT, count INT"

MEDALS = (
    "medal_id BIGINT, sprite_uri STRING, classification STRING, name STRING, "
    "description STRING, difficulty INT"
)

FLIGHTS = "date STRING, delay INT, distance INT, origin STRING, destination STRING"

FIRE_CALLS = (
    "CallNumber BIGINT, UnitID STRING, IncidentNumber BIGINT, CallType STRING, CallDate STRING, "
    "WatchDate STRING, ReceivedDtTm STRING, ResponseDtTm STRING, City STRING, "
    "ZipcodeofIncident INT, Priority STRING, UnitSequenceInCallDispatch INT, "
    "NeighborhooodsAnalysisBoundaries STRING, Delay FLOAT"
)

ORDERS = (
    "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
    "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
)

AIRPORTS = "IATA STRING, City STRING, State STRING, Country STRING"

LABELLED_IMAGES = "path STRING, content BINARY"

EVENT_MESSAGES = "message_offset BIGINT, value STRING, received_at TIMESTAMP"

TABLE_SCHEMAS = {
    "player_seasons": PLAYER_SEASONS,
    "actor_films": ACTOR_FILMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "web_events": WEB_EVENTS,
    "devices": DEVICES,
    "arena_matches": ARENA_MATCHES,
    "match_details": MATCH_DETAILS,
    "match_medals": MATCH_MEDALS,
    "medals": MEDALS,
    "flights": FLIGHTS,
    "fire_calls": FIRE_CALLS,
    "airports": AIRPORTS,
    "labelled_images": LABELLED_IMAGES,
    "event_messages": EVENT_MESSAGES,
    "orders": ORDERS,
}

# Natural keys of the raw tables, used by the key audit.
NATURAL_KEYS = {
    "player_seasons": ["player_name", "season"],
    "actor_films": ["actorid", "filmid"],
    "games": ["game_id"],
    "game_details": ["game_id", "team_id", "player_id"],
    "devices": ["device_id"],
    "arena_matches": ["match_id"],
    "match_details": ["match_id", "player_gamertag"],
    "match_medals": ["match_id", "player_gamertag", "medal_id"],
    "medals": ["medal_id"],
}
