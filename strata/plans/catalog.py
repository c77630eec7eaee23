"""Every job over the project tables by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import (
    actors,
    arena,
    audit,
    customers,
    films,
    fire_calls,
    flights,
    forecast,
    games,
    players,
    visitors,
    web,
)
from strata.streaming import messages, traffic

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "customer_tier_history": customers.customer_tier_history,
    "table_key_audit": audit.table_key_audit,
    "value_domain_audit": audit.value_domain_audit,
    "text_column_types": audit.text_column_types,
    "event_message_fields": audit.event_message_fields,
    "fire_calls_typed_load": fire_calls.fire_calls_typed_load,
    "call_type_profile": fire_calls.call_type_profile,
    "response_latency": fire_calls.response_latency,
    "call_years": fire_calls.call_years,
    "call_type_counts_2018": fire_calls.call_type_counts_2018,
    "neighborhood_call_counts": fire_calls.neighborhood_call_counts,
    "zipcode_call_counts": fire_calls.zipcode_call_counts,
    "busiest_call_months_2018": fire_calls.busiest_call_months_2018,
    "busiest_call_weeks_2018": fire_calls.busiest_call_weeks_2018,
    "neighborhood_response_profile": fire_calls.neighborhood_response_profile,
    "city_call_type_totals": fire_calls.city_call_type_totals,
    "daily_peak_units_en_route": fire_calls.daily_peak_units_en_route,
    "fire_calls_csv_exchange": fire_calls.fire_calls_csv_exchange,
    "call_log_append": fire_calls.call_log_append,
    "previous_neighborhood_call": fire_calls.previous_neighborhood_call,
    "flight_date_repair": flights.flight_date_repair,
    "long_routes": flights.long_routes,
    "route_delays": flights.route_delays,
    "delay_calendar": flights.delay_calendar,
    "delay_bands": flights.delay_bands,
    "top_delay_destinations": flights.top_delay_destinations,
    "origin_delay_profile": flights.origin_delay_profile,
    "delay_metric_ranges": flights.delay_metric_ranges,
    "very_long_delay_alerts": flights.very_long_delay_alerts,
    "route_typical_delay": flights.route_typical_delay,
    "game_details_dedupe": games.game_details_dedupe,
    "game_outcomes": games.game_outcomes,
    "games_grouping_sets": games.games_grouping_sets,
    "top_scorer_for_team": games.top_scorer_for_team,
    "top_scorer_season": games.top_scorer_season,
    "most_winning_team": games.most_winning_team,
    "best_90_game_stretch": games.best_90_game_stretch,
    "longest_scoring_streak": games.longest_scoring_streak,
    "box_score_minutes": games.box_score_minutes,
    "player_team_stints": games.player_team_stints,
    "team_season_standings": games.team_season_standings,
    "match_rollup": arena.match_rollup,
    "top_average_kills": arena.top_average_kills,
    "most_played_playlists": arena.most_played_playlists,
    "most_played_maps": arena.most_played_maps,
    "killing_spree_maps": arena.killing_spree_maps,
    "match_layout_size_report": arena.match_layout_size_report,
    "map_playlist_durations": arena.map_playlist_durations,
    "players_cumulative_load": players.players_cumulative_load,
    "players_cumulative_backfill": players.players_cumulative_backfill,
    "players_scd_backfill": players.players_scd_backfill,
    "players_scd_incremental": players.players_scd_incremental,
    "player_history_unnest": players.player_history_unnest,
    "player_lifecycle_states": players.player_lifecycle_states,
    "player_career_metrics": players.player_career_metrics,
    "player_points_forecast": forecast.player_points_forecast,
    "actor_films_dedupe": actors.actor_films_dedupe,
    "actor_year_films": actors.actor_year_films,
    "actor_year_film_maps": actors.actor_year_film_maps,
    "actor_adjacent_year_snapshot": actors.actor_adjacent_year_snapshot,
    "actors_cumulative_load": actors.actors_cumulative_load,
    "actors_cumulative_backfill": actors.actors_cumulative_backfill,
    "actors_scd_backfill": actors.actors_scd_backfill,
    "actors_scd_incremental": actors.actors_scd_incremental,
    "actor_separation": actors.actor_separation,
    "film_cast_quality": films.film_cast_quality,
    "similar_filmographies": films.similar_filmographies,
    "web_events_daily_load": web.web_events_daily_load,
    "devices_dimension_clean": web.devices_dimension_clean,
    "device_daily_activity": web.device_daily_activity,
    "device_activity_datelist": web.device_activity_datelist,
    "device_datelist_bitmask": web.device_datelist_bitmask,
    "user_weekly_monthly_active": web.user_weekly_monthly_active,
    "user_browser_sets": web.user_browser_sets,
    "host_activity_datelist": web.host_activity_datelist,
    "host_activity_reduced": web.host_activity_reduced,
    "host_monthly_totals": web.host_monthly_totals,
    "host_monthly_visitors_approx": web.host_monthly_visitors_approx,
    "orphan_device_events": web.orphan_device_events,
    "web_sessions_batch": web.web_sessions_batch,
    "session_avg_by_start": web.session_avg_by_start,
    "session_avg_by_host": web.session_avg_by_host,
    "user_growth_accounting": web.user_growth_accounting,
    "daily_growth_summary": web.daily_growth_summary,
    "user_retention_cohorts": web.user_retention_cohorts,
    "host_weekly_rollup": web.host_weekly_rollup,
    "host_referrer_profile": web.host_referrer_profile,
    "user_browser_changes": web.user_browser_changes,
    "host_signup_funnel": web.host_signup_funnel,
    "web_events_arrival_load": web.web_events_arrival_load,
    "conflicting_device_events": visitors.conflicting_device_events,
    "host_traffic_levels": visitors.host_traffic_levels,
    "host_silent_days": visitors.host_silent_days,
    "anonymous_hit_attribution": visitors.anonymous_hit_attribution,
    "event_message_ingest": messages.event_message_ingest,
    "topic_hourly_traffic": traffic.topic_hourly_traffic,
}
