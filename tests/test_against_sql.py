"""Every query with reference SQL returns the same rows as that SQL run by DuckDB over the same tables."""

import os

import pytest

from tests.compare import assert_same, duck
from touchline import jobs
from touchline.plans import analytics_sql, cleanse_sql, lakehouse_sql, marts_sql, players_sql, quality_sql, strict_load_sql
from touchline.streaming import match_stream_sql

CASES = [
    ("cleanse_matches", jobs.cleanse_matches, cleanse_sql.CLEANSED_MATCHES_SQL),
    ("quarantine_match_rows", jobs.quarantine_match_rows, cleanse_sql.QUARANTINE_MATCH_ROWS_SQL),
    ("dim_goals", jobs.dim_goals, marts_sql.DIM_GOALS_SQL),
    ("dim_fouls", jobs.dim_fouls, marts_sql.DIM_FOULS_SQL),
    ("dim_referee", jobs.dim_referee, marts_sql.DIM_REFEREE_SQL),
    ("dim_shooting", jobs.dim_shooting, marts_sql.DIM_SHOOTING_SQL),
    ("match_winner", jobs.match_winner, marts_sql.MATCH_WINNER_SQL),
    ("second_half_goals", jobs.second_half_goals, marts_sql.SECOND_HALF_GOALS_SQL),
    ("half_proficiency", jobs.half_proficiency, marts_sql.HALF_PROFICIENCY_SQL),
    ("team_cards_by_venue", jobs.team_cards_by_venue, marts_sql.TEAM_CARDS_BY_VENUE_SQL),
    ("card_extremes", jobs.card_extremes, marts_sql.CARD_EXTREMES_SQL),
    ("foul_extremes", jobs.foul_extremes, marts_sql.FOUL_EXTREMES_SQL),
    ("match_card_totals", jobs.match_card_totals, marts_sql.MATCH_CARD_TOTALS_SQL),
    ("goals_by_calendar_period", jobs.goals_by_calendar_period, analytics_sql.GOALS_BY_CALENDAR_PERIOD_SQL),
    ("kickoff_hour_profile", jobs.kickoff_hour_profile, analytics_sql.KICKOFF_HOUR_PROFILE_SQL),
    ("scoreline_frequencies", jobs.scoreline_frequencies, analytics_sql.SCORELINE_FREQUENCIES_SQL),
    ("half_time_full_time", jobs.half_time_full_time, analytics_sql.HALF_TIME_FULL_TIME_SQL),
    ("competition_season_summary", jobs.competition_season_summary, analytics_sql.COMPETITION_SEASON_SUMMARY_SQL),
    ("goals_by_time_window", jobs.goals_by_time_window, analytics_sql.GOALS_BY_TIME_WINDOW_SQL),
    ("xg_by_game_week", jobs.xg_by_game_week, analytics_sql.XG_BY_GAME_WEEK_SQL),
    ("distinct_teams", jobs.distinct_teams, analytics_sql.DISTINCT_TEAMS_SQL),
    ("goal_timing_consistency", jobs.goal_timing_consistency, analytics_sql.GOAL_TIMING_CONSISTENCY_SQL),
    ("card_count_consistency", jobs.card_count_consistency, analytics_sql.CARD_COUNT_CONSISTENCY_SQL),
    ("team_match_rows", jobs.team_match_rows, analytics_sql.TEAM_MATCH_ROWS_SQL),
    ("league_table", jobs.league_table, analytics_sql.LEAGUE_TABLE_SQL),
    ("standings_by_game_week", jobs.standings_by_game_week, analytics_sql.STANDINGS_BY_GAME_WEEK_SQL),
    ("team_form", jobs.team_form, analytics_sql.TEAM_FORM_SQL),
    ("head_to_head", jobs.head_to_head, analytics_sql.HEAD_TO_HEAD_SQL),
    ("team_gameweek_profile", jobs.team_gameweek_profile, analytics_sql.TEAM_GAMEWEEK_PROFILE_SQL),
    ("season_card_extremes", jobs.season_card_extremes, analytics_sql.SEASON_CARD_EXTREMES_SQL),
    ("goals_by_half_per_team", jobs.goals_by_half_per_team, analytics_sql.GOALS_BY_HALF_PER_TEAM_SQL),
    ("top_scoring_teams", jobs.top_scoring_teams, analytics_sql.TOP_SCORING_TEAMS_SQL),
    ("team_shooting_profile", jobs.team_shooting_profile, analytics_sql.TEAM_SHOOTING_PROFILE_SQL),
    ("cards_by_half_per_team", jobs.cards_by_half_per_team, analytics_sql.CARDS_BY_HALF_PER_TEAM_SQL),
    ("referee_card_leaders", jobs.referee_card_leaders, analytics_sql.REFEREE_CARD_LEADERS_SQL),
    ("over_under_btts_rates", jobs.over_under_btts_rates, analytics_sql.OVER_UNDER_BTTS_RATES_SQL),
    ("first_goal_advantage", jobs.first_goal_advantage, analytics_sql.FIRST_GOAL_ADVANTAGE_SQL),
    ("stoppage_time_goals", jobs.stoppage_time_goals, analytics_sql.STOPPAGE_TIME_GOALS_SQL),
    ("possession_vs_result", jobs.possession_vs_result, analytics_sql.POSSESSION_VS_RESULT_SQL),
    ("average_attendance_by_team", jobs.average_attendance_by_team, analytics_sql.AVERAGE_ATTENDANCE_BY_TEAM_SQL),
    ("peak_attendance_by_team", jobs.peak_attendance_by_team, analytics_sql.PEAK_ATTENDANCE_BY_TEAM_SQL),
    ("rivalry_attendance_uplift", jobs.rivalry_attendance_uplift, analytics_sql.RIVALRY_ATTENDANCE_UPLIFT_SQL),
    ("home_fortress_ranking", jobs.home_fortress_ranking, analytics_sql.HOME_FORTRESS_RANKING_SQL),
    ("ground_conceded_record", jobs.ground_conceded_record, analytics_sql.GROUND_CONCEDED_RECORD_SQL),
    ("def_stats_dim", jobs.def_stats_dim, players_sql.DEF_STATS_DIM_SQL),
    ("goalkeeper_stats_dim", jobs.goalkeeper_stats_dim, players_sql.GOALKEEPER_STATS_DIM_SQL),
    ("midfielder_stats_dim", jobs.midfielder_stats_dim, players_sql.MIDFIELDER_STATS_DIM_SQL),
    ("forward_stats_dim", jobs.forward_stats_dim, players_sql.FORWARD_STATS_DIM_SQL),
    ("discipline_dim", jobs.discipline_dim, players_sql.DISCIPLINE_DIM_SQL),
    ("top_decile_players_over_30", jobs.top_decile_players_over_30, players_sql.TOP_DECILE_PLAYERS_OVER_30_SQL),
    ("player_scoring_leaders", jobs.player_scoring_leaders, players_sql.PLAYER_SCORING_LEADERS_SQL),
    ("player_transfers_within_season", jobs.player_transfers_within_season, players_sql.PLAYER_TRANSFERS_WITHIN_SEASON_SQL),
    ("player_career_summary", jobs.player_career_summary, players_sql.PLAYER_CAREER_SUMMARY_SQL),
    ("squad_age_profile", jobs.squad_age_profile, players_sql.SQUAD_AGE_PROFILE_SQL),
    ("columns_below_count", jobs.columns_below_count, quality_sql.COLUMNS_BELOW_COUNT_SQL),
    ("season_completeness", jobs.season_completeness, quality_sql.SEASON_COMPLETENESS_SQL),
    ("late_match_deliveries", jobs.late_match_deliveries, quality_sql.LATE_MATCH_DELIVERIES_SQL),
    ("upsert_match_deliveries", jobs.upsert_match_deliveries, cleanse_sql.CLEANSED_MATCHES_SQL),
    ("resume_match_load", jobs.resume_match_load, cleanse_sql.CLEANSED_MATCHES_SQL),
    ("stream_match_ingest", jobs.stream_match_ingest, cleanse_sql.CLEANSED_MATCHES_SQL),
    ("live_league_table_stream", jobs.live_league_table_stream, analytics_sql.LEAGUE_TABLE_SQL),
    ("daily_goals_stream", jobs.daily_goals_stream, match_stream_sql.DAILY_GOALS_STREAM_SQL),
    ("xg_performance", jobs.xg_performance, analytics_sql.XG_PERFORMANCE_SQL),
    ("referee_home_bias", jobs.referee_home_bias, analytics_sql.REFEREE_HOME_BIAS_SQL),
    ("strict_match_load", jobs.strict_match_load, strict_load_sql.STRICT_MATCH_LOAD_SQL),
    ("refresh_lakehouse", jobs.refresh_lakehouse, lakehouse_sql.REFRESH_LAKEHOUSE_SQL),
]

# Expensive stateful jobs run on the smallest tables only.
STATEFUL = {"upsert_match_deliveries", "resume_match_load", "stream_match_ingest", "live_league_table_stream",
            "daily_goals_stream"}


def _dirs(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(d) for d in _dirs(data_root)}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, connections, name, job, sql):
    for d, con in connections.items():
        if name in STATEFUL and not d.endswith("sf0.001"):
            continue
        assert_same(job(spark, d), con, sql)
