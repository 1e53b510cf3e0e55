"""Reference SQL (DuckDB dialect) for the match and team analytics, used to test the Spark plans.

Ordering ties follow Spark's defaults (NULLs first in ascending order), written out explicitly.
"""

from __future__ import annotations

from touchline.plans.cleanse_sql import with_matches

_CARDS = "(home_team_yellow_cards + away_team_yellow_cards + home_team_red_cards + away_team_red_cards)"

GOALS_BY_CALENDAR_PERIOD_SQL = with_matches("""
SELECT competition_id, year, month, count(*) AS matches, CAST(sum(total_goal_count) AS BIGINT) AS goals,
       sum(total_goal_count) / count(*) AS goals_per_match
FROM cleansed_matches GROUP BY ALL""")

KICKOFF_HOUR_PROFILE_SQL = with_matches(f"""
SELECT competition_id, season, hour, count(*) AS matches, CAST(sum(total_goal_count) AS BIGINT) AS goals,
       CAST(sum({_CARDS}) AS BIGINT) AS cards, avg(attendance) AS avg_attendance
FROM cleansed_matches GROUP BY ALL""")

SCORELINE_FREQUENCIES_SQL = with_matches("""
SELECT competition_id, season, home_team_goal_count AS home_goals, away_team_goal_count AS away_goals,
       count(*) AS matches, count(*) / sum(count(*)) OVER (PARTITION BY competition_id, season) AS share
FROM cleansed_matches GROUP BY competition_id, season, home_team_goal_count, away_team_goal_count""")


def _hda(h: str, a: str) -> str:
    return f"CASE WHEN {h} > {a} THEN 'H' WHEN {h} < {a} THEN 'A' ELSE 'D' END"


HALF_TIME_FULL_TIME_SQL = with_matches(f"""
SELECT competition_id, season,
  {_hda('home_team_goal_count_half_time', 'away_team_goal_count_half_time')} AS ht_result,
  {_hda('home_team_goal_count', 'away_team_goal_count')} AS ft_result, count(*) AS matches
FROM cleansed_matches GROUP BY ALL""")

COMPETITION_SEASON_SUMMARY_SQL = with_matches(f"""
SELECT competition_id, season, count(*) AS matches, avg(total_goal_count) AS goals_per_match,
  avg(CASE WHEN home_team_goal_count > away_team_goal_count THEN 1.0 ELSE 0.0 END) AS home_win_share,
  avg(CASE WHEN home_team_goal_count = away_team_goal_count THEN 1.0 ELSE 0.0 END) AS draw_share,
  avg(CASE WHEN home_team_goal_count < away_team_goal_count THEN 1.0 ELSE 0.0 END) AS away_win_share,
  avg(attendance) AS avg_attendance, avg({_CARDS}) AS cards_per_match
FROM cleansed_matches GROUP BY ALL""")

GOALS_BY_TIME_WINDOW_SQL = with_matches("""
WITH mins AS (SELECT competition_id, season, unnest(list_concat(home_team_goal_timings, away_team_goal_timings)) AS m
              FROM cleansed_matches),
counts AS (SELECT competition_id, season, CAST((m - 1) // 5 * 5 + 1 AS BIGINT) AS window_start, count(*) AS goals
           FROM mins WHERE m BETWEEN 1 AND 90 GROUP BY ALL),
grid AS (SELECT DISTINCT competition_id, season, CAST(unnest(generate_series(1, 86, 5)) AS BIGINT) AS window_start
         FROM cleansed_matches),
g AS (SELECT grid.*, coalesce(counts.goals, 0) AS goals FROM grid LEFT JOIN counts USING (competition_id, season, window_start))
SELECT competition_id, season, window_start, goals,
  CASE WHEN sum(goals) OVER (PARTITION BY competition_id, season) > 0
       THEN goals / sum(goals) OVER (PARTITION BY competition_id, season) END AS share
FROM g""")

XG_BY_GAME_WEEK_SQL = with_matches("""
SELECT competition_id, season, game_week, count(*) AS matches, avg(team_a_xg + team_b_xg) AS avg_match_xg,
       avg(total_goal_count) AS avg_match_goals
FROM cleansed_matches WHERE team_a_xg IS NOT NULL AND team_b_xg IS NOT NULL GROUP BY ALL""")

DISTINCT_TEAMS_SQL = with_matches("""
SELECT competition_id, season, home_team_name AS team_name, min(date_gmt) AS first_home_kickoff
FROM cleansed_matches GROUP BY ALL""")

_SIDE_NAMES = """CASE WHEN venue = 'home' THEN team_name ELSE opponent END AS home_team_name,
  CASE WHEN venue = 'home' THEN opponent ELSE team_name END AS away_team_name, venue AS side"""

GOAL_TIMING_CONSISTENCY_SQL = with_matches(f"""
SELECT * FROM (
  SELECT competition_id, season, {_SIDE_NAMES}, goals_for AS goal_count, CAST(len(timings_for) AS BIGINT) AS timing_count,
    half_time_goals_for AS half_time_goals,
    CAST(len(list_filter(timings_for, lambda x: x <= 45)) AS BIGINT) AS first_half_timings
  FROM team_rows) t
WHERE timing_count <> goal_count OR first_half_timings <> half_time_goals""", team_rows=True)

CARD_COUNT_CONSISTENCY_SQL = with_matches(f"""
SELECT * FROM (
  SELECT competition_id, season, {_SIDE_NAMES}, yellow_cards_for + red_cards_for AS by_colour,
         first_half_cards_for + second_half_cards_for AS by_half
  FROM team_rows) t
WHERE by_colour <> by_half""", team_rows=True)

TEAM_MATCH_ROWS_SQL = with_matches("""
SELECT competition_id, season, team_name, opponent, venue, game_week, date_gmt, goals_for, goals_against,
  half_time_goals_for, half_time_goals_against, shots_for, shots_on_target_for, yellow_cards_for, red_cards_for,
  fouls_for, possession_for, result, points
FROM team_rows""", team_rows=True)

_LEAGUE = """league AS (
  SELECT competition_id, season, team_name, count(*) AS played,
    count(*) FILTER (WHERE result = 'W') AS won, count(*) FILTER (WHERE result = 'D') AS drawn,
    count(*) FILTER (WHERE result = 'L') AS lost,
    CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
  FROM team_rows GROUP BY ALL)"""

LEAGUE_TABLE_SQL = with_matches(f"""WITH {_LEAGUE}
SELECT competition_id, season, team_name, played, won, drawn, lost, goals_for, goals_against,
  goals_for - goals_against AS goal_difference, 3 * won + drawn AS points,
  CAST(row_number() OVER (PARTITION BY competition_id, season
       ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team_name) AS BIGINT) AS position
FROM league""", team_rows=True)

STANDINGS_BY_GAME_WEEK_SQL = with_matches("""
WITH weekly AS (SELECT competition_id, season, team_name, game_week, count(*) AS p, sum(points) AS pts,
                       sum(goals_for) AS gf, sum(goals_against) AS ga FROM team_rows GROUP BY ALL),
last_week AS (SELECT competition_id, season, max(game_week) AS lw FROM cleansed_matches GROUP BY ALL),
teams AS (SELECT DISTINCT competition_id, season, team_name FROM team_rows),
grid AS (SELECT t.competition_id, t.season, t.team_name, CAST(unnest(generate_series(1, l.lw)) AS BIGINT) AS game_week
         FROM teams t JOIN last_week l USING (competition_id, season)),
cum AS (SELECT g.competition_id, g.season, g.team_name, g.game_week,
          CAST(coalesce(sum(w.p) OVER c, 0) AS BIGINT) AS played,
          CAST(coalesce(sum(w.pts) OVER c, 0) AS BIGINT) AS points,
          CAST(coalesce(sum(w.gf) OVER c, 0) AS BIGINT) AS goals_for,
          CAST(coalesce(sum(w.gf) OVER c, 0) - coalesce(sum(w.ga) OVER c, 0) AS BIGINT) AS goal_difference
        FROM grid g LEFT JOIN weekly w USING (competition_id, season, team_name, game_week)
        WINDOW c AS (PARTITION BY g.competition_id, g.season, g.team_name ORDER BY g.game_week
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT competition_id, season, team_name, game_week, played, points, goals_for, goal_difference,
  CAST(row_number() OVER (PARTITION BY competition_id, season, game_week
       ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_name) AS BIGINT) AS position
FROM cum""", team_rows=True)

TEAM_FORM_SQL = with_matches("""
SELECT competition_id, season, team_name, opponent, venue, date_gmt,
  coalesce(array_to_string(list_reverse(list(result) OVER w), ''), '') AS form_last5,
  CAST(coalesce(sum(points) OVER w, 0) AS BIGINT) AS points_last5
FROM team_rows
WINDOW w AS (PARTITION BY competition_id, season, team_name ORDER BY date_gmt, game_week, opponent, venue
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)""", team_rows=True)

HEAD_TO_HEAD_SQL = with_matches("""
WITH p AS (SELECT competition_id, least(home_team_name, away_team_name) AS team_a,
             greatest(home_team_name, away_team_name) AS team_b,
             CASE WHEN home_team_name < away_team_name THEN home_team_goal_count ELSE away_team_goal_count END AS ga,
             CASE WHEN home_team_name < away_team_name THEN away_team_goal_count ELSE home_team_goal_count END AS gb
           FROM cleansed_matches)
SELECT competition_id, team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS team_a_wins,
  count(*) FILTER (WHERE ga < gb) AS team_b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
  CAST(sum(ga) AS BIGINT) AS team_a_goals, CAST(sum(gb) AS BIGINT) AS team_b_goals
FROM p GROUP BY ALL""")

TEAM_GAMEWEEK_PROFILE_SQL = with_matches("""
SELECT competition_id, season, team_name, game_week, count(*) AS matches, CAST(sum(goals_for) AS BIGINT) AS goals_for,
  CAST(sum(goals_against) AS BIGINT) AS goals_against, CAST(sum(points) AS BIGINT) AS points,
  CAST(sum(yellow_cards_for + red_cards_for) AS BIGINT) AS cards, CAST(sum(fouls_for) AS BIGINT) AS fouls,
  CAST(sum(shots_for) AS BIGINT) AS shots
FROM team_rows GROUP BY ALL""", team_rows=True)

SEASON_CARD_EXTREMES_SQL = with_matches("""
WITH t AS (SELECT competition_id, season, team_name, CAST(sum(yellow_cards_for + red_cards_for) AS BIGINT) AS cards
           FROM team_rows GROUP BY ALL)
SELECT competition_id, season, arg_min(team_name, (-cards, team_name)) AS max_cards_team, max(cards) AS max_cards_value,
       arg_min(team_name, (cards, team_name)) AS min_cards_team, min(cards) AS min_cards_value
FROM t GROUP BY ALL""", team_rows=True)

GOALS_BY_HALF_PER_TEAM_SQL = with_matches("""
SELECT competition_id, season, team_name, CAST(sum(half_time_goals_for) AS BIGINT) AS first_half_scored,
  CAST(sum(goals_for - half_time_goals_for) AS BIGINT) AS second_half_scored,
  CAST(sum(half_time_goals_against) AS BIGINT) AS first_half_conceded,
  CAST(sum(goals_against - half_time_goals_against) AS BIGINT) AS second_half_conceded
FROM team_rows GROUP BY ALL""", team_rows=True)

TOP_SCORING_TEAMS_SQL = with_matches("""
WITH t AS (SELECT competition_id, season, team_name, 'total' AS measure, sum(goals_for) AS goals FROM team_rows GROUP BY ALL
           UNION ALL
           SELECT competition_id, season, team_name, venue, sum(goals_for) FROM team_rows GROUP BY ALL)
SELECT competition_id, season, measure, arg_min(team_name, (-goals, team_name)) AS team_name,
       CAST(max(goals) AS BIGINT) AS goals
FROM t GROUP BY ALL""", team_rows=True)

TEAM_SHOOTING_PROFILE_SQL = with_matches("""
WITH t AS (SELECT competition_id, season, team_name, count(*) AS matches, CAST(sum(shots_for) AS BIGINT) AS shots,
             CAST(sum(shots_on_target_for) AS BIGINT) AS shots_on_target, CAST(sum(goals_for) AS BIGINT) AS goals
           FROM team_rows WHERE shots_for IS NOT NULL AND shots_on_target_for IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN shots <> 0 THEN shots_on_target / shots END AS accuracy,
          CASE WHEN shots <> 0 THEN goals / shots END AS conversion
FROM t""", team_rows=True)

CARDS_BY_HALF_PER_TEAM_SQL = with_matches("""
SELECT competition_id, season, team_name, CAST(sum(first_half_cards_for) AS BIGINT) AS first_half_cards,
  CAST(sum(second_half_cards_for) AS BIGINT) AS second_half_cards,
  CAST(sum(yellow_cards_for + red_cards_for) AS BIGINT) AS by_colour
FROM team_rows GROUP BY ALL""", team_rows=True)

REFEREE_CARD_LEADERS_SQL = with_matches(f"""
WITH t AS (SELECT competition_id, season, referee, count(*) AS matches, CAST(sum({_CARDS}) AS BIGINT) AS total_cards,
             CAST(sum(home_team_yellow_cards + away_team_yellow_cards) AS BIGINT) AS yellow_cards,
             CAST(sum(home_team_red_cards + away_team_red_cards) AS BIGINT) AS red_cards
           FROM cleansed_matches WHERE referee IS NOT NULL GROUP BY ALL)
SELECT *, total_cards / matches AS cards_per_match,
  CAST(row_number() OVER (PARTITION BY competition_id, season ORDER BY total_cards DESC, referee) AS BIGINT) AS card_rank
FROM t""")

OVER_UNDER_BTTS_RATES_SQL = with_matches("""
WITH t AS (SELECT competition_id, season, team_name, count(*) AS matches,
             count(*) FILTER (WHERE goals_for + goals_against >= 3) AS over25,
             count(*) FILTER (WHERE goals_for > 0 AND goals_against > 0) AS btts,
             count(*) FILTER (WHERE goals_for = 0) AS failed_to_score,
             count(*) FILTER (WHERE goals_against = 0) AS clean_sheets
           FROM team_rows GROUP BY ALL)
SELECT *, over25 / matches AS over25_rate, btts / matches AS btts_rate,
       failed_to_score / matches AS failed_to_score_rate, clean_sheets / matches AS clean_sheet_rate
FROM t""", team_rows=True)

FIRST_GOAL_ADVANTAGE_SQL = with_matches("""
WITH t AS (SELECT *, len(timings_for) > 0 AND (len(timings_against) = 0 OR list_min(timings_for) < list_min(timings_against)) AS f
           FROM team_rows)
SELECT competition_id, season, team_name, count(*) FILTER (WHERE f) AS scored_first,
  count(*) FILTER (WHERE f AND result = 'W') AS wins, count(*) FILTER (WHERE f AND result = 'D') AS draws,
  count(*) FILTER (WHERE f AND result = 'L') AS losses
FROM t GROUP BY ALL""", team_rows=True)


def _added(raw: str) -> str:
    toks = f"(CASE WHEN nullif(trim({raw}), '') IS NULL THEN []::VARCHAR[] ELSE string_split(trim({raw}), ',') END)"
    return (f"list_transform(list_filter({toks}, lambda x: contains(x, '''')), "
            f"lambda x: CAST(regexp_extract(x, '^[0-9]+', 0) AS BIGINT))")


STOPPAGE_TIME_GOALS_SQL = with_matches(f"""
WITH s AS (SELECT competition_id, season, home_team_name AS team_name, {_added('raw_home_team_goal_timings')} AS added
           FROM cleansed_matches
           UNION ALL
           SELECT competition_id, season, away_team_name, {_added('raw_away_team_goal_timings')} FROM cleansed_matches)
SELECT competition_id, season, team_name,
  CAST(sum(len(list_filter(added, lambda x: x <= 45))) AS BIGINT) AS first_half_added,
  CAST(sum(len(list_filter(added, lambda x: x > 45))) AS BIGINT) AS second_half_added
FROM s GROUP BY ALL""")

POSSESSION_VS_RESULT_SQL = with_matches("""
SELECT competition_id, season, CAST(floor(possession_for / 10) * 10 AS BIGINT) AS band_start, count(*) AS team_rows,
  count(*) FILTER (WHERE result = 'W') AS wins, count(*) FILTER (WHERE result = 'D') AS draws,
  count(*) FILTER (WHERE result = 'L') AS losses, count(*) FILTER (WHERE result = 'W') / count(*) AS win_rate
FROM team_rows WHERE possession_for IS NOT NULL GROUP BY ALL""", team_rows=True)

AVERAGE_ATTENDANCE_BY_TEAM_SQL = with_matches("""
WITH t AS (SELECT competition_id, season, home_team_name AS team_name, count(*) AS home_matches,
             avg(attendance) AS avg_attendance
           FROM cleansed_matches WHERE attendance IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY competition_id, season ORDER BY avg_attendance DESC, team_name) AS BIGINT)
  AS attendance_rank
FROM t""")

PEAK_ATTENDANCE_BY_TEAM_SQL = with_matches("""
SELECT competition_id, season, home_team_name AS team_name, max(attendance) AS max_attendance,
  arg_min(away_team_name, (-attendance, date_gmt, away_team_name)) AS opponent,
  arg_min(date_gmt, (-attendance, date_gmt, away_team_name)) AS date_gmt
FROM cleansed_matches WHERE attendance IS NOT NULL GROUP BY ALL""")

RIVALRY_ATTENDANCE_UPLIFT_SQL = with_matches("""
WITH r AS (SELECT competition_id, season, least(home_team_name, away_team_name) AS team_a,
             greatest(home_team_name, away_team_name) AS team_b,
             attendance / avg(attendance) OVER (PARTITION BY competition_id, season, home_team_name) AS ratio
           FROM cleansed_matches WHERE attendance IS NOT NULL)
SELECT competition_id, season, team_a, team_b, count(*) AS legs, avg(ratio) - 1 AS uplift FROM r GROUP BY ALL""")

HOME_FORTRESS_RANKING_SQL = with_matches("""
WITH t AS (SELECT competition_id, season, stadium_name, home_team_name, count(*) AS matches,
             count(*) FILTER (WHERE home_team_goal_count > away_team_goal_count) AS wins,
             count(*) FILTER (WHERE home_team_goal_count = away_team_goal_count) AS draws,
             count(*) FILTER (WHERE home_team_goal_count < away_team_goal_count) AS losses
           FROM cleansed_matches GROUP BY ALL)
SELECT *, (3 * wins + draws) / matches AS points_per_game,
  CAST(row_number() OVER (PARTITION BY competition_id, season
       ORDER BY (3 * wins + draws) / matches DESC, stadium_name NULLS FIRST, home_team_name) AS BIGINT) AS fortress_rank
FROM t""")

GROUND_CONCEDED_RECORD_SQL = with_matches("""
SELECT competition_id, season, stadium_name, home_team_name, count(*) AS matches,
  CAST(sum(away_team_goal_count) AS BIGINT) AS goals_conceded, sum(away_team_goal_count) / count(*) AS conceded_per_match,
  count(*) FILTER (WHERE away_team_goal_count = 0) AS clean_sheets
FROM cleansed_matches GROUP BY ALL""")

XG_PERFORMANCE_SQL = with_matches("""
SELECT competition_id, season, team_name, count(*) AS matches, CAST(sum(goals_for) AS BIGINT) AS goals_for,
  sum(xg_for) AS xg_for, CAST(sum(goals_against) AS BIGINT) AS goals_against, sum(xg_against) AS xg_against,
  sum(goals_for) - sum(xg_for) AS goals_minus_xg, sum(goals_against) - sum(xg_against) AS conceded_minus_xg_against
FROM team_rows WHERE xg_for IS NOT NULL AND xg_against IS NOT NULL GROUP BY ALL""", team_rows=True)

REFEREE_HOME_BIAS_SQL = with_matches("""
WITH t AS (SELECT competition_id, season, referee, count(*) AS matches,
             CAST(sum(home_team_yellow_cards + home_team_red_cards) AS BIGINT) AS home_cards,
             CAST(sum(away_team_yellow_cards + away_team_red_cards) AS BIGINT) AS away_cards
           FROM cleansed_matches WHERE referee IS NOT NULL GROUP BY ALL)
SELECT *, away_cards - home_cards AS away_minus_home,
  CASE WHEN home_cards + away_cards > 0 THEN away_cards / (home_cards + away_cards) END AS away_card_share
FROM t""")
