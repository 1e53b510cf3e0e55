"""Reference SQL (DuckDB dialect) for the mart products, used to test the Spark plans."""

from __future__ import annotations

from touchline.plans.cleanse_sql import with_matches

_VENUE_TOTALS = """venue_totals AS (
  SELECT competition_id, season, team_name,
         CAST(sum({m}) FILTER (WHERE venue = 'home') AS BIGINT) AS h,
         CAST(sum({m}) FILTER (WHERE venue = 'away') AS BIGINT) AS a
  FROM team_rows GROUP BY ALL
  HAVING count(*) FILTER (WHERE venue = 'home') > 0 AND count(*) FILTER (WHERE venue = 'away') > 0)"""

DIM_GOALS_SQL = with_matches("WITH " + _VENUE_TOTALS.format(m="goals_for") + """
SELECT competition_id, season,
       CAST(row_number() OVER (PARTITION BY competition_id, season ORDER BY team_name) AS BIGINT) AS "team_ID",
       team_name, h AS home_goals, a AS away_goals, h + a AS total_goals
FROM venue_totals""", team_rows=True)

DIM_FOULS_SQL = with_matches("WITH " + _VENUE_TOTALS.format(m="fouls_for") + """
SELECT competition_id, season,
       CAST(row_number() OVER (PARTITION BY competition_id, season ORDER BY team_name) AS BIGINT) AS "foul_ID",
       team_name, h AS fouls_at_home, a AS fouls_away, h + a AS total_fouls
FROM venue_totals""", team_rows=True)

MATCH_CARD_TOTALS_SQL = with_matches("""
SELECT competition_id, season, home_team_name, away_team_name, game_week, referee,
  home_team_yellow_cards + away_team_yellow_cards + home_team_red_cards + away_team_red_cards AS total_cards,
  home_team_yellow_cards + away_team_yellow_cards AS total_yellow_cards,
  home_team_red_cards + away_team_red_cards AS total_red_cards
FROM cleansed_matches""")

DIM_REFEREE_SQL = with_matches("""
WITH g AS (
  SELECT competition_id, season, referee, game_week,
    CAST(sum(home_team_yellow_cards + away_team_yellow_cards + home_team_red_cards + away_team_red_cards) AS BIGINT) AS total_cards,
    CAST(sum(home_team_yellow_cards + away_team_yellow_cards) AS BIGINT) AS total_yellow_cards,
    CAST(sum(home_team_red_cards + away_team_red_cards) AS BIGINT) AS total_red_cards
  FROM cleansed_matches WHERE referee IS NOT NULL GROUP BY ALL)
SELECT competition_id, season,
  CAST(row_number() OVER (PARTITION BY competition_id, season ORDER BY total_cards, referee, game_week) AS BIGINT)
    AS gw_ref_cards_id,
  referee, game_week, total_cards, total_yellow_cards, total_red_cards
FROM g""")


def _ratio(n: str, d: str) -> str:
    return f"CASE WHEN {n} = 0 THEN 0.0 ELSE CAST(printf('%.2f', {n} / {d}) AS DOUBLE) END"


DIM_SHOOTING_SQL = with_matches(f"""
SELECT competition_id, season, home_team_name, away_team_name, game_week,
  {_ratio('home_team_shots_on_target', 'home_team_shots')} AS home_shot_accuracy,
  {_ratio('away_team_shots_on_target', 'away_team_shots')} AS away_shot_accuracy,
  {_ratio('home_team_goal_count', 'home_team_shots')} AS home_shot_conversion,
  {_ratio('away_team_goal_count', 'away_team_shots')} AS away_shot_conversion
FROM cleansed_matches""")

MATCH_WINNER_SQL = with_matches("""
SELECT competition_id, season, home_team_name, away_team_name, home_team_goal_count, away_team_goal_count,
  CASE WHEN home_team_goal_count > away_team_goal_count THEN home_team_name
       WHEN home_team_goal_count < away_team_goal_count THEN away_team_name ELSE 'Draw' END AS winner
FROM cleansed_matches""")

SECOND_HALF_GOALS_SQL = with_matches("""
SELECT competition_id, season, home_team_name, away_team_name,
  total_goal_count - home_team_goal_count_half_time AS home_team_second_half_goals,
  total_goal_count - away_team_goal_count_half_time AS away_team_second_half_goals
FROM cleansed_matches""")


def _label(side: str) -> str:
    ht = f"{side}_team_goal_count_half_time"
    sh = f"(total_goal_count - {ht})"
    return (f"CASE WHEN {ht} > {sh} THEN 'More Goals in First Half' "
            f"WHEN {ht} < {sh} THEN 'More Goals in Second Half' ELSE 'Equal Halves' END")


HALF_PROFICIENCY_SQL = with_matches(f"""
SELECT competition_id, season, home_team_name, away_team_name,
  {_label('home')} AS home_goals_proficiency_by_half, {_label('away')} AS away_goals_proficiency_by_half
FROM cleansed_matches""")

TEAM_CARDS_BY_VENUE_SQL = with_matches("""
SELECT competition_id, season, team_name, venue, CAST(sum(yellow_cards_for + red_cards_for) AS BIGINT) AS total_cards
FROM team_rows GROUP BY ALL""", team_rows=True)

CARD_EXTREMES_SQL = with_matches("""
WITH t AS (SELECT competition_id, season, team_name, venue,
                  CAST(sum(yellow_cards_for + red_cards_for) AS BIGINT) AS total_cards
           FROM team_rows GROUP BY ALL)
SELECT competition_id, season,
  arg_min(team_name, (-total_cards, CASE WHEN venue = 'home' THEN 0 ELSE 1 END, team_name)) AS max_cards_team,
  max(total_cards) AS max_cards_value,
  arg_min(team_name, (total_cards, CASE WHEN venue = 'home' THEN 0 ELSE 1 END, team_name)) AS min_cards_team,
  min(total_cards) AS min_cards_value
FROM t GROUP BY ALL""", team_rows=True)

FOUL_EXTREMES_SQL = with_matches("WITH " + _VENUE_TOTALS.format(m="fouls_for") + """
SELECT competition_id, season, 'home' AS venue, arg_min(team_name, (-h, team_name)) AS max_team, max(h) AS max_fouls,
       arg_min(team_name, (h, team_name)) AS min_team, min(h) AS min_fouls
FROM venue_totals GROUP BY ALL
UNION ALL
SELECT competition_id, season, 'away', arg_min(team_name, (-a, team_name)), max(a),
       arg_min(team_name, (a, team_name)), min(a)
FROM venue_totals GROUP BY ALL""", team_rows=True)
