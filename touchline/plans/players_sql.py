"""Reference SQL (DuckDB dialect) for the player products, used to test the Spark plans."""

from __future__ import annotations

_DISTINCT = "(SELECT * FROM player_stats_raw QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1)"


def _digits(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '^[0-9]+$') THEN CAST(trim({c}) AS BIGINT) END"


def _signed(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '^-?[0-9]+$') THEN CAST(trim({c}) AS BIGINT) END"


_ID = "source_file, line_no, competition_id, season, full_name, current_club"

DEF_STATS_DIM_SQL = f"""
SELECT {_ID}, nationality,
  {', '.join(f'{_digits(c)} AS {c}' for c in ('clean_sheets_overall', 'clean_sheets_home', 'clean_sheets_away',
                                               'conceded_overall', 'conceded_home', 'conceded_away'))},
  min_per_conceded_overall
FROM {_DISTINCT} p WHERE position = 'Defender'"""

GOALKEEPER_STATS_DIM_SQL = f"""
SELECT {_ID}, {_signed('clean_sheets_overall')} AS clean_sheets_overall, {_signed('conceded_overall')} AS conceded_overall,
  {_signed('appearances_overall')} AS appearances_overall, min_per_conceded_overall,
  CASE WHEN {_signed('clean_sheets_overall')} <> 0
       THEN {_signed('appearances_overall')} / {_signed('clean_sheets_overall')} END AS appearances_per_clean_sheet
FROM {_DISTINCT} p WHERE position = 'Goalkeeper'"""

MIDFIELDER_STATS_DIM_SQL = f"""
SELECT {_ID}, {', '.join(f'{_signed(c)} AS {c}' for c in ('minutes_played_overall', 'appearances_overall',
                           'goals_overall', 'assists_overall', 'yellow_cards_overall', 'red_cards_overall'))}
FROM {_DISTINCT} p WHERE position = 'Midfielder'"""

FORWARD_STATS_DIM_SQL = f"""
SELECT {_ID}, {', '.join(f'{_signed(c)} AS {c}' for c in ('goals_overall', 'goals_home', 'goals_away',
                           'penalty_goals', 'assists_overall', 'min_per_goal_overall'))},
  nullif({_signed('rank_in_league_top_attackers')}, -1) AS rank_in_league_top_attackers
FROM {_DISTINCT} p WHERE position = 'Forward'"""

DISCIPLINE_DIM_SQL = f"""
SELECT {_ID}, position, {_signed('yellow_cards_overall')} AS yellow_cards_overall,
  {_signed('red_cards_overall')} AS red_cards_overall, {_signed('minutes_played_overall')} AS minutes_played_overall,
  CASE WHEN {_signed('minutes_played_overall')} <> 0 THEN
    ({_signed('yellow_cards_overall')} + {_signed('red_cards_overall')}) * 90 / {_signed('minutes_played_overall')} END
    AS cards_per_90
FROM {_DISTINCT} p"""

TOP_DECILE_PLAYERS_OVER_30_SQL = f"""
WITH e AS (SELECT {_ID}, {_signed('age')} AS age, {_signed('rank_in_league_top_attackers')} AS rank_in_league_top_attackers,
             {_signed('goals_overall')} AS goals_overall
           FROM {_DISTINCT} p),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY competition_id, season
                 ORDER BY rank_in_league_top_attackers, full_name, source_file, line_no) AS BIGINT) AS decile_rank,
             count(*) OVER (PARTITION BY competition_id, season) AS n
      FROM e WHERE age > 30 AND rank_in_league_top_attackers >= 1)
SELECT {_ID}, age, rank_in_league_top_attackers, goals_overall, decile_rank FROM r WHERE decile_rank <= ceil(n / 10)"""

PLAYER_SCORING_LEADERS_SQL = f"""
WITH e AS (SELECT {_ID}, {_signed('goals_overall')} AS goals_overall,
             {_signed('minutes_played_overall')} AS minutes_played_overall FROM {_DISTINCT} p),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY competition_id, season
        ORDER BY goals_overall DESC, minutes_played_overall ASC NULLS LAST, full_name, source_file, line_no) AS BIGINT)
        AS scorer_rank
      FROM e WHERE goals_overall IS NOT NULL)
SELECT * FROM r WHERE scorer_rank <= 10"""

PLAYER_TRANSFERS_WITHIN_SEASON_SQL = f"""
SELECT competition_id, season, trim(full_name) AS full_name, birthday_gmt,
  list_sort(list_distinct(list(trim(current_club)))) AS clubs, count(*) AS listings
FROM {_DISTINCT} p GROUP BY competition_id, season, trim(full_name), birthday_gmt
HAVING count(DISTINCT trim(current_club)) >= 2"""

PLAYER_CAREER_SUMMARY_SQL = f"""
WITH e AS (SELECT competition_id, season, trim(full_name) AS full_name, birthday_gmt, source_file, line_no,
             {_signed('appearances_overall')} AS a, {_signed('minutes_played_overall')} AS m,
             {_signed('goals_overall')} AS g, {_signed('assists_overall')} AS s
           FROM {_DISTINCT} p WHERE trim(full_name) IS NOT NULL AND birthday_gmt IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY trim(full_name), birthday_gmt, competition_id, season
                                      ORDER BY source_file, line_no) = 1)
SELECT full_name, birthday_gmt, count(*) AS seasons, CAST(sum(a) AS BIGINT) AS appearances,
  CAST(sum(m) AS BIGINT) AS minutes, CAST(sum(g) AS BIGINT) AS goals, CAST(sum(s) AS BIGINT) AS assists,
  min(season) AS first_season, max(season) AS last_season
FROM e GROUP BY ALL"""

SQUAD_AGE_PROFILE_SQL = f"""
WITH pp AS (SELECT competition_id, season, trim(current_club) AS club, trim(full_name) AS n, birthday_gmt,
              min({_signed('age')}) AS age
            FROM {_DISTINCT} p WHERE trim(current_club) IS NOT NULL GROUP BY ALL)
SELECT competition_id, season, club, count(*) AS players, avg(age) AS avg_age,
  CASE WHEN count(age) > 0 THEN count(*) FILTER (WHERE age > 30) / count(age) END AS share_over_30
FROM pp GROUP BY ALL"""
