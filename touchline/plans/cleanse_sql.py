"""Reference SQL (DuckDB dialect) stating what cleansing returns, used to test the Spark plan.

The statements read the raw tables as views named after them.  ``CLEANSED_MATCHES_CTE`` and
``TEAM_ROWS_CTE`` are CTE definitions other reference queries build on.
"""

from __future__ import annotations

from touchline.functions.parsing import KICKOFF_PATTERN, NUMERIC
from touchline.plans.cleanse import REQUIRED_COUNTS


def _digits(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '^[0-9]+$') THEN CAST(trim({c}) AS BIGINT) END"


def _is_digits(c: str) -> str:
    return f"coalesce(regexp_matches(trim({c}), '^[0-9]+$'), false)"


def _tokens(c: str) -> str:
    return f"(CASE WHEN nullif(trim({c}), '') IS NULL THEN []::VARCHAR[] ELSE string_split(trim({c}), ',') END)"


def _minutes(c: str) -> str:
    return f"list_transform({_tokens(c)}, lambda x: CAST(regexp_extract(x, '^[0-9]+', 0) AS BIGINT))"


def _double(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '{NUMERIC}') THEN CAST(trim({c}) AS DOUBLE) END"


_K = f"'{KICKOFF_PATTERN}'"
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_KICKOFF = f"""CASE WHEN regexp_matches(trim(date_gmt), {_K})
   AND CAST(regexp_extract(trim(date_gmt), {_K}, 4) AS INT) BETWEEN 1 AND 12
   AND CAST(regexp_extract(trim(date_gmt), {_K}, 5) AS INT) < 60
  THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d',
     CAST(regexp_extract(trim(date_gmt), {_K}, 3) AS INT),
     list_position({_MONTHS}, regexp_extract(trim(date_gmt), {_K}, 1)),
     CAST(regexp_extract(trim(date_gmt), {_K}, 2) AS INT),
     CAST(regexp_extract(trim(date_gmt), {_K}, 4) AS INT) % 12
       + CASE WHEN lower(regexp_extract(trim(date_gmt), {_K}, 6)) = 'pm' THEN 12 ELSE 0 END,
     CAST(regexp_extract(trim(date_gmt), {_K}, 5) AS INT)), '%Y-%m-%d %H:%M') END"""

_NUMBERS_OK = " AND ".join(_is_digits(c) for c in REQUIRED_COUNTS)
_TIMINGS_OK = " AND ".join(
    f"len(list_filter({_tokens(c)}, lambda x: NOT regexp_matches(x, '^[0-9]'))) = 0"
    for c in ("home_team_goal_timings", "away_team_goal_timings")
)

VALIDATED_SUBQUERY = f"""(SELECT *,
  CASE WHEN date_gmt = 'date_gmt' THEN 'header_line'
       WHEN status IS NULL OR lower(trim(status)) <> 'complete' THEN 'not_complete'
       WHEN kickoff IS NULL THEN 'bad_kickoff'
       WHEN home_key IS NULL OR away_key IS NULL THEN 'missing_team'
       WHEN NOT ({_NUMBERS_OK}) THEN 'bad_number'
       WHEN NOT ({_TIMINGS_OK}) THEN 'bad_timings'
  END AS reason
  FROM (SELECT *, CAST({_KICKOFF} AS TIMESTAMP) AS kickoff,
          nullif(trim(home_team_name), '') AS home_key, nullif(trim(away_team_name), '') AS away_key
        FROM match_stats_raw) k)"""

_TYPED = ",\n  ".join([
    "competition_id", "season", "kickoff AS date_gmt", f"{_digits('attendance')} AS attendance",
    "home_key AS home_team_name", "away_key AS away_team_name", "nullif(trim(referee), '') AS referee",
    *[f"{_digits(c)} AS {c}" for c in REQUIRED_COUNTS[:7]],
    f"{_minutes('home_team_goal_timings')} AS home_team_goal_timings",
    f"{_minutes('away_team_goal_timings')} AS away_team_goal_timings",
    *[f"{_digits(c)} AS {c}" for c in REQUIRED_COUNTS[7:15]],
    *[f"{_digits(c)} AS {c}" for c in (
        "home_team_shots", "away_team_shots", "home_team_shots_on_target", "away_team_shots_on_target",
        "home_team_shots_off_target", "away_team_shots_off_target")],
    *[f"{_digits(c)} AS {c}" for c in REQUIRED_COUNTS[15:]],
    f"{_digits('home_team_possession')} AS home_team_possession",
    f"{_digits('away_team_possession')} AS away_team_possession",
    r"nullif(trim(regexp_replace(nullif(trim(stadium_name), ''), '\s*\(.*?\)', '', 'g')), '') AS stadium_name",
    r"nullif(trim(CASE WHEN regexp_matches(nullif(trim(stadium_name), ''), '\((.*?)\)') "
    r"THEN regexp_extract(nullif(trim(stadium_name), ''), '\((.*?)\)', 1) END), '') AS location",
    "CAST(year(kickoff) AS BIGINT) AS year", "CAST(month(kickoff) AS BIGINT) AS month",
    "CAST(weekofyear(kickoff) AS BIGINT) AS week", "CAST(day(kickoff) AS BIGINT) AS day",
    "CAST(hour(kickoff) AS BIGINT) AS hour",
    f"{_double('team_a_xg')} AS team_a_xg", f"{_double('team_b_xg')} AS team_b_xg",
])

# Latest valid delivery per match, typed.  Extra raw columns ride along as raw_<name>.
LATEST_VALID_SUBQUERY = f"""(SELECT * FROM {VALIDATED_SUBQUERY} v WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY competition_id, season, home_key, away_key
                             ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1)"""

CLEANSED_MATCHES_CTE = f"""cleansed_matches AS (SELECT {_TYPED},
  home_team_goal_timings AS raw_home_team_goal_timings, away_team_goal_timings AS raw_away_team_goal_timings,
  odds_ft_home_team_win AS raw_odds_home, odds_ft_draw AS raw_odds_draw, odds_ft_away_team_win AS raw_odds_away
  FROM {LATEST_VALID_SUBQUERY} w)"""

_MATCH_COLS = (
    "competition_id, season, date_gmt, attendance, home_team_name, away_team_name, referee, game_week, "
    "home_team_goal_count, away_team_goal_count, total_goal_count, total_goals_at_half_time, "
    "home_team_goal_count_half_time, away_team_goal_count_half_time, home_team_goal_timings, "
    "away_team_goal_timings, home_team_yellow_cards, home_team_red_cards, away_team_yellow_cards, "
    "away_team_red_cards, home_team_first_half_cards, home_team_second_half_cards, away_team_first_half_cards, "
    "away_team_second_half_cards, home_team_shots, away_team_shots, home_team_shots_on_target, "
    "away_team_shots_on_target, home_team_shots_off_target, away_team_shots_off_target, home_team_fouls, "
    "away_team_fouls, home_team_possession, away_team_possession, stadium_name, location, year, month, week, "
    "day, hour, team_a_xg, team_b_xg"
)

CLEANSED_MATCHES_SQL = f"WITH {CLEANSED_MATCHES_CTE} SELECT {_MATCH_COLS} FROM cleansed_matches"

QUARANTINE_MATCH_ROWS_SQL = f"""SELECT DISTINCT source_file, line_no, competition_id, season, reason
FROM {VALIDATED_SUBQUERY} v WHERE reason IS NOT NULL"""


def _side(own: str, other: str, venue: str) -> str:
    return f"""SELECT competition_id, season, {own}_team_name AS team_name, {other}_team_name AS opponent,
  '{venue}' AS venue, game_week, date_gmt,
  {own}_team_goal_count AS goals_for, {other}_team_goal_count AS goals_against,
  {own}_team_goal_count_half_time AS half_time_goals_for, {other}_team_goal_count_half_time AS half_time_goals_against,
  {own}_team_shots AS shots_for, {own}_team_shots_on_target AS shots_on_target_for,
  {own}_team_yellow_cards AS yellow_cards_for, {own}_team_red_cards AS red_cards_for,
  {own}_team_fouls AS fouls_for, {own}_team_possession AS possession_for,
  {own}_team_first_half_cards AS first_half_cards_for, {own}_team_second_half_cards AS second_half_cards_for,
  {own}_team_goal_timings AS timings_for, {other}_team_goal_timings AS timings_against,
  total_goal_count, attendance, stadium_name, referee,
  {"team_a_xg" if own == "home" else "team_b_xg"} AS xg_for, {"team_b_xg" if own == "home" else "team_a_xg"} AS xg_against,
  CASE WHEN {own}_team_goal_count > {other}_team_goal_count THEN 'W'
       WHEN {own}_team_goal_count < {other}_team_goal_count THEN 'L' ELSE 'D' END AS result,
  CAST(CASE WHEN {own}_team_goal_count > {other}_team_goal_count THEN 3
       WHEN {own}_team_goal_count < {other}_team_goal_count THEN 0 ELSE 1 END AS BIGINT) AS points
FROM cleansed_matches"""


TEAM_ROWS_CTE = f"team_rows AS ({_side('home', 'away', 'home')}\nUNION ALL\n{_side('away', 'home', 'away')})"


def with_matches(body: str, team_rows: bool = False) -> str:
    """Prefix a reference query with the cleansed-matches CTE (and the team-rows CTE)."""
    ctes = CLEANSED_MATCHES_CTE + (",\n" + TEAM_ROWS_CTE if team_rows else "")
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
