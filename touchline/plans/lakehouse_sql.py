"""Reference SQL (DuckDB dialect) for the refresh pipeline's report: stored row count per table."""

from __future__ import annotations

from touchline.plans.cleanse_sql import CLEANSED_MATCHES_SQL, QUARANTINE_MATCH_ROWS_SQL
from touchline.plans.marts_sql import DIM_FOULS_SQL, DIM_GOALS_SQL, DIM_REFEREE_SQL, DIM_SHOOTING_SQL
from touchline.plans.players_sql import DEF_STATS_DIM_SQL

_TEAMS_SQL = "SELECT DISTINCT competition_id, season, nullif(trim(common_name), '') FROM team_stats_raw"

_TABLES = [
    ("cleansed", "matches", CLEANSED_MATCHES_SQL),
    ("cleansed", "match_quarantine", QUARANTINE_MATCH_ROWS_SQL),
    ("cleansed", "teams", _TEAMS_SQL),
    ("cleansed", "def_stats_dim", DEF_STATS_DIM_SQL),
    ("mart", "dim_goals", DIM_GOALS_SQL),
    ("mart", "dim_fouls", DIM_FOULS_SQL),
    ("mart", "dim_referee", DIM_REFEREE_SQL),
    ("mart", "dim_shooting", DIM_SHOOTING_SQL),
]

REFRESH_LAKEHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, (SELECT count(*) FROM ({sql}) t) AS row_count"
    for layer, table, sql in _TABLES
)
