"""Reference SQL (DuckDB dialect) for the data-quality reports, used to test the Spark plans.

Per-column reports unpivot with DuckDB's ``UNPIVOT``; the column lists come from the tables.
"""

from __future__ import annotations

from touchline.plans.cleanse_sql import LATEST_VALID_SUBQUERY, VALIDATED_SUBQUERY
from touchline.sources.raw import MATCH_PROVIDER_COLUMNS

_COUNTS = ", ".join(f"count({c}) AS {c}" for c in MATCH_PROVIDER_COLUMNS)

COLUMNS_BELOW_COUNT_SQL = f"""
WITH d AS (SELECT * FROM match_stats_raw WHERE date_gmt IS DISTINCT FROM 'date_gmt'
           QUALIFY row_number() OVER (PARTITION BY source_file, line_no) = 1),
c AS (SELECT competition_id, season, {_COUNTS} FROM d GROUP BY competition_id, season),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (competition_id, season)) INTO NAME column_name VALUE non_null_count)
SELECT u.competition_id, u.season, column_name, non_null_count,
  CAST(r.teams_per_season AS BIGINT) * (r.teams_per_season - 1) AS expected_count
FROM u JOIN competition_register r ON r.competition_id = u.competition_id
WHERE r.teams_per_season IS NOT NULL AND non_null_count < CAST(r.teams_per_season AS BIGINT) * (r.teams_per_season - 1)"""

SEASON_COMPLETENESS_SQL = f"""
WITH s AS (SELECT DISTINCT competition_id, season FROM match_stats_raw),
c AS (SELECT competition_id, season, count(*) AS n FROM {LATEST_VALID_SUBQUERY} w GROUP BY ALL),
q AS (SELECT competition_id, season, count(DISTINCT (source_file, line_no)) AS n FROM {VALIDATED_SUBQUERY} v
      WHERE reason IS NOT NULL GROUP BY ALL)
SELECT s.competition_id, s.season, CAST(r.teams_per_season AS BIGINT) * (r.teams_per_season - 1) AS expected_matches,
  coalesce(c.n, 0) AS cleansed_matches, coalesce(q.n, 0) AS quarantined_rows,
  CAST(r.teams_per_season AS BIGINT) * (r.teams_per_season - 1) - coalesce(c.n, 0) AS missing_matches
FROM s LEFT JOIN competition_register r ON r.competition_id = s.competition_id
LEFT JOIN c ON c.competition_id = s.competition_id AND c.season = s.season
LEFT JOIN q ON q.competition_id = s.competition_id AND q.season = s.season"""

LATE_MATCH_DELIVERIES_SQL = """
WITH k AS (SELECT *, CAST(kickoff AS TIMESTAMP) AT TIME ZONE 'UTC' AS ko FROM VALIDATED),
f AS (SELECT source_file, max(competition_id) AS competition_id, max(season) AS season,
        count(DISTINCT line_no) AS rows, max(ko) AS last_kickoff, max(ingested_at) AS ingested_at
      FROM k GROUP BY source_file)
SELECT source_file, competition_id, season, rows, last_kickoff, ingested_at,
  (epoch_us(ingested_at) - epoch_us(last_kickoff)) / 86400000000.0 AS delay_days
FROM f WHERE last_kickoff IS NOT NULL AND (epoch_us(ingested_at) - epoch_us(last_kickoff)) / 86400000000.0 > 7
""".replace("VALIDATED", VALIDATED_SUBQUERY + " v")
