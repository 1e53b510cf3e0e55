"""Reference SQL (DuckDB dialect) for the final state of the streaming products."""

from __future__ import annotations

from touchline.plans.cleanse_sql import VALIDATED_SUBQUERY

DAILY_GOALS_STREAM_SQL = f"""
WITH c AS (SELECT *, CAST(kickoff AS DATE) AS kickoff_day FROM {VALIDATED_SUBQUERY} v
           WHERE reason IS NULL
             AND ingested_at <= CAST(CAST(kickoff AS DATE) + INTERVAL 8 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
           QUALIFY row_number() OVER (PARTITION BY competition_id, season, home_key, away_key
                                      ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1)
SELECT competition_id, kickoff_day, count(*) AS matches, CAST(sum(CAST(trim(total_goal_count) AS BIGINT)) AS BIGINT) AS goals
FROM c GROUP BY ALL"""
