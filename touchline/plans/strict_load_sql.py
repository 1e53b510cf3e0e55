"""Reference SQL (DuckDB dialect) for the reports of the strict match load."""

from touchline.functions.parsing import KICKOFF_PATTERN
from touchline.plans.strict_load import WHOLE_NUMBERS
from touchline.sources.raw import MATCH_PROVIDER_COLUMNS

_TIMINGS = r"^([0-9][^,]*(,[0-9][^,]*)*)?$"


def _fault(column: str) -> str | None:
    if column == "date_gmt":
        return f"NOT coalesce(regexp_matches(date_gmt, '{KICKOFF_PATTERN}'), false)"
    if column.endswith("goal_timings"):
        return f"NOT coalesce(regexp_matches(trim({column}), '{_TIMINGS}'), true)"
    if column in WHOLE_NUMBERS:
        return f"NOT coalesce(regexp_matches(trim({column}), '^[+-]?[0-9]+$'), false)"
    return None


_FAULTS = " UNION ALL ".join(
    f"SELECT source_file, line_no, {i} AS place, '{c}' AS fault_column, {c} AS fault_value FROM match_stats_raw WHERE {_fault(c)}"
    for i, c in enumerate(MATCH_PROVIDER_COLUMNS) if _fault(c))

STRICT_MATCH_LOAD_SQL = f"""
WITH faults AS ({_FAULTS}),
first AS (SELECT * FROM faults QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_no, place) = 1)
SELECT r.source_file, r.rows, f.source_file IS NULL AS loaded, f.line_no AS fault_line, f.fault_column, f.fault_value
FROM (SELECT source_file, count(DISTINCT line_no) AS rows FROM match_stats_raw GROUP BY source_file) r
LEFT JOIN first f USING (source_file)
"""
