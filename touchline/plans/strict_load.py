"""Strict loading of match files: a file is stored whole and typed, or not at all.

One aggregate over the raw rows finds the first fault of every file.  Only files without one are
written, so a malformed value never turns into a null and no part of a rejected file is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.operators.relational import broadcast_if_few
from touchline.operators.schema import cast_columns, reorder_columns
from touchline.plans.cleanse import OPTIONAL_COUNTS, REQUIRED_COUNTS, TIMING_COLUMNS
from touchline.sources.catalog import Lakehouse
from touchline.sources.raw import LANDING_COLUMNS, MATCH_PROVIDER_COLUMNS, distinct_rows

#: Columns that must hold a whole number in every row.
WHOLE_NUMBERS = [*REQUIRED_COUNTS, *OPTIONAL_COUNTS]
#: Declared columns of the typed table, in order; those without a type here keep their landed one.
DECLARED = [*LANDING_COLUMNS, *MATCH_PROVIDER_COLUMNS]
TYPES = {"date_gmt": "timestamp_ntz", **dict.fromkeys(WHOLE_NUMBERS, "bigint"), **dict.fromkeys(TIMING_COLUMNS, "array<bigint>")}


def _conforms(column: str) -> Column:
    """Whether a raw value can be stored under its declared type; a count too large for it cannot."""
    if column == "date_gmt":
        return P.parse_kickoff(column).isNotNull()
    if column in TIMING_COLUMNS:
        return P.timings_valid(column)
    text = F.trim(F.col(column))
    return F.coalesce(text.rlike(P.SIGNED_INTEGER) & text.try_cast("bigint").isNotNull(), F.lit(False))


def file_reports(raw: DataFrame) -> DataFrame:
    """Per source file: its rows, whether all conform (``loaded``), and else the first fault.

    Faults are ordered by line and then by the column order of ``raw``.  Rows delivered twice count once.
    """
    faults = [F.when(~_conforms(c), F.struct(F.lit(i).alias("place"), F.lit(c).alias("column"), F.col(c).alias("value")))
              for i, c in enumerate(raw.columns) if c in TYPES]
    checked = raw.select("source_file", "line_no", F.coalesce(*faults).alias("fault"))
    first = F.min(F.when(F.col("fault").isNotNull(), F.struct("line_no", "fault")))
    return checked.groupBy("source_file").agg(F.count_distinct("line_no").alias("rows"), first.alias("first")).select(
        "source_file", "rows", F.col("first").isNull().alias("loaded"), F.col("first.line_no").alias("fault_line"),
        F.col("first.fault.column").alias("fault_column"), F.col("first.fault.value").alias("fault_value"))


def typed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows under the declared schema; a value that does not conform stops the job."""
    types = {c: t for c, t in TYPES.items() if t == "bigint"}
    trimmed = distinct_rows(raw).withColumns({
        "date_gmt": P.parse_kickoff("date_gmt"), **{c: P.parse_minutes(c) for c in TIMING_COLUMNS},
        **{c: F.trim(F.col(c)) for c in types}})
    return cast_columns(reorder_columns(trimmed, DECLARED), types)


def strict_match_load(lake: Lakehouse, raw: DataFrame) -> DataFrame:
    """Overwrite ``match_file_reports`` and, with the rows of the files that conform, ``typed_match_rows``."""
    reports = lake.overwrite(file_reports(raw), lake.cleansed, "match_file_reports")
    good = broadcast_if_few(reports.where("loaded").select("source_file"), rows=100_000)
    lake.overwrite(typed_rows(raw.join(good, "source_file", "left_semi")), lake.cleansed, "typed_match_rows")
    return reports
