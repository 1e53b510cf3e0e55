"""Data-quality reports over the raw landing tables: completeness, late files, sparse columns.

These read the raw tables as landed (repeated rows counted unless stated) and reduce them to small
reports with one aggregation each.  The competition register is small (one row per competition)
and is joined on its key; adaptive execution broadcasts it once its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.operators.profile import column_profile, non_null_counts_by, union_all
from touchline.operators.schema import clean_names, inferred_types, normalize_player_name, sanitize_match_name
from touchline.sources.raw import MATCH_PROVIDER_COLUMNS

SCOPE = ["competition_id", "season"]


def expected_matches(competitions: DataFrame) -> DataFrame:
    """Matches of a full double round robin per competition: teams * (teams - 1)."""
    n = F.col("teams_per_season").cast("long")
    return competitions.select("competition_id", (n * (n - 1)).alias("expected"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profile of several tables, one aggregate job per table, unioned."""
    return union_all([column_profile(df, name) for name, df in tables.items()])


def columns_below_count(matches_raw: DataFrame, competitions: DataFrame) -> DataFrame:
    """Provider columns filled for fewer rows than a full season has matches, per competition season.

    Only which columns a row fills is needed to count it once, so rows are told apart with one bit per column.
    """
    filled = F.lit(0).cast("long")
    for i, c in enumerate(MATCH_PROVIDER_COLUMNS):
        filled = filled.bitwiseOR(F.when(F.col(c).isNull(), F.lit(0).cast("long")).otherwise(F.lit(1 << i).cast("long")))
    rows = matches_raw.where(~F.col("date_gmt").eqNullSafe("date_gmt")).select(
        *SCOPE, "source_file", "line_no", filled.alias("filled")).distinct()
    flags = [F.when(F.getbit("filled", F.lit(i)) == 1, True).alias(c) for i, c in enumerate(MATCH_PROVIDER_COLUMNS)]
    counts = non_null_counts_by(rows.select(*SCOPE, *flags), SCOPE, MATCH_PROVIDER_COLUMNS)
    exp = expected_matches(competitions).where(F.col("expected").isNotNull())
    return counts.join(exp, "competition_id").where(F.col("non_null_count") < F.col("expected")).select(
        *SCOPE, "column_name", "non_null_count", F.col("expected").alias("expected_count")
    )


def clean_column_names(spark: SparkSession, matches_raw: DataFrame, players_raw: DataFrame) -> DataFrame:
    """Each raw column's name under the cleansed layer's naming rule (match rule / player rule)."""
    rows = [("match_stats_raw", s, c) for s, c in clean_names(matches_raw.columns, sanitize_match_name)]
    rows += [("player_stats_raw", s, c) for s, c in clean_names(players_raw.columns, normalize_player_name)]
    return spark.createDataFrame(rows, "table_name string, source_name string, clean_name string")


def infer_column_types(players_raw: DataFrame, teams_raw: DataFrame) -> DataFrame:
    """Inferred integer/decimal/text type of every text column, over every landed row."""
    players = inferred_types(players_raw).select(
        F.lit("player_stats_raw").alias("table_name"),
        F.lower(F.regexp_replace("column_name", " ", "_")).alias("column_name"), "inferred_type",
    )
    teams = inferred_types(teams_raw).select(F.lit("team_stats_raw").alias("table_name"), "column_name", "inferred_type")
    return players.unionByName(teams)


def season_completeness(matches_raw: DataFrame, cleansed: DataFrame, quarantined: DataFrame,
                        competitions: DataFrame) -> DataFrame:
    """Per competition season: expected matches, cleansed matches, quarantined rows and the gap."""
    scopes = matches_raw.select(*SCOPE).distinct()
    clean = cleansed.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("cleansed_matches"))
    quar = quarantined.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("quarantined_rows"))
    out = (
        scopes.join(expected_matches(competitions), "competition_id", "left")
        .join(clean, SCOPE, "left")
        .join(quar, SCOPE, "left")
    )
    return out.select(
        *SCOPE, F.col("expected").alias("expected_matches"),
        F.coalesce("cleansed_matches", F.lit(0)).cast("long").alias("cleansed_matches"),
        F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"),
        (F.col("expected") - F.coalesce("cleansed_matches", F.lit(0))).alias("missing_matches"),
    )


def late_match_deliveries(matches_raw: DataFrame, late_after_days: float = 7.0) -> DataFrame:
    """Match files that landed more than ``late_after_days`` after their last parsable kick-off."""
    kickoff = P.kickoff_utc(P.parse_kickoff("date_gmt"))
    per_file = matches_raw.groupBy("source_file").agg(
        F.max("competition_id").alias("competition_id"),
        F.max("season").alias("season"),
        F.count_distinct("line_no").alias("rows"),
        F.max(kickoff).alias("last_kickoff"),
        F.max("ingested_at").alias("ingested_at"),
    )
    delay = (F.unix_micros("ingested_at") - F.unix_micros("last_kickoff")) / F.lit(86_400_000_000.0)
    return (
        per_file.where(F.col("last_kickoff").isNotNull())
        .withColumn("delay_days", delay)
        .where(F.col("delay_days") > late_after_days)
        .select("source_file", "competition_id", "season", "rows", "last_kickoff", "ingested_at", "delay_days")
    )
