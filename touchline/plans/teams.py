"""Team season summaries: the provider's wide team table, cleansed, and reconciled with matches.

A team season row can be restated later (a ``teams_restated.csv`` delivery); the latest delivery per
(competition, season, team) wins, chosen with a ``max_by`` aggregate like match cleansing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.operators.relational import team_rows

SCOPE = ["competition_id", "season"]
TEXT_COLUMNS = ["team_name", "common_name", "country"]
LANDING = ["source_file", "line_no", "ingested_at"]
# Figures the provider writes with decimals (e.g. '2' or '2.37'); every other figure is a whole number.
DECIMAL_COLUMNS = [
    "points_per_game", "points_per_game_home", "points_per_game_away", "goals_scored_per_match",
    "goals_conceded_per_match", "cards_per_match", "xg_for_avg_overall", "xg_against_avg_overall", "prediction_risk",
]
RECONCILED_MEASURES = ["matches_played", "goals_scored", "goals_conceded", "fouls", "cards_total"]


def cleanse_teams(raw: DataFrame) -> DataFrame:
    """One typed row per (competition, season, common_name) from its latest delivery."""
    figures = [c for c in raw.columns if c not in [*SCOPE, *TEXT_COLUMNS, *LANDING]]
    typed = [
        (P.numeric_to_double(c) if c in DECIMAL_COLUMNS else P.signed_to_long(c)).alias(c) for c in figures
    ]
    rows = raw.select(
        *SCOPE, P.clean_text("common_name").alias("common_name"), P.clean_text("team_name").alias("team_name"),
        P.clean_text("country").alias("country"), *typed,
        F.struct(*[F.col(c) for c in ("ingested_at", "source_file", "line_no")]).alias("_delivery"),
    )
    payload = [c for c in rows.columns if c not in (*SCOPE, "common_name", "_delivery")]
    return (
        rows.groupBy(*SCOPE, "common_name")
        .agg(F.max_by(F.struct(*[F.col(c) for c in payload]), "_delivery").alias("_w"))
        .select(*SCOPE, "common_name", "_w.*")
    )


def team_stats_reconciliation(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Provider season totals against totals rebuilt from match rows, per team and measure."""
    rebuilt = team_rows(matches).groupBy(*SCOPE, "team_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("goals_for").alias("goals_scored"),
        F.sum("goals_against").alias("goals_conceded"),
        F.sum("fouls_for").alias("fouls"),
        F.sum(F.col("yellow_cards_for") + F.col("red_cards_for")).alias("cards_total"),
    )
    provider = teams.select(*SCOPE, F.col("common_name").alias("team_name"),
                            *[F.col(m).cast("long").alias(f"p_{m}") for m in RECONCILED_MEASURES])
    # One row per team on each side: join wide (full outer), then unpivot to one row per measure.
    joined = provider.join(rebuilt.select(*SCOPE, "team_name", *[F.col(m).alias(f"m_{m}") for m in RECONCILED_MEASURES]),
                           [*SCOPE, "team_name"], "full")
    long = joined.select(*SCOPE, "team_name", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"p_{m}").alias("provider_value"), F.col(f"m_{m}").alias("match_value"))
        for m in RECONCILED_MEASURES
    ])))
    return long.select(
        *SCOPE, "team_name", "measure", "provider_value", "match_value",
        (F.col("provider_value") - F.col("match_value")).alias("difference"),
    )
