"""Raw landing tables: names, column lists and readers.

The raw tables keep every provider value as exported text plus landing metadata
(competition_id, season, source_file, line_no, ingested_at).  A landed file that arrives twice
repeats its rows exactly, so (source_file, line_no) identifies a raw row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MATCHES = "match_stats_raw"
PLAYERS = "player_stats_raw"
TEAMS = "team_stats_raw"
COMPETITIONS = "competition_register"
RAW_TABLES = (MATCHES, PLAYERS, TEAMS)

# The 43 provider columns of a match export, in file order.
MATCH_PROVIDER_COLUMNS = [
    "date_gmt", "status", "attendance", "home_team_name", "away_team_name", "referee", "game_week",
    "pre_match_ppg_home", "pre_match_ppg_away", "home_team_goal_count", "away_team_goal_count",
    "total_goal_count", "total_goals_at_half_time", "home_team_goal_count_half_time",
    "away_team_goal_count_half_time", "home_team_goal_timings", "away_team_goal_timings",
    "home_team_corner_count", "away_team_corner_count", "home_team_yellow_cards", "home_team_red_cards",
    "away_team_yellow_cards", "away_team_red_cards", "home_team_first_half_cards",
    "home_team_second_half_cards", "away_team_first_half_cards", "away_team_second_half_cards",
    "home_team_shots", "away_team_shots", "home_team_shots_on_target", "away_team_shots_on_target",
    "home_team_shots_off_target", "away_team_shots_off_target", "home_team_fouls", "away_team_fouls",
    "home_team_possession", "away_team_possession", "team_a_xg", "team_b_xg", "odds_ft_home_team_win",
    "odds_ft_draw", "odds_ft_away_team_win", "stadium_name",
]

LANDING_COLUMNS = ["competition_id", "season", "source_file", "line_no", "ingested_at"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table under a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table; Catalyst prunes columns and pushes filters into the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_glob(data_dir: str, name: str) -> str:
    """A glob naming one raw table, usable by the file stream source (which needs a pattern or folder)."""
    return os.path.join(data_dir, "{" + f"{name}.parquet" + "}")


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): files landed twice repeat their rows exactly.

    Rows are dealt by that key first.  Spark sorts rows this wide to tell copies apart, and would sort
    every input split as well, which takes gigabytes for a split of well compressed text.
    """
    key = ["source_file", "line_no"]
    return raw.repartition(*key).dropDuplicates(key)


def read_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, COMPETITIONS)


def match_source_order(raw: DataFrame) -> DataFrame:
    """Files of a raw table in landing order: (first ingested_at, source_file)."""
    return raw.groupBy("source_file").agg(F.min("ingested_at").alias("first_ingested_at"))
