"""League-level analytics over cleansed matches: calendars, scorelines, goal timing and data checks.

Each product is one scan of the cleansed matches, narrow projections, and one aggregation shuffled
on its grouping key with map-side partial aggregation.  Goal minutes are exploded from the timing
arrays inside the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.relational import SCOPE, team_rows

def cards() -> F.Column:
    """All four card columns of a match summed (a red card counts once)."""
    return (F.col("home_team_yellow_cards") + F.col("away_team_yellow_cards")
            + F.col("home_team_red_cards") + F.col("away_team_red_cards"))


def goals_by_calendar_period(matches: DataFrame) -> DataFrame:
    """Matches and goals per competition and calendar month of kick-off (seasons span two years)."""
    return (
        matches.groupBy("competition_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("matches"), F.sum("total_goal_count").alias("goals"))
        .withColumn("goals_per_match", F.col("goals") / F.col("matches"))
    )


def kickoff_hour_profile(matches: DataFrame) -> DataFrame:
    """Matches, goals, cards and mean attendance per kick-off hour and season."""
    return matches.groupBy(*SCOPE, "hour").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("total_goal_count").alias("goals"),
        F.sum(cards()).alias("cards"),
        F.avg("attendance").alias("avg_attendance"),
    )


def scoreline_frequencies(matches: DataFrame) -> DataFrame:
    """How often each full-time scoreline occurs, with its share of the season's matches."""
    counts = matches.groupBy(
        *SCOPE, F.col("home_team_goal_count").alias("home_goals"), F.col("away_team_goal_count").alias("away_goals")
    ).agg(F.count(F.lit(1)).alias("matches"))
    total = F.sum("matches").over(Window.partitionBy(*SCOPE))
    return counts.withColumn("share", F.col("matches") / total)


def _hda(home: str, away: str) -> F.Column:
    return F.when(F.col(home) > F.col(away), "H").when(F.col(home) < F.col(away), "A").when(F.col(home) == F.col(away), "D")


def half_time_full_time(matches: DataFrame) -> DataFrame:
    """Half-time result against full-time result: leads held, comebacks and collapses."""
    return matches.groupBy(
        *SCOPE,
        _hda("home_team_goal_count_half_time", "away_team_goal_count_half_time").alias("ht_result"),
        _hda("home_team_goal_count", "away_team_goal_count").alias("ft_result"),
    ).agg(F.count(F.lit(1)).alias("matches"))


def competition_season_summary(matches: DataFrame) -> DataFrame:
    """Headline figures per competition season."""
    h, a = F.col("home_team_goal_count"), F.col("away_team_goal_count")
    return matches.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("total_goal_count").alias("goals_per_match"),
        F.avg((h > a).cast("double")).alias("home_win_share"),
        F.avg((h == a).cast("double")).alias("draw_share"),
        F.avg((h < a).cast("double")).alias("away_win_share"),
        F.avg("attendance").alias("avg_attendance"),
        F.avg(cards()).alias("cards_per_match"),
    )


def goals_by_time_window(matches: DataFrame) -> DataFrame:
    """Goals per five-minute window of play (1-5 ... 86-90), all 18 windows per season.

    Added-time entries count at 45 or 90; minutes outside 1..90 are left out.
    """
    minutes = matches.select(
        *SCOPE, F.explode(F.concat("home_team_goal_timings", "away_team_goal_timings")).alias("minute")
    ).where(F.col("minute").between(1, 90))
    counts = minutes.groupBy(
        *SCOPE, (F.floor((F.col("minute") - 1) / 5) * 5 + 1).cast("long").alias("window_start")
    ).agg(F.count(F.lit(1)).alias("goals"))
    # Every scope gets all 18 windows: generated per scope, not by a cross join.
    grid = matches.select(*SCOPE).distinct().select(
        *SCOPE, F.explode(F.sequence(*[F.lit(v).cast("long") for v in (1, 86, 5)])).alias("window_start")
    )
    out = grid.join(counts, [*SCOPE, "window_start"], "left").withColumn("goals", F.coalesce("goals", F.lit(0)).cast("long"))
    total = F.sum("goals").over(Window.partitionBy(*SCOPE))
    return out.withColumn("share", F.when(total > 0, F.col("goals") / total)).select(
        *SCOPE, "window_start", "goals", "share"
    )


def xg_by_game_week(matches: DataFrame) -> DataFrame:
    """League-wide mean expected goals and goals per game week, over matches with both xG values."""
    return (
        matches.where(F.col("team_a_xg").isNotNull() & F.col("team_b_xg").isNotNull())
        .groupBy(*SCOPE, "game_week")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg(F.col("team_a_xg") + F.col("team_b_xg")).alias("avg_match_xg"),
            F.avg("total_goal_count").alias("avg_match_goals"),
        )
    )


def distinct_teams(matches: DataFrame) -> DataFrame:
    """Teams of each season as seen hosting matches, with their first home kick-off."""
    return matches.groupBy(*SCOPE, F.col("home_team_name").alias("team_name")).agg(
        F.min("date_gmt").alias("first_home_kickoff")
    )


def goal_timing_consistency(matches: DataFrame) -> DataFrame:
    """Match sides whose listed goal minutes disagree with the goal counts."""
    rows = team_rows(matches).select(
        *SCOPE,
        F.when(F.col("venue") == "home", F.col("team_name")).otherwise(F.col("opponent")).alias("home_team_name"),
        F.when(F.col("venue") == "home", F.col("opponent")).otherwise(F.col("team_name")).alias("away_team_name"),
        F.col("venue").alias("side"),
        F.col("goals_for").alias("goal_count"),
        F.size("timings_for").cast("long").alias("timing_count"),
        F.col("half_time_goals_for").alias("half_time_goals"),
        F.size(F.filter("timings_for", lambda m: m <= 45)).cast("long").alias("first_half_timings"),
    )
    return rows.where(
        (F.col("timing_count") != F.col("goal_count")) | (F.col("first_half_timings") != F.col("half_time_goals"))
    )


def card_count_consistency(matches: DataFrame) -> DataFrame:
    """Match sides whose cards by colour disagree with their cards by half."""
    rows = team_rows(matches).select(
        *SCOPE,
        F.when(F.col("venue") == "home", F.col("team_name")).otherwise(F.col("opponent")).alias("home_team_name"),
        F.when(F.col("venue") == "home", F.col("opponent")).otherwise(F.col("team_name")).alias("away_team_name"),
        F.col("venue").alias("side"),
        (F.col("yellow_cards_for") + F.col("red_cards_for")).alias("by_colour"),
        (F.col("first_half_cards_for") + F.col("second_half_cards_for")).alias("by_half"),
    )
    return rows.where(F.col("by_colour") != F.col("by_half"))
