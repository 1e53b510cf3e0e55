"""Mart products built from the cleansed matches table.

Every product is computed per competition season (the *scope*), so one job covers all leagues.
Team totals read each match once: the match is reshaped into its two sides (a narrow ``inline``),
aggregated with map-side partial sums, and shuffled once on (scope, team).  Joining home totals
to away totals becomes conditional sums plus a "seen at both venues" filter, one shuffle instead of three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.operators.relational import SCOPE, arg_max, arg_min, number_within, team_rows


def _home() -> F.Column:
    return F.col("venue") == "home"


def _away() -> F.Column:
    return F.col("venue") == "away"


def _venue_totals(matches: DataFrame, measure: str, home_name: str, away_name: str) -> DataFrame:
    """Per scope and team: the measure summed over home matches and over away matches.

    Only teams seen at both venues are kept, as an inner join of home and away totals would.
    """
    rows = team_rows(matches)
    return (
        rows.groupBy(*SCOPE, "team_name")
        .agg(
            F.sum(F.when(_home(), F.col(measure))).alias(home_name),
            F.sum(F.when(_away(), F.col(measure))).alias(away_name),
            F.max(_home().cast("int")).alias("_home"),
            F.max(_away().cast("int")).alias("_away"),
        )
        .where((F.col("_home") == 1) & (F.col("_away") == 1))
        .drop("_home", "_away")
    )


def dim_goals(matches: DataFrame) -> DataFrame:
    """Home, away and total goals per team and season; ``team_ID`` numbers teams by name."""
    t = _venue_totals(matches, "goals_for", "home_goals", "away_goals")
    t = t.withColumn("total_goals", F.col("home_goals") + F.col("away_goals"))
    t = number_within(t, "team_ID", SCOPE, ["team_name"])
    return t.select(*SCOPE, "team_ID", "team_name", "home_goals", "away_goals", "total_goals")


def dim_fouls(matches: DataFrame) -> DataFrame:
    """Fouls at home, away and in total per team and season; ``foul_ID`` numbers teams by name.

    Present it with ``leaderboard_order``: total fouls descending, then team name.
    """
    t = _venue_totals(matches, "fouls_for", "fouls_at_home", "fouls_away")
    t = t.withColumn("total_fouls", F.col("fouls_at_home") + F.col("fouls_away"))
    t = number_within(t, "foul_ID", SCOPE, ["team_name"])
    return t.select(*SCOPE, "foul_ID", "team_name", "fouls_at_home", "fouls_away", "total_fouls")


def fouls_leaderboard_order(df: DataFrame) -> DataFrame:
    return df.orderBy(*SCOPE, F.desc("total_fouls"), "team_name")


def match_card_totals(matches: DataFrame) -> DataFrame:
    """Total, yellow and red cards shown in each match, both sides together."""
    yellow = F.col("home_team_yellow_cards") + F.col("away_team_yellow_cards")
    red = F.col("home_team_red_cards") + F.col("away_team_red_cards")
    return matches.select(
        *SCOPE, "home_team_name", "away_team_name", "game_week", "referee",
        (yellow + red).alias("total_cards"), yellow.alias("total_yellow_cards"), red.alias("total_red_cards"),
    )


def dim_referee(matches: DataFrame) -> DataFrame:
    """Cards per referee and game week, numbered by (total_cards, referee, game_week)."""
    per_match = match_card_totals(matches.where(F.col("referee").isNotNull()))
    t = per_match.groupBy(*SCOPE, "referee", "game_week").agg(
        F.sum("total_cards").alias("total_cards"),
        F.sum("total_yellow_cards").alias("total_yellow_cards"),
        F.sum("total_red_cards").alias("total_red_cards"),
    )
    t = number_within(t, "gw_ref_cards_id", SCOPE, ["total_cards", "referee", "game_week"])
    return t.select(*SCOPE, "gw_ref_cards_id", "referee", "game_week", "total_cards", "total_yellow_cards",
                    "total_red_cards")


def _shot_ratios() -> list[F.Column]:
    return [
        P.rounded_ratio("home_team_shots_on_target", "home_team_shots").alias("home_shot_accuracy"),
        P.rounded_ratio("away_team_shots_on_target", "away_team_shots").alias("away_shot_accuracy"),
        P.rounded_ratio("home_team_goal_count", "home_team_shots").alias("home_shot_conversion"),
        P.rounded_ratio("away_team_goal_count", "away_team_shots").alias("away_shot_conversion"),
    ]


def dim_shooting(matches: DataFrame) -> DataFrame:
    """Shot accuracy (on target / shots) and conversion (goals / shots) per side of every match."""
    return matches.select(*SCOPE, "home_team_name", "away_team_name", "game_week", *_shot_ratios())


def shooting_preview(matches: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` matches of every season by kick-off, home and away name, with their shot ratios.

    Spark keeps only the first ``n`` rows of a season in every task before it shuffles them.
    """
    order = Window.partitionBy(*SCOPE).orderBy("date_gmt", "home_team_name", "away_team_name")
    first = matches.withColumn("row_no", F.row_number().over(order).cast("long")).where(F.col("row_no") <= n)
    return first.select(*SCOPE, "row_no", "home_team_name", "away_team_name", "game_week", *_shot_ratios())


def match_winner(matches: DataFrame) -> DataFrame:
    """Name of the side with more goals, else 'Draw'."""
    winner = P.three_way("home_team_goal_count", "away_team_goal_count",
                         F.col("home_team_name"), F.col("away_team_name"), "Draw")
    return matches.select(*SCOPE, "home_team_name", "away_team_name", "home_team_goal_count",
                          "away_team_goal_count", winner.alias("winner"))


def _second_half(side: str, corrected: bool = False) -> F.Column:
    # Default: both teams' full-time goals minus this side's half-time goals, as the figure was
    # first defined.  ``corrected`` uses the side's own goals instead.
    total = F.col(f"{side}_team_goal_count") if corrected else F.col("total_goal_count")
    return total - F.col(f"{side}_team_goal_count_half_time")


def second_half_goals(matches: DataFrame, corrected: bool = False) -> DataFrame:
    """Per side: total goals of the match minus the side's half-time goals (own goals if ``corrected``)."""
    return matches.select(
        *SCOPE, "home_team_name", "away_team_name",
        _second_half("home", corrected).alias("home_team_second_half_goals"),
        _second_half("away", corrected).alias("away_team_second_half_goals"),
    )


def half_proficiency(matches: DataFrame, corrected: bool = False) -> DataFrame:
    """Per side: whether its half-time goals exceed, trail or equal its second-half figure."""
    labels = ("More Goals in First Half", "More Goals in Second Half", "Equal Halves")

    def label(side: str) -> F.Column:
        return P.three_way(F.col(f"{side}_team_goal_count_half_time"), _second_half(side, corrected), *labels)

    return matches.select(
        *SCOPE, "home_team_name", "away_team_name",
        label("home").alias("home_goals_proficiency_by_half"),
        label("away").alias("away_goals_proficiency_by_half"),
    )


def team_cards_by_venue(matches: DataFrame) -> DataFrame:
    """Yellow plus red cards per team and venue (one row per venue the team played at)."""
    return (
        team_rows(matches)
        .groupBy(*SCOPE, "team_name", "venue")
        .agg(F.sum(F.col("yellow_cards_for") + F.col("red_cards_for")).alias("total_cards"))
        .select(*SCOPE, "team_name", "venue", "total_cards")
    )


def card_extremes(matches: DataFrame, corrected: bool = False) -> DataFrame:
    """Team and value at the most and fewest cards over team-and-venue totals (stacked, not added).

    Ties go to home rows before away rows, then to the smaller team name.  ``corrected`` first
    adds each team's home and away totals, giving season extremes.
    """
    t = team_cards_by_venue(matches)
    if corrected:
        t = t.groupBy(*SCOPE, "team_name").agg(F.sum("total_cards").alias("total_cards")).withColumn(
            "venue", F.lit("home"))
    t = t.where(F.col("total_cards").isNotNull())
    venue_rank = F.when(F.col("venue") == "home", 0).otherwise(1)
    return t.groupBy(*SCOPE).agg(
        arg_max("team_name", "total_cards", venue_rank, F.col("team_name")).alias("max_cards_team"),
        F.max("total_cards").alias("max_cards_value"),
        arg_min("team_name", "total_cards", venue_rank, F.col("team_name")).alias("min_cards_team"),
        F.min("total_cards").alias("min_cards_value"),
    )


def foul_extremes(matches: DataFrame) -> DataFrame:
    """Most and fewest fouls at home and, separately, away, over the teams of ``dim_fouls``."""
    t = _venue_totals(matches, "fouls_for", "fouls_at_home", "fouls_away")

    def side(venue: str, measure: str) -> F.Column:
        return F.struct(
            F.lit(venue).alias("venue"),
            arg_max("team_name", measure, F.col("team_name")).alias("max_team"),
            F.max(measure).alias("max_fouls"),
            arg_min("team_name", measure, F.col("team_name")).alias("min_team"),
            F.min(measure).alias("min_fouls"),
        )

    agg = t.groupBy(*SCOPE).agg(side("home", "fouls_at_home").alias("h"), side("away", "fouls_away").alias("a"))
    return agg.select(*SCOPE, F.inline(F.array("h", "a")))
