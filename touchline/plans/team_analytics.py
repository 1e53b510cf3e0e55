"""Team-level analytics: league tables, form, records by venue and ground, attendance and referees.

Most products start from ``team_rows`` (two rows per match, no shuffle), aggregate per
(competition, season, team) with partial aggregation, and rank inside the scope with a window
partitioned by the scope.  Aggregated inputs to the windows are one row per team, so a large scope
(many groups in one league season) still ranks rows that are few and small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.operators.relational import SCOPE, arg_max, arg_min, number_within, safe_ratio, team_rows

TEAM = [*SCOPE, "team_name"]


def table_order() -> list[F.Column]:
    """League table order: points, goal difference and goals for descending, then team name."""
    return [F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), F.asc("team_name")]


def team_match_rows(matches: DataFrame) -> DataFrame:
    """One row per team per match (venue 'home' and 'away'), with own and opponent figures."""
    return team_rows(matches).select(
        *TEAM, "opponent", "venue", "game_week", "date_gmt", "goals_for", "goals_against",
        "half_time_goals_for", "half_time_goals_against", "shots_for", "shots_on_target_for",
        "yellow_cards_for", "red_cards_for", "fouls_for", "possession_for", "result", "points",
    )


def league_table(matches: DataFrame) -> DataFrame:
    """Final standings per competition season."""
    t = team_rows(matches).groupBy(*TEAM).agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("result") == "W", 1)).alias("won"),
        F.count(F.when(F.col("result") == "D", 1)).alias("drawn"),
        F.count(F.when(F.col("result") == "L", 1)).alias("lost"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )
    t = t.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", 3 * F.col("won") + F.col("drawn")
    )
    t = number_within(t, "position", SCOPE, table_order())
    return t.select(*TEAM, "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_difference",
                    "points", "position")


def standings_by_game_week(matches: DataFrame) -> DataFrame:
    """The league table as it stood after each game week 1..last week of the season.

    Per-team weekly totals are aggregated once; the (team, week) grid, running sums and weekly
    ranks are all derived from those few rows (teams x weeks), not from the matches again.
    """
    weekly = team_rows(matches).groupBy(*TEAM, "game_week").agg(
        F.count(F.lit(1)).alias("w_played"),
        F.sum("points").alias("w_points"),
        F.sum("goals_for").alias("w_for"),
        F.sum("goals_against").alias("w_against"),
    )
    last_week = weekly.groupBy(*SCOPE).agg(F.max("game_week").alias("last_week")).where("last_week >= 1")
    teams = weekly.select(*TEAM).distinct().join(last_week, SCOPE)
    grid = teams.select(*TEAM, F.explode(F.sequence(F.lit(1).cast("long"), F.col("last_week"))).alias("game_week"))
    g = grid.join(weekly, [*TEAM, "game_week"], "left")
    running = Window.partitionBy(*TEAM).orderBy("game_week").rowsBetween(Window.unboundedPreceding, 0)

    def cum(c: str) -> F.Column:
        return F.coalesce(F.sum(c).over(running), F.lit(0)).cast("long")

    g = g.select(
        *TEAM, "game_week", cum("w_played").alias("played"), cum("w_points").alias("points"),
        cum("w_for").alias("goals_for"), (cum("w_for") - cum("w_against")).alias("goal_difference"),
    )
    g = number_within(g, "position", [*SCOPE, "game_week"], table_order())
    return g.select(*TEAM, "game_week", "played", "points", "goals_for", "goal_difference", "position")


def team_form(matches: DataFrame) -> DataFrame:
    """Each team's last five results before every match, most recent first, and their points."""
    rows = team_rows(matches)
    w = Window.partitionBy(*TEAM).orderBy("date_gmt", "game_week", "opponent", "venue").rowsBetween(-5, -1)
    return rows.select(
        *TEAM, "opponent", "venue", "date_gmt",
        F.array_join(F.reverse(F.collect_list("result").over(w)), "").alias("form_last5"),
        F.coalesce(F.sum("points").over(w), F.lit(0)).cast("long").alias("points_last5"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met within a competition, across seasons."""
    h, a = F.col("home_team_name"), F.col("away_team_name")
    hg, ag = F.col("home_team_goal_count"), F.col("away_team_goal_count")
    home_is_a = h < a
    a_goals = F.when(home_is_a, hg).otherwise(ag)
    b_goals = F.when(home_is_a, ag).otherwise(hg)
    return (
        matches.select("competition_id", F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"),
                       a_goals.alias("ga"), b_goals.alias("gb"))
        .groupBy("competition_id", "team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count(F.when(F.col("ga") > F.col("gb"), 1)).alias("team_a_wins"),
            F.count(F.when(F.col("ga") < F.col("gb"), 1)).alias("team_b_wins"),
            F.count(F.when(F.col("ga") == F.col("gb"), 1)).alias("draws"),
            F.sum("ga").alias("team_a_goals"),
            F.sum("gb").alias("team_b_goals"),
        )
    )


def team_gameweek_profile(matches: DataFrame) -> DataFrame:
    """Per-team statistics for each game week."""
    return team_rows(matches).groupBy(*TEAM, "game_week").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum("points").alias("points"),
        F.sum(F.col("yellow_cards_for") + F.col("red_cards_for")).alias("cards"),
        F.sum("fouls_for").alias("fouls"),
        F.sum("shots_for").alias("shots"),
    )


def season_card_extremes(matches: DataFrame) -> DataFrame:
    """Teams with the most and fewest cards over a whole season, home and away added."""
    t = team_rows(matches).groupBy(*TEAM).agg(F.sum(F.col("yellow_cards_for") + F.col("red_cards_for")).alias("cards"))
    t = t.where(F.col("cards").isNotNull())
    return t.groupBy(*SCOPE).agg(
        arg_max("team_name", "cards", F.col("team_name")).alias("max_cards_team"),
        F.max("cards").alias("max_cards_value"),
        arg_min("team_name", "cards", F.col("team_name")).alias("min_cards_team"),
        F.min("cards").alias("min_cards_value"),
    )


def goals_by_half_per_team(matches: DataFrame) -> DataFrame:
    """Goals scored and conceded per half over a season, from each team's own goals."""
    return team_rows(matches).groupBy(*TEAM).agg(
        F.sum("half_time_goals_for").alias("first_half_scored"),
        F.sum(F.col("goals_for") - F.col("half_time_goals_for")).alias("second_half_scored"),
        F.sum("half_time_goals_against").alias("first_half_conceded"),
        F.sum(F.col("goals_against") - F.col("half_time_goals_against")).alias("second_half_conceded"),
    )


def top_scoring_teams(matches: DataFrame) -> DataFrame:
    """Team with the most goals in total, at home and away, per season."""
    per_team = team_rows(matches).groupBy(*TEAM).agg(
        F.sum("goals_for").alias("total"),
        F.sum(F.when(F.col("venue") == "home", F.col("goals_for"))).alias("home"),
        F.sum(F.when(F.col("venue") == "away", F.col("goals_for"))).alias("away"),
    )
    long = per_team.select(
        *TEAM, F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("goals"))
                                  for m in ("total", "home", "away")]))
    ).where(F.col("goals").isNotNull())
    return long.groupBy(*SCOPE, "measure").agg(
        arg_max("team_name", "goals", F.col("team_name")).alias("team_name"),
        F.max("goals").alias("goals"),
    )


def team_shooting_profile(matches: DataFrame) -> DataFrame:
    """Season shot accuracy and conversion, one row per team, over matches with known shots."""
    t = (
        team_rows(matches)
        .where(F.col("shots_for").isNotNull() & F.col("shots_on_target_for").isNotNull())
        .groupBy(*TEAM)
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("shots_for").alias("shots"),
            F.sum("shots_on_target_for").alias("shots_on_target"),
            F.sum("goals_for").alias("goals"),
        )
    )
    return t.withColumn("accuracy", safe_ratio("shots_on_target", "shots")).withColumn(
        "conversion", safe_ratio("goals", "shots")
    )


def cards_by_half_per_team(matches: DataFrame) -> DataFrame:
    """Cards collected per half over a season, beside cards by colour."""
    return team_rows(matches).groupBy(*TEAM).agg(
        F.sum("first_half_cards_for").alias("first_half_cards"),
        F.sum("second_half_cards_for").alias("second_half_cards"),
        F.sum(F.col("yellow_cards_for") + F.col("red_cards_for")).alias("by_colour"),
    )


def referee_card_leaders(matches: DataFrame) -> DataFrame:
    """Cards shown per referee over a season, ranked by total cards."""
    yellow = F.col("home_team_yellow_cards") + F.col("away_team_yellow_cards")
    red = F.col("home_team_red_cards") + F.col("away_team_red_cards")
    t = (
        matches.where(F.col("referee").isNotNull())
        .groupBy(*SCOPE, "referee")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum(yellow + red).alias("total_cards"),
            F.sum(yellow).alias("yellow_cards"),
            F.sum(red).alias("red_cards"),
        )
        .withColumn("cards_per_match", F.col("total_cards") / F.col("matches"))
    )
    return number_within(t, "card_rank", SCOPE, [F.desc("total_cards"), F.asc("referee")])


def over_under_btts_rates(matches: DataFrame) -> DataFrame:
    """Per team: share of its matches over 2.5 goals, with both teams scoring, failing to score, or a clean sheet."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    t = team_rows(matches).groupBy(*TEAM).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(gf + ga >= 3, 1)).alias("over25"),
        F.count(F.when((gf > 0) & (ga > 0), 1)).alias("btts"),
        F.count(F.when(gf == 0, 1)).alias("failed_to_score"),
        F.count(F.when(ga == 0, 1)).alias("clean_sheets"),
    )
    for count, rate in (("over25", "over25_rate"), ("btts", "btts_rate"),
                        ("failed_to_score", "failed_to_score_rate"), ("clean_sheets", "clean_sheet_rate")):
        t = t.withColumn(rate, F.col(count) / F.col("matches"))
    return t


def first_goal_advantage(matches: DataFrame) -> DataFrame:
    """How teams fare in matches where they scored first (earliest listed minute)."""
    own, opp = F.col("timings_for"), F.col("timings_against")
    first = (F.size(own) > 0) & ((F.size(opp) == 0) | (F.array_min(own) < F.array_min(opp)))
    rows = team_rows(matches).withColumn("_first", first)
    return rows.groupBy(*TEAM).agg(
        F.count(F.when(F.col("_first"), 1)).alias("scored_first"),
        F.count(F.when(F.col("_first") & (F.col("result") == "W"), 1)).alias("wins"),
        F.count(F.when(F.col("_first") & (F.col("result") == "D"), 1)).alias("draws"),
        F.count(F.when(F.col("_first") & (F.col("result") == "L"), 1)).alias("losses"),
    )


def stoppage_time_goals(matches_with_raw_timings: DataFrame) -> DataFrame:
    """Added-time goals ('45'2', '90'4') per team and season, split by half.

    Needs the raw timing texts of the chosen delivery as ``raw_home_team_goal_timings`` and
    ``raw_away_team_goal_timings``.
    """
    m = matches_with_raw_timings

    def side(team: str, raw: str) -> F.Column:
        return F.struct(F.col(team).alias("team_name"), P.added_time_tokens(raw).alias("added"))

    rows = m.select(*SCOPE, F.inline(F.array(side("home_team_name", "raw_home_team_goal_timings"),
                                              side("away_team_name", "raw_away_team_goal_timings"))))
    return rows.groupBy(*TEAM).agg(
        F.sum(F.size(F.filter("added", lambda x: x <= 45))).cast("long").alias("first_half_added"),
        F.sum(F.size(F.filter("added", lambda x: x > 45))).cast("long").alias("second_half_added"),
    )


def possession_vs_result(matches: DataFrame) -> DataFrame:
    """Results by ten-point possession band."""
    rows = team_rows(matches).where(F.col("possession_for").isNotNull())
    t = rows.groupBy(*SCOPE, (F.floor(F.col("possession_for") / 10) * 10).cast("long").alias("band_start")).agg(
        F.count(F.lit(1)).alias("team_rows"),
        F.count(F.when(F.col("result") == "W", 1)).alias("wins"),
        F.count(F.when(F.col("result") == "D", 1)).alias("draws"),
        F.count(F.when(F.col("result") == "L", 1)).alias("losses"),
    )
    return t.withColumn("win_rate", F.col("wins") / F.col("team_rows"))


def _home_with_attendance(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("attendance").isNotNull())


def average_attendance_by_team(matches: DataFrame) -> DataFrame:
    """Mean home attendance per team and season, ranked within the competition season."""
    t = _home_with_attendance(matches).groupBy(*SCOPE, F.col("home_team_name").alias("team_name")).agg(
        F.count(F.lit(1)).alias("home_matches"), F.avg("attendance").alias("avg_attendance")
    )
    return number_within(t, "attendance_rank", SCOPE, [F.desc("avg_attendance"), F.asc("team_name")])


def peak_attendance_by_team(matches: DataFrame) -> DataFrame:
    """Each team's largest home crowd of the season and the match it came in."""
    m = _home_with_attendance(matches)
    pick = arg_max(F.struct(F.col("away_team_name").alias("opponent"), F.col("date_gmt").alias("date_gmt")),
                   "attendance", F.col("date_gmt"), F.col("away_team_name"))
    return (
        m.groupBy(*SCOPE, F.col("home_team_name").alias("team_name"))
        .agg(F.max("attendance").alias("max_attendance"), pick.alias("_m"))
        .select(*TEAM, "max_attendance", "_m.opponent", "_m.date_gmt")
    )


def rivalry_attendance_uplift(matches: DataFrame) -> DataFrame:
    """Pairings whose crowds exceed the host's usual attendance: mean ratio minus 1 per pair and season.

    A host whose crowds were all 0, as behind closed doors, has no usual attendance and gives no ratio.
    """
    m = _home_with_attendance(matches)
    host_mean = F.avg("attendance").over(Window.partitionBy(*SCOPE, "home_team_name"))
    h, a = F.col("home_team_name"), F.col("away_team_name")
    ratios = m.select(*SCOPE, F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"),
                      safe_ratio("attendance", host_mean).alias("ratio"))
    return ratios.groupBy(*SCOPE, "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("legs"), (F.avg("ratio") - 1).alias("uplift")
    )


def _ground_groups(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*SCOPE, "stadium_name", "home_team_name")


def home_fortress_ranking(matches: DataFrame) -> DataFrame:
    """Home results per ground and host, ranked by home points per game."""
    h, a = F.col("home_team_goal_count"), F.col("away_team_goal_count")
    t = _ground_groups(matches).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(h > a, 1)).alias("wins"),
        F.count(F.when(h == a, 1)).alias("draws"),
        F.count(F.when(h < a, 1)).alias("losses"),
    ).withColumn("points_per_game", (3 * F.col("wins") + F.col("draws")) / F.col("matches"))
    return number_within(t, "fortress_rank", SCOPE,
                         [F.desc("points_per_game"), F.asc("stadium_name"), F.asc("home_team_name")])


def ground_conceded_record(matches: DataFrame) -> DataFrame:
    """Goals conceded by the host per ground."""
    return _ground_groups(matches).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("away_team_goal_count").alias("goals_conceded"),
        (F.sum("away_team_goal_count") / F.count(F.lit(1))).alias("conceded_per_match"),
        F.count(F.when(F.col("away_team_goal_count") == 0, 1)).alias("clean_sheets"),
    )


def xg_performance(matches: DataFrame) -> DataFrame:
    """Goals against expected goals per team and season, over matches where both xG values are known.

    Positive ``goals_minus_xg`` means a team scored more than its chances suggested;
    positive ``conceded_minus_xg_against`` means it conceded more than its opponents' chances.
    """
    rows = team_rows(matches).where(F.col("xg_for").isNotNull() & F.col("xg_against").isNotNull())
    t = rows.groupBy(*TEAM).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("xg_for").alias("xg_for"),
        F.sum("goals_against").alias("goals_against"),
        F.sum("xg_against").alias("xg_against"),
    )
    return t.withColumn("goals_minus_xg", F.col("goals_for") - F.col("xg_for")).withColumn(
        "conceded_minus_xg_against", F.col("goals_against") - F.col("xg_against"))


def referee_home_bias(matches: DataFrame) -> DataFrame:
    """Cards a referee showed to home and to away sides per season, with the away share."""
    home = F.col("home_team_yellow_cards") + F.col("home_team_red_cards")
    away = F.col("away_team_yellow_cards") + F.col("away_team_red_cards")
    t = matches.where(F.col("referee").isNotNull()).groupBy(*SCOPE, "referee").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(home).alias("home_cards"), F.sum(away).alias("away_cards"))
    total = F.col("home_cards") + F.col("away_cards")
    return t.withColumn("away_minus_home", F.col("away_cards") - F.col("home_cards")).withColumn(
        "away_card_share", F.when(total > 0, F.col("away_cards") / total))
