"""Player products from the raw player season rows.

A landed file that arrives twice repeats its rows, so every product first keeps one row per
(source_file, line_no).  A player has no id: (trimmed full_name, birthday_gmt) tells players apart.
Rankings are windows partitioned by league season over a few hundred rows each; Spark pushes the
``row_number() <= k`` limits below the shuffle (window group limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.operators.neighbours import nearest_points
from touchline.operators.relational import broadcast_if_few, number_within
from touchline.operators.schema import cast_inferred, infer_types, normalize_player_names
from touchline.sources.catalog import checkpoint_root
from touchline.sources.raw import distinct_rows

SCOPE = ["competition_id", "season"]
ROW_ID = ["source_file", "line_no"]


def player_key() -> list[F.Column]:
    """A player: trimmed full_name and birthday_gmt."""
    return [F.trim(F.col("full_name")).alias("full_name"), F.col("birthday_gmt")]


def _ident(df: DataFrame) -> list:
    return [*ROW_ID, *SCOPE, "full_name", "current_club"]


def cleanse_players(raw: DataFrame) -> DataFrame:
    """Typed players table: normalized column names, numeric types inferred per column over all rows."""
    # Repeated rows cannot change a column's type, so types are inferred without removing them.
    types = infer_types(normalize_player_names(raw))
    return cast_inferred(normalize_player_names(distinct_rows(raw)), types)


def def_stats_dim(raw: DataFrame) -> DataFrame:
    """Defensive measures of every row listed exactly as 'Defender'."""
    d = distinct_rows(raw.where(F.col("position") == "Defender"))
    counts = ["clean_sheets_overall", "clean_sheets_home", "clean_sheets_away",
              "conceded_overall", "conceded_home", "conceded_away"]
    return d.select(*_ident(d), "nationality", *[P.digits_to_long(c).alias(c) for c in counts],
                    "min_per_conceded_overall")


def goalkeeper_stats_dim(raw: DataFrame) -> DataFrame:
    """Goalkeepers: clean sheets, goals conceded, appearances and appearances per clean sheet."""
    d = distinct_rows(raw.where(F.col("position") == "Goalkeeper"))
    cs, apps = P.signed_to_long("clean_sheets_overall"), P.signed_to_long("appearances_overall")
    return d.select(
        *_ident(d), cs.alias("clean_sheets_overall"), P.signed_to_long("conceded_overall").alias("conceded_overall"),
        apps.alias("appearances_overall"), "min_per_conceded_overall",
        F.when(cs != 0, apps / cs).alias("appearances_per_clean_sheet"),
    )


def midfielder_stats_dim(raw: DataFrame) -> DataFrame:
    """Midfielders: minutes, appearances, goals, assists and cards."""
    d = distinct_rows(raw.where(F.col("position") == "Midfielder"))
    counts = ["minutes_played_overall", "appearances_overall", "goals_overall", "assists_overall",
              "yellow_cards_overall", "red_cards_overall"]
    return d.select(*_ident(d), *[P.signed_to_long(c).alias(c) for c in counts])


def forward_stats_dim(raw: DataFrame) -> DataFrame:
    """Forwards: goals by venue, penalties, assists, minutes per goal and league attacking rank."""
    d = distinct_rows(raw.where(F.col("position") == "Forward"))
    counts = ["goals_overall", "goals_home", "goals_away", "penalty_goals", "assists_overall", "min_per_goal_overall"]
    rank = P.signed_to_long("rank_in_league_top_attackers")
    return d.select(*_ident(d), *[P.signed_to_long(c).alias(c) for c in counts],
                    F.when(rank != -1, rank).alias("rank_in_league_top_attackers"))


def discipline_dim(raw: DataFrame) -> DataFrame:
    """Yellow and red cards and cards per 90 minutes for every player row."""
    d = distinct_rows(raw)
    y, r, m = (P.signed_to_long(c) for c in ("yellow_cards_overall", "red_cards_overall", "minutes_played_overall"))
    return d.select(
        *_ident(d), "position", y.alias("yellow_cards_overall"), r.alias("red_cards_overall"),
        m.alias("minutes_played_overall"), F.when(m != 0, (y + r) * 90 / m).alias("cards_per_90"),
    )


def top_decile_players_over_30(raw: DataFrame) -> DataFrame:
    """The top tenth (rounded up) of the attacking ranking among players over 30, per league season."""
    d = distinct_rows(raw).select(
        *_ident(raw), P.signed_to_long("age").alias("age"),
        P.signed_to_long("rank_in_league_top_attackers").alias("rank_in_league_top_attackers"),
        P.signed_to_long("goals_overall").alias("goals_overall"),
    ).where((F.col("age") > 30) & (F.col("rank_in_league_top_attackers") >= 1))
    order = ["rank_in_league_top_attackers", "full_name", *ROW_ID]
    return number_within(d, "decile_rank", SCOPE, order, count="players").where(
        F.col("decile_rank") <= F.ceil(F.col("players") / 10)).drop("players")


def player_scoring_leaders(raw: DataFrame, top: int = 10) -> DataFrame:
    """Top scorers of each league season (a top-k report: ``top`` rows per season)."""
    d = distinct_rows(raw).select(
        *_ident(raw), P.signed_to_long("goals_overall").alias("goals_overall"),
        P.signed_to_long("minutes_played_overall").alias("minutes_played_overall"),
    ).where(F.col("goals_overall").isNotNull())
    order = Window.partitionBy(*SCOPE).orderBy(
        F.desc("goals_overall"), F.asc_nulls_last("minutes_played_overall"), "full_name", *ROW_ID
    )
    return d.withColumn("scorer_rank", F.row_number().over(order).cast("long")).where(F.col("scorer_rank") <= top)


def player_transfers_within_season(raw: DataFrame) -> DataFrame:
    """Players listed under two or more clubs in one league season."""
    d = distinct_rows(raw).select(*SCOPE, *player_key(), F.trim(F.col("current_club")).alias("club"))
    g = d.groupBy(*SCOPE, "full_name", "birthday_gmt").agg(
        F.array_sort(F.collect_set("club")).alias("clubs"), F.count(F.lit(1)).alias("listings")
    )
    return g.where(F.size("clubs") >= 2)


def player_career_summary(raw: DataFrame) -> DataFrame:
    """Career totals per player across seasons and competitions.

    Of rows repeating a (competition, season) for one player (a mid-season transfer listed twice
    with the same figures), only the one with the smallest (source_file, line_no) counts.
    """
    d = distinct_rows(raw).select(
        *SCOPE, *player_key(), *ROW_ID,
        *[P.signed_to_long(c).alias(c) for c in ("appearances_overall", "minutes_played_overall",
                                                 "goals_overall", "assists_overall")],
    ).where(F.col("full_name").isNotNull() & F.col("birthday_gmt").isNotNull())
    figures = ["appearances_overall", "minutes_played_overall", "goals_overall", "assists_overall"]
    per_season = d.groupBy("full_name", "birthday_gmt", *SCOPE).agg(
        F.min_by(F.struct(*figures), F.struct(*ROW_ID)).alias("f")
    )
    return per_season.groupBy("full_name", "birthday_gmt").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.sum("f.appearances_overall").alias("appearances"),
        F.sum("f.minutes_played_overall").alias("minutes"),
        F.sum("f.goals_overall").alias("goals"),
        F.sum("f.assists_overall").alias("assists"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def squad_age_profile(raw: DataFrame) -> DataFrame:
    """Squad size, mean age and share over 30 per club and league season."""
    d = distinct_rows(raw).select(
        *SCOPE, *player_key(), F.trim(F.col("current_club")).alias("club"), P.signed_to_long("age").alias("age")
    ).where(F.col("club").isNotNull())
    per_player = d.groupBy(*SCOPE, "club", "full_name", "birthday_gmt").agg(F.min("age").alias("age"))
    return per_player.groupBy(*SCOPE, "club").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("age").alias("avg_age"),
        F.when(F.count("age") > 0, F.count(F.when(F.col("age") > 30, 1)) / F.count("age")).alias("share_over_30"),
    )


def approx_distinct_players(raw: DataFrame, log_size: int = 15) -> DataFrame:
    """Estimated distinct players per league season, plus one whole-table row (NULL keys).

    HyperLogLog sketches of up to 2^``log_size`` values are merged map-side, so the shuffle carries
    sketches, not players; a small group's sketch stays small.
    """
    name, born = player_key()
    players = raw.select(*SCOPE, name, born).where("full_name is not null and birthday_gmt is not null").select(
        *SCOPE, F.xxhash64("full_name", "birthday_gmt").alias("player"))
    count = F.hll_sketch_estimate(F.hll_sketch_agg("player", F.lit(log_size))).alias("distinct_players")
    overall = players.agg(count).select(
        F.lit(None).cast("long").alias("competition_id"), F.lit(None).cast("string").alias("season"), "distinct_players")
    return players.groupBy(*SCOPE).agg(count).unionByName(overall)


#: Figures by which players are compared.
SIMILARITY_FIGURES = ("minutes_played_overall", "goals_overall", "assists_overall", "yellow_cards_overall", "clean_sheets_overall",
                      "conceded_overall")


def similar_players(raw: DataFrame, k: int = 5) -> DataFrame:
    """For every player of a season, the ``k`` players of the same position with the most similar figures.

    Distances are Euclidean over figures divided by their standard deviation among the season's players of
    the position; a figure that is the same for all is ignored.  Players with equal figures are one point
    of the search, of which up to k + 1 players are kept as neighbours.
    """
    checkpoint_root(raw.sparkSession)
    texts = [F.trim(F.col(c)) for c in SIMILARITY_FIGURES]
    figures = F.array(*(F.when(t.rlike(P.SIGNED_INTEGER), t.try_cast("long")) for t in texts))
    first = raw.where("full_name is not null and birthday_gmt is not null and season is not null").groupBy(
        "season", *player_key()).agg(F.min_by(F.struct(F.lower(F.trim("position")).alias("position"), figures.alias("figures")), F.struct(*ROW_ID)).alias("row"))
    players = first.select("season", "full_name", "birthday_gmt", "row.*").where(
        F.col("position").isNotNull() & ~F.exists("figures", lambda f: f.isNull())).checkpoint()
    group = ["season", "position"]
    spread = players.groupBy(*group).agg(F.array(*(F.stddev_pop(F.col("figures")[i]) for i in range(len(SIMILARITY_FIGURES)))).alias("spread"))
    scaled = F.zip_with("figures", "spread", lambda f, s: F.when(s > 0, f / s).otherwise(0.0))
    points = players.select(*group, "figures").distinct().join(broadcast_if_few(spread), group).select(
        *group, "figures", F.concat_ws("\0", *group).alias("group"), scaled.alias("x"), F.monotonically_increasing_id().alias("id")).checkpoint()
    near = nearest_points(points, len(SIMILARITY_FIGURES), k + 1)

    placed = players.join(points.select(*group, "figures", "id"), [*group, "figures"]).select("id", "season", "full_name", "birthday_gmt").checkpoint()
    some = Window.partitionBy("id").orderBy("full_name", "birthday_gmt")
    members = placed.withColumn("_n", F.row_number().over(some)).where(F.col("_n") <= k + 1).select(
        F.col("id").alias("neighbour"), "full_name", "birthday_gmt")
    found = near.join(members, "neighbour").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("distance", "full_name", "birthday_gmt"))).alias("near"))
    me = F.struct("full_name", "birthday_gmt")
    others = F.slice(F.filter("near", lambda o: F.struct(o["full_name"], o["birthday_gmt"]) != me), 1, k)
    return placed.join(found, "id").select("season", "full_name", "birthday_gmt", F.posexplode(others).alias("place", "o")).select(
        "season", "full_name", "birthday_gmt", (F.col("place") + 1).cast("long").alias("neighbour_rank"),
        F.col("o.full_name").alias("similar_full_name"), F.col("o.birthday_gmt").alias("similar_birthday_gmt"), "o.distance")
