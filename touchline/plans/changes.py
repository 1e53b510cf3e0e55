"""What changed from one delivery to the next: match corrections value by value, and players' moves between clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.plans import cleanse as C
from touchline.plans.players import player_key
from touchline.sources.raw import MATCH_PROVIDER_COLUMNS, distinct_rows

#: Columns that are compared: all but the team names, which identify the match.
COMPARED = [c for c in MATCH_PROVIDER_COLUMNS if c not in ("home_team_name", "away_team_name")]
DELIVERY = ["ingested_at", "source_file", "line_no"]


def match_change_log(raw: DataFrame) -> DataFrame:
    """One row per later delivery of a match and column in which it differs from the delivery before it.

    Values are compared as trimmed text, and blank text counts as missing.  Most matches are delivered
    once; an aggregate over names and deliveries alone sorts them out before whole rows are shuffled.
    """
    teams = [P.clean_text(c) for c in ("home_team_name", "away_team_name")]
    key = ["competition_id", "season", "home_key", "away_key"]
    # A number stands for each delivery: Spark finds the least and greatest number without sorting the rows.
    delivery = F.xxhash64(*DELIVERY)
    again = raw.select("competition_id", "season", teams[0].alias("home_key"), teams[1].alias("away_key"), delivery.alias("d")).groupBy(
        *key).agg(F.min("d").alias("least"), F.max("d").alias("greatest")).where("least != greatest").select(*key)
    valid = C.validate(raw).join(again, key, "left_semi").where("reason is null")
    rows = distinct_rows(valid).select(*key, *DELIVERY, F.array(*(P.clean_text(c) for c in COMPARED)).alias("values"))
    order = Window.partitionBy(*key).orderBy(*DELIVERY)
    names = F.array(*(F.lit(c) for c in COMPARED))
    changes = F.filter(F.arrays_zip(names.alias("column_name"), F.col("before").alias("old_value"), F.col("values").alias("new_value")),
                       lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return rows.withColumn("before", F.lag("values").over(order)).where("before is not null").select(
        "competition_id", "season", F.col("home_key").alias("home_team_name"), F.col("away_key").alias("away_team_name"),
        "source_file", "line_no", "ingested_at", F.inline(changes))


def player_club_spells(raw: DataFrame) -> DataFrame:
    """Runs of consecutive seasons, by starting year, in which a player is listed for a club.

    Rows without birth date or club, or with a season not written like '2018/2019', are left out.
    """
    club = ["full_name", "birthday_gmt", "competition_id", "club"]
    listed = raw.where(F.col("season").rlike("^[0-9]{4}/[0-9]{4}$")).select(
        *player_key(), "competition_id", P.clean_text("current_club").alias("club"), "season",
        F.substring("season", 1, 4).cast("long").alias("year")).where(
        "full_name is not null and birthday_gmt is not null and club is not null")
    seasons = listed.groupBy(*club, "year").agg(F.min("season").alias("season"))
    # Within a run the year rises as fast as the row number, so their difference tells runs apart.
    run = F.col("year") - F.row_number().over(Window.partitionBy(*club).orderBy("year"))
    return seasons.withColumn("run", run).groupBy(*club, "run").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"), F.count(F.lit(1)).alias("seasons")).drop("run")
