"""Raw match rows to the cleansed matches table.

Plan shape (no Python in the data path):

1. one projection validates every raw row and names the first failing rule;
2. valid rows compete per match key (competition_id, season, trimmed team names); the winner is the
   row with the greatest (ingested_at, source_file, line_no).  The rows are shuffled once, by match
   key, with all their counts in one short CSV line, which takes much less memory and disk than a
   column per count;
3. one projection types the winners.

Invalid rows form the quarantine side output; valid rows that lose to a later delivery are not
quarantined.  Every cleansed row carries the delivery it came from (``delivery_*`` columns) so a
later batch can be merged into a stored table by the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.operators.relational import deal_rows

MATCH_KEY = ["competition_id", "season", "home_team_name", "away_team_name"]
DELIVERY_COLUMNS = ["delivery_ingested_at", "delivery_source_file", "delivery_line_no"]

# Counts that must be digit text for a row to be valid.
REQUIRED_COUNTS = [
    "game_week",
    "home_team_goal_count", "away_team_goal_count", "total_goal_count",
    "total_goals_at_half_time", "home_team_goal_count_half_time", "away_team_goal_count_half_time",
    "home_team_yellow_cards", "home_team_red_cards", "away_team_yellow_cards", "away_team_red_cards",
    "home_team_first_half_cards", "home_team_second_half_cards",
    "away_team_first_half_cards", "away_team_second_half_cards",
    "home_team_fouls", "away_team_fouls",
]

# Counts that become NULL when they are not digit text.
OPTIONAL_COUNTS = [
    "attendance",
    "home_team_shots", "away_team_shots", "home_team_shots_on_target", "away_team_shots_on_target",
    "home_team_shots_off_target", "away_team_shots_off_target",
    "home_team_possession", "away_team_possession",
]

COUNTS = [*REQUIRED_COUNTS, *OPTIONAL_COUNTS]

TIMING_COLUMNS = ["home_team_goal_timings", "away_team_goal_timings"]
TIMING_COLUMNS_RAW = tuple(TIMING_COLUMNS)

# Columns of the cleansed matches table, in order.
MATCH_COLUMNS = [
    "competition_id", "season", "date_gmt", "attendance", "home_team_name", "away_team_name", "referee",
    "game_week", "home_team_goal_count", "away_team_goal_count", "total_goal_count",
    "total_goals_at_half_time", "home_team_goal_count_half_time", "away_team_goal_count_half_time",
    "home_team_goal_timings", "away_team_goal_timings", "home_team_yellow_cards", "home_team_red_cards",
    "away_team_yellow_cards", "away_team_red_cards", "home_team_first_half_cards",
    "home_team_second_half_cards", "away_team_first_half_cards", "away_team_second_half_cards",
    "home_team_shots", "away_team_shots", "home_team_shots_on_target", "away_team_shots_on_target",
    "home_team_shots_off_target", "away_team_shots_off_target", "home_team_fouls", "away_team_fouls",
    "home_team_possession", "away_team_possession", "stadium_name", "location",
    "year", "month", "week", "day", "hour", "team_a_xg", "team_b_xg",
]

QUARANTINE_COLUMNS = ["source_file", "line_no", "competition_id", "season", "reason"]


def rejection_reason(kickoff: Column) -> Column:
    """First failing validation rule of a raw match row, NULL for a valid row."""
    status_ok = F.coalesce(F.lower(F.trim(F.col("status"))) == "complete", F.lit(False))
    teams_ok = P.clean_text("home_team_name").isNotNull() & P.clean_text("away_team_name").isNotNull()
    numbers_ok = F.lit(True)
    for c in REQUIRED_COUNTS:
        numbers_ok = numbers_ok & P.is_digits(c)
    timings_ok = P.timings_valid("home_team_goal_timings") & P.timings_valid("away_team_goal_timings")
    return (
        F.when(F.col("date_gmt") == "date_gmt", "header_line")
        .when(~status_ok, "not_complete")
        .when(kickoff.isNull(), "bad_kickoff")
        .when(~teams_ok, "missing_team")
        .when(~numbers_ok, "bad_number")
        .when(~timings_ok, "bad_timings")
    )


def validate(raw: DataFrame) -> DataFrame:
    """Raw rows with ``kickoff`` (parsed), ``reason`` (NULL when valid) and the trimmed match key."""
    kickoff = P.parse_kickoff("date_gmt")
    return (
        raw.withColumn("kickoff", kickoff)
        .withColumn("reason", rejection_reason(F.col("kickoff")))
        .withColumn("home_key", P.clean_text("home_team_name"))
        .withColumn("away_key", P.clean_text("away_team_name"))
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Invalid raw rows, one per (source_file, line_no), with the first failing rule."""
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).dropDuplicates(["source_file", "line_no"])


def latest_per_match(df: DataFrame, rows: int = 0) -> DataFrame:
    """Keep, per match key, the row with the greatest delivery (ingested_at, source_file, line_no).

    A ``max`` over rows that begin with their delivery.  Rows are dealt by match key first: Spark
    sorts rows this wide to aggregate them, and few matches are delivered twice, so aggregating
    before the shuffle as well would sort, and spill, every input split for next to nothing.  ``rows``,
    if known, is about how many there are; many rows are dealt to more tasks, so that none spills.
    """
    payload = [c for c in df.columns if c not in (*MATCH_KEY, *DELIVERY_COLUMNS)]
    return (
        deal_rows(df, rows, *MATCH_KEY)
        .groupBy(*MATCH_KEY)
        .agg(F.max(F.struct(*DELIVERY_COLUMNS, *payload)).alias("_w"))
        .select(*[F.col(c) if c in MATCH_KEY else F.col(f"_w.{c}") for c in df.columns])
    )


def _typed_columns(keep: tuple[str, ...] = ()) -> list[Column]:
    stadium = P.clean_text("stadium_name")
    kickoff = F.col("kickoff")
    cols: dict[str, Column] = {
        "competition_id": F.col("competition_id"),
        "season": F.col("season"),
        "date_gmt": kickoff,
        "home_team_name": F.col("home_team_name"),
        "away_team_name": F.col("away_team_name"),
        "referee": P.clean_text("referee"),
    }
    for c in COUNTS:
        cols[c] = F.col(f"counts.{c}")
    for c in TIMING_COLUMNS:
        cols[c] = P.parse_minutes(c)
    cols.update({
        "stadium_name": P.clean_text(P.strip_parenthesized(stadium)),
        "location": P.clean_text(P.extract_parenthesized(stadium)),
        "year": F.year(kickoff).cast("long"),
        "month": F.month(kickoff).cast("long"),
        "week": F.weekofyear(kickoff).cast("long"),
        "day": F.dayofmonth(kickoff).cast("long"),
        "hour": F.hour(kickoff).cast("long"),
        "team_a_xg": P.numeric_to_double("team_a_xg"),
        "team_b_xg": P.numeric_to_double("team_b_xg"),
    })
    out = [cols[c].alias(c) for c in MATCH_COLUMNS]
    out += [F.col(c) for c in DELIVERY_COLUMNS]
    out += [F.col(c).alias(f"raw_{c}") for c in keep]
    return out


def valid_deliveries(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid raw rows, still as text, keyed by the trimmed match key and tagged with their delivery.

    ``counts`` holds all ``COUNTS`` of a row as one CSV line; those that are not digit text are empty.
    """
    counts = F.to_csv(F.struct(*[P.digits_to_long(c).alias(c) for c in COUNTS]))
    raw_cols = sorted({*TIMING_COLUMNS, "referee", "stadium_name", "team_a_xg", "team_b_xg", *keep})
    return validated.where(F.col("reason").isNull()).select(
        "competition_id", "season",
        F.col("home_key").alias("home_team_name"), F.col("away_key").alias("away_team_name"),
        "kickoff", counts.alias("counts"), *raw_cols,
        F.col("ingested_at").alias("delivery_ingested_at"),
        F.col("source_file").alias("delivery_source_file"),
        F.col("line_no").alias("delivery_line_no"),
    )


def cleanse_validated(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed cleansed matches (plus ``delivery_*`` and ``raw_<keep>`` columns) from validated rows."""
    # Without columns, rows are counted from the footers of stored files.
    winners = latest_per_match(valid_deliveries(validated, keep), validated.count())
    counts = F.from_csv("counts", ", ".join(f"{c} long" for c in COUNTS))
    return winners.withColumn("counts", counts).select(*_typed_columns(keep))


def cleanse_matches(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed, validated row per match, from the latest valid delivery."""
    return cleanse_validated(validate(raw), keep)


def cleansed_view(cleansed: DataFrame) -> DataFrame:
    """The cleansed table's published columns (drops delivery bookkeeping)."""
    return cleansed.select(*MATCH_COLUMNS)
