"""Structured Streaming over landed match rows.

The raw match table is read with the file stream source (new files are new micro-batches; the
source's offsets live in the query checkpoint).  Each micro-batch is merged with ``foreachBatch``
into a versioned table (see ``touchline.plans.incremental``).  Merges keep the latest valid
delivery per match and are idempotent, so a micro-batch replayed after a restart cannot double
count, and no row is dropped for lateness: a correction landing weeks later still wins.

Outputs that depend on the latest deliveries (league tables, daily goals) are recomputed in each
micro-batch only for the competition seasons or days the batch touched, then swapped in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.plans import cleanse as C
from touchline.plans.incremental import MATCH_BUCKETS, VersionedTable, merge_batch
from touchline.plans.team_analytics import league_table


def raw_match_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed raw match rows from a folder or glob of Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, checkpoint: str, handler, query_name: str) -> None:
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .queryName(query_name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_matches(spark: SparkSession, stream: DataFrame, state_dir: str, checkpoint: str,
                   table_name: str | None = None) -> DataFrame:
    """Keep the cleansed matches table current from a raw-row stream; returns the final table."""
    table = VersionedTable(spark, state_dir, table_name, buckets=MATCH_BUCKETS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(table, batch, batch_id)

    _run(stream, checkpoint, handle, "stream_match_ingest")
    current = table.read()
    return C.cleansed_view(current) if current is not None else None


def live_league_tables(spark: SparkSession, stream: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """League tables kept current from a raw-row stream; returns the final standings."""
    matches = VersionedTable(spark, f"{state_dir}/matches", buckets=MATCH_BUCKETS)
    standings = VersionedTable(spark, f"{state_dir}/standings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = C.validate(batch).where(F.col("reason").isNull()).select("competition_id", "season").distinct()
        merged = merge_batch(matches, batch, batch_id)
        fresh = league_table(C.cleansed_view(merged.join(touched, ["competition_id", "season"], "left_semi")))
        previous = standings.read()
        if previous is not None:
            fresh = previous.join(touched, ["competition_id", "season"], "left_anti").unionByName(fresh)
        standings.commit(fresh, batch_id)

    _run(stream, checkpoint, handle, "live_league_table_stream")
    return standings.read()


def daily_goals(spark: SparkSession, stream: DataFrame, state_dir: str, checkpoint: str,
                lateness_days: int = 7) -> DataFrame:
    """Matches and goals per competition and UTC kick-off day from a raw-row stream.

    Event time is the kick-off; each day is a one-day event-time window.  A delivery counts only
    when it is valid and landed no later than ``lateness_days`` after its window closed; later
    deliveries are dropped.  Per match the latest counted delivery is used.
    """
    counted = VersionedTable(spark, f"{state_dir}/counted")
    daily = VersionedTable(spark, f"{state_dir}/daily")

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = C.validate(batch).where(F.col("reason").isNull())
        window = F.window(P.kickoff_utc("kickoff"), "1 day")
        v = v.withColumn("_w", window).where(
            F.unix_micros("ingested_at") <= F.unix_micros("_w.end") + lateness_days * 86_400_000_000
        )
        rows = v.select(
            "competition_id", "season", F.col("home_key").alias("home_team_name"),
            F.col("away_key").alias("away_team_name"),
            F.to_date(F.col("kickoff")).alias("kickoff_day"),
            P.digits_to_long("total_goal_count").alias("total_goal_count"),
            F.col("ingested_at").alias("delivery_ingested_at"), F.col("source_file").alias("delivery_source_file"),
            F.col("line_no").alias("delivery_line_no"),
        )
        stored = counted.read()
        merged = C.latest_per_match(rows if stored is None else stored.unionByName(rows))
        state = counted.commit(merged.select(*rows.columns), batch_id)
        days = rows.select("competition_id", "kickoff_day").distinct()
        previous_days = None if stored is None else stored.join(
            rows.select(*C.MATCH_KEY), C.MATCH_KEY, "left_semi").select("competition_id", "kickoff_day")
        if previous_days is not None:
            days = days.unionByName(previous_days).distinct()
        fresh = (
            state.join(days, ["competition_id", "kickoff_day"], "left_semi")
            .groupBy("competition_id", "kickoff_day")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("total_goal_count").alias("goals"))
        )
        previous = daily.read()
        if previous is not None:
            fresh = previous.join(days, ["competition_id", "kickoff_day"], "left_anti").unionByName(fresh)
        daily.commit(fresh, batch_id)

    _run(stream, checkpoint, handle, "daily_goals_stream")
    out = daily.read()
    return out.select("competition_id", "kickoff_day", "matches", "goals") if out is not None else None
