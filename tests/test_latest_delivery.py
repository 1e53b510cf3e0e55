"""The latest delivery of every match, on made-up rows."""

from pyspark.sql import functions as F

from touchline.plans import cleanse as C


def test_validity_decides_among_repeated_deliveries(spark, data_root):
    """A later delivery that fails validation does not replace an earlier valid one, and a match without a valid one is left out."""
    raw = spark.read.parquet(f"{data_root}/sf0.001/match_stats_raw.parquet")
    first = C.cleanse_matches(raw).limit(2).select(*C.MATCH_KEY, *C.DELIVERY_COLUMNS).collect()
    kept, lost = (raw.where((F.col("source_file") == r.delivery_source_file) & (F.col("line_no") == r.delivery_line_no)).limit(1) for r in first)
    faulty = F.lit("no number")
    later = (F.col("ingested_at") + F.expr("interval 1 day"))
    rows = kept.unionByName(kept.withColumn("game_week", faulty).withColumn("ingested_at", later)).unionByName(
        lost.withColumn("game_week", faulty)).unionByName(lost.withColumn("game_week", faulty).withColumn("ingested_at", later))
    got = C.cleanse_matches(rows).collect()
    assert [(r.home_team_name, r.delivery_ingested_at) for r in got] == [(first[0].home_team_name, first[0].delivery_ingested_at)]
