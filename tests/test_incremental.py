"""Incremental loads and streams end with the same table as cleansing everything at once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import spark_rows
from touchline.plans import cleanse as C
from touchline.plans.team_analytics import league_table
from touchline.sources import raw as R
from touchline.streaming import match_stream as S

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return R.read_raw(spark, os.path.join(data_root, "sf0.001"), R.MATCHES)


@pytest.fixture(scope="module")
def expected(raw):
    return spark_rows(C.cleansed_view(C.cleanse_matches(raw)))


def fresh(name):
    return tempfile.mkdtemp(prefix=f"touchline-{name}-")


def write_landing_slices(raw, root, slices, first=0, last=None):
    """Write the raw rows as separate landing folders in ingestion order (slice i = i-th ingestion range)."""
    ranked = raw.withColumn("_slice", F.ntile(slices).over(Window.orderBy("ingested_at", "source_file", "line_no")))
    for i in range(first, slices if last is None else last):
        ranked.where(F.col("_slice") == i + 1).drop("_slice").write.parquet(os.path.join(root, f"slice_{i:03d}"))


def test_stream_ingest_restarts_from_checkpoint(spark, raw, expected):
    landing, state = fresh("landing"), fresh("stream")
    write_landing_slices(raw, landing, 4, 0, 2)
    stream = S.raw_match_stream(spark, f"{landing}/*", raw.schema, max_files_per_trigger=1)
    S.ingest_matches(spark, stream, f"{state}/table", f"{state}/checkpoint")
    write_landing_slices(raw, landing, 4, 2, 4)
    stream = S.raw_match_stream(spark, f"{landing}/*", raw.schema, max_files_per_trigger=1)
    final = S.ingest_matches(spark, stream, f"{state}/table", f"{state}/checkpoint")
    assert spark_rows(final) == expected


def test_live_league_tables_equal_batch_standings(spark, raw):
    landing, state = fresh("landing"), fresh("live")
    write_landing_slices(raw, landing, 3)
    stream = S.raw_match_stream(spark, f"{landing}/*", raw.schema, max_files_per_trigger=1)
    live = S.live_league_tables(spark, stream, f"{state}/tables", f"{state}/checkpoint")
    assert spark_rows(live) == spark_rows(league_table(C.cleansed_view(C.cleanse_matches(raw))))


def test_daily_goals_do_not_depend_on_micro_batches(spark, raw):
    landing, state_a, state_b = fresh("landing"), fresh("daily-a"), fresh("daily-b")
    write_landing_slices(raw, landing, 3)
    many = S.daily_goals(spark, S.raw_match_stream(spark, f"{landing}/*", raw.schema, max_files_per_trigger=1),
                         f"{state_a}/t", f"{state_a}/c")
    one = S.daily_goals(spark, S.raw_match_stream(spark, f"{landing}/*", raw.schema), f"{state_b}/t", f"{state_b}/c")
    assert spark_rows(many) == spark_rows(one)
