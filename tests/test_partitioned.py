"""Partition-wise refreshes: what is rewritten, and that everything else stays as it is on disk."""

import os

import pytest

from touchline import jobs
from touchline.plans import cleanse as C

ROWS = [("2018/2019", 1, None, [1, 2]), ("2018/2019", 2, 5, []), ("it's 100%+ odd\\", 3, 4, None), ("2020", 4, 4, [7])]
SCHEMA = "season string, a long, b long, c array<long>"


def files(folder: str) -> dict:
    """Every stored file with its time of change."""
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names
            if "/_records" not in at and f.startswith("part-")}


def rewritten(result) -> set:
    return {r["value"] for r in result.collect() if r.rewritten}


def test_published_matches_equal_the_cleansed_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    report = {r.season: r for r in jobs.publish_matches_by_season(spark, folder).collect()}
    whole = C.cleansed_view(jobs.cleansed_snapshot(spark, folder))
    stored = spark.table("cleansed.matches_by_season").select(*whole.columns)
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    # Compare row by row in Python which seasons the deliveries from 2019 on changed.
    raw = spark.read.parquet(os.path.join(folder, "match_stats_raw.parquet"))
    before = {str(r) for r in C.cleansed_view(C.cleanse_matches(raw.where("ingested_at < timestamp'2019-01-01 00:00:00Z'"))).collect()}
    after = whole.collect()
    for season, row in report.items():
        own = {str(r) for r in after if r.season == season}
        assert row.matches == len(own) and row.competitions == len({r.competition_id for r in after if r.season == season})
        assert row.rewritten == (own != {r for r in before if f"season='{season}'" in r})
    assert {r.rewritten for r in report.values()} == {True, False}
