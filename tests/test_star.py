"""The match star: lasting keys, members with nulls, and facts that still equal the cleansed matches."""

import os

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans.cleanse import MATCH_COLUMNS

KEYS = ["home_team_key", "away_team_key", "referee_key", "ground_key"]
MEMBERS = {
    "home_team_key": lambda r: ("team", r.competition_id, r.home_team_name), "away_team_key": lambda r: ("team", r.competition_id, r.away_team_name),
    "referee_key": lambda r: ("referee", r.competition_id, r.referee) if r.referee else None,
    "ground_key": lambda r: ("ground", r.stadium_name, r.location) if r.stadium_name else None}


def members(rows) -> dict:
    """Key of every member; fails if a member has two keys or a key two members."""
    found = {}
    for r in rows:
        for key, member in MEMBERS.items():
            if member(r) is None:
                assert r[key] is None
            else:
                assert found.setdefault(member(r), r[key]) == r[key] and r[key] is not None
    assert len({(m[0], k) for m, k in found.items()}) == len(found)
    return found


@pytest.fixture(scope="module")
def matches(spark, data_root):
    return jobs.cleansed_snapshot(spark, os.path.join(data_root, "sf0.001")).select(*MATCH_COLUMNS)


def test_registered_star(spark, data_root, matches):
    rows = jobs.build_match_star(spark, os.path.join(data_root, "sf0.001")).collect()
    members(rows)
    assert len(rows) == matches.count()
    assert spark.table("mart.fact_match").select(F.count_distinct("home_team_key")).first()[0] > 0
