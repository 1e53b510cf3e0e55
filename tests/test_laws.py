"""Laws the products must keep, landing of tricky CSV text, and pipeline reruns."""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from touchline.operators.profile import column_profile, total_nulls
from touchline.plans import cleanse as C
from touchline.plans import match_analytics as MA
from touchline.plans import team_analytics as TA
from touchline.plans.lakehouse import refresh_lakehouse
from touchline.sources import raw as R
from touchline.sources.catalog import Lakehouse


@pytest.fixture(scope="module")
def data_dir(data_root):
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return R.read_raw(spark, data_dir, R.MATCHES)


@pytest.fixture(scope="module")
def matches(raw):
    return C.cleansed_view(C.cleanse_matches(raw)).cache()


def test_quarantine_and_valid_rows_cover_raw_once(raw):
    v = C.validate(raw)
    ids = v.select("source_file", "line_no", F.col("reason").isNull().alias("valid")).distinct()
    assert ids.count() == raw.select("source_file", "line_no").distinct().count()
    assert ids.groupBy("source_file", "line_no").count().where("count > 1").count() == 0


def test_two_team_rows_per_match(matches):
    rows = TA.team_match_rows(matches)
    assert rows.count() == 2 * matches.count()
    assert rows.groupBy("competition_id", "season", "team_name", "opponent", "venue").count().where(
        "count > 1").count() == 0


def test_final_week_standings_equal_league_table(matches):
    table = TA.league_table(matches).select("competition_id", "season", "team_name", "played", "points",
                                            "goals_for", "goal_difference", "position")
    weekly = TA.standings_by_game_week(matches)
    last = weekly.groupBy("competition_id", "season").agg(F.max("game_week").alias("game_week"))
    final = weekly.join(last, ["competition_id", "season", "game_week"]).drop("game_week")
    assert spark_rows(final) == spark_rows(table)


def test_shares_sum_to_one(matches):
    sums = MA.scoreline_frequencies(matches).groupBy("competition_id", "season").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums.collect())
    summary = MA.competition_season_summary(matches)
    assert all(abs(r[0] + r[1] + r[2] - 1) < 1e-9
               for r in summary.select("home_win_share", "draw_share", "away_win_share").collect())


def test_null_cells_equal_profile_sums(spark, data_dir):
    for name in R.RAW_TABLES:
        df = R.read_raw(spark, data_dir, name)
        nulls = total_nulls(column_profile(df, name)).first()["null_cells"]
        brute = sum(df.where(F.col(f"`{c}`").isNull()).count() for c in df.columns[:6])
        rest = total_nulls(column_profile(df.drop(*df.columns[:6]), name)).first()["null_cells"]
        assert nulls == brute + rest


def test_cleansing_ignores_session_time_zone_and_partitioning(spark, raw, matches):
    before = spark_rows(matches)
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = spark_rows(C.cleansed_view(C.cleanse_matches(raw.repartition(5))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert after == before


def test_refresh_twice_gives_identical_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    lake = Lakehouse(spark, cleansed="cleansed_rerun", mart="mart_rerun")
    first = {(r[0], r[1]): r[2] for r in refresh_lakehouse(spark, d, lake).collect()}
    snapshot = {k: spark_rows(lake.read(*k)) for k in first}
    second = {(r[0], r[1]): r[2] for r in refresh_lakehouse(spark, d, lake).collect()}
    assert first == second
    assert all(spark_rows(lake.read(*k)) == v for k, v in snapshot.items())
    assert first[("cleansed_rerun", "matches")] == C.cleanse_matches(R.read_raw(spark, d, R.MATCHES)).count()
    assert set(t for _, t in first) == {"matches", "match_quarantine", "teams", "def_stats_dim", "dim_goals",
                                        "dim_fouls", "dim_referee", "dim_shooting"}


def test_reconciliation_matches_brute_force(spark, data_root):
    from touchline.operators.relational import team_rows
    from touchline.plans import teams as T

    d = os.path.join(data_root, "sf0.001")
    teams = T.cleanse_teams(R.read_raw(spark, d, R.TEAMS))
    matches = C.cleansed_view(C.cleanse_matches(R.read_raw(spark, d, R.MATCHES)))
    provider = {(r[0], r[1], r[2]): r[3:] for r in teams.select(
        "competition_id", "season", "common_name", *[F.col(m).cast("long") for m in T.RECONCILED_MEASURES]).collect()}
    rebuilt = {}
    for r in team_rows(matches).collect():
        k = (r["competition_id"], r["season"], r["team_name"])
        t = rebuilt.setdefault(k, [0, 0, 0, 0, 0])
        for i, v in enumerate((1, r["goals_for"], r["goals_against"], r["fouls_for"],
                               r["yellow_cards_for"] + r["red_cards_for"])):
            t[i] += v
    expected = []
    for k in set(provider) | set(rebuilt):
        for i, m in enumerate(T.RECONCILED_MEASURES):
            pv = provider[k][i] if k in provider else None
            mv = rebuilt[k][i] if k in rebuilt else None
            expected.append((*k, m, pv, mv, None if pv is None or mv is None else pv - mv))
    from tests.compare import normalize

    assert spark_rows(T.team_stats_reconciliation(teams, matches)) == normalize(expected)


def test_refresh_after_cleanse_job_publishes_the_snapshot(spark, data_root):
    from touchline import jobs

    d = os.path.join(data_root, "sf0.001")
    jobs.cleanse_matches(spark, d)
    report = {r["table_name"]: r["row_count"] for r in jobs.refresh_lakehouse(spark, d).collect()}
    assert report["matches"] == jobs.cleanse_matches(spark, d).count()
