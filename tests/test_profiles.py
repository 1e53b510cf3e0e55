"""Profiling and schema reports against brute-force pandas computations over the same tables."""

import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from touchline import jobs
from touchline.operators.schema import normalize_player_name, sanitize_match_name
from touchline.sources import raw as R


@pytest.fixture(scope="module")
def data_dir(data_root):
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


def frame(data_dir, name) -> pd.DataFrame:
    return pq.read_table(R.table_path(data_dir, name)).to_pandas()


def brute_type(values: pd.Series) -> str:
    texts = [None if v is None else str(v).strip() for v in values]
    present = [t for t in texts if t not in (None, "")]
    if len(present) == len(texts) and all(re.fullmatch(r"[+-]?[0-9]+", t) for t in present):
        return "bigint"
    if all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t) for t in present):
        return "double"
    return "string"


def test_infer_column_types_brute_force(spark, data_dir):
    got = {(r[0], r[1]): r[2] for r in jobs.infer_column_types(spark, data_dir).collect()}
    expected = {}
    for name in (R.PLAYERS, R.TEAMS):
        pdf = frame(data_dir, name)
        schema = pq.read_schema(R.table_path(data_dir, name))
        for field in schema:
            if str(field.type) == "string":
                col = normalize_player_name(field.name) if name == R.PLAYERS else field.name
                expected[(name, col)] = brute_type(pdf[field.name])
    assert got == expected


def test_column_profile_and_null_reports_brute_force(spark, data_dir):
    profile = {(r[0], r[1]): (r[3], r[4]) for r in jobs.column_profile(spark, data_dir).collect()}
    with_nulls = {(r[0], r[1]): r[2] for r in jobs.columns_with_nulls(spark, data_dir).collect()}
    totals = {r[0]: r[1] for r in jobs.total_nulls(spark, data_dir).collect()}
    for name in R.RAW_TABLES:
        pdf = frame(data_dir, name)
        nulls = pdf.isna().sum()
        assert totals[name] == int(nulls.sum())
        for col in pdf.columns:
            assert profile[(name, col)] == (len(pdf), int(len(pdf) - nulls[col]))
            assert with_nulls.get((name, col), 0) == int(nulls[col])
    players = frame(data_dir, R.PLAYERS)
    counts = players.notna().sum()
    below = {r[0]: (r[1], r[2]) for r in jobs.columns_below_max(spark, data_dir).collect()}
    assert below == {c: (int(n), int(counts.max())) for c, n in counts.items() if n < counts.max()}


def test_clean_column_names_cover_both_tables(spark, data_dir):
    got = {(r[0], r[1]): r[2] for r in jobs.clean_column_names(spark, data_dir).collect()}
    expected = {("match_stats_raw", c): sanitize_match_name(c) for c in frame(data_dir, R.MATCHES).columns}
    expected.update({("player_stats_raw", c): normalize_player_name(c) for c in frame(data_dir, R.PLAYERS).columns})
    assert got == expected


def test_cleanse_players_types_follow_inference(spark, data_dir):
    out = jobs.cleanse_players(spark, data_dir)
    inferred = {r[1]: r[2] for r in jobs.infer_column_types(spark, data_dir).collect() if r[0] == R.PLAYERS}
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert all(types[c] == t for c, t in inferred.items())
    pdf = frame(data_dir, R.PLAYERS)
    assert out.count() == len(pdf.drop_duplicates(["source_file", "line_no"]))


def test_cleanse_teams_keeps_latest_delivery(spark, data_dir):
    pdf = frame(data_dir, R.TEAMS)
    pdf["key"] = pdf["common_name"].str.strip().replace("", None)
    pdf = pdf.sort_values(["ingested_at", "source_file", "line_no"])
    latest = pdf.groupby(["competition_id", "season", "key"], dropna=False).tail(1)

    def as_long(v):
        v = None if v is None else str(v).strip()
        return int(v) if v is not None and re.fullmatch(r"-?[0-9]+", v) else None

    expected = sorted((r.competition_id, r.season, r.key, as_long(r.goals_scored), as_long(r.fouls))
                      for r in latest.itertuples())
    got = sorted((r[0], r[1], r[2], r[3], r[4]) for r in jobs.cleanse_teams(spark, data_dir).select(
        "competition_id", "season", "common_name", "goals_scored", "fouls").collect())
    assert got == expected
