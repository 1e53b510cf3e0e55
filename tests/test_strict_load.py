"""The strict match load on made-up files, each with one kind of fault."""

import datetime as dt

import pytest

from touchline.plans import strict_load as S
from touchline.sources.catalog import Lakehouse
from touchline.sources.raw import MATCH_PROVIDER_COLUMNS

GOOD = {c: "1" for c in S.WHOLE_NUMBERS} | {
    "date_gmt": "Aug 10 2018 - 7:00pm", "home_team_name": "North ", "away_team_name": "South", "home_team_goal_timings": "3,45'2",
    "away_team_goal_timings": None, "status": "suspended", "team_a_xg": "n/a"}


def line(file, number, **changed):
    values = GOOD | changed
    return (5, "2018/2019", file, number, dt.datetime(2018, 8, 12), *(values.get(c) for c in MATCH_PROVIDER_COLUMNS))


def raw(spark, rows):
    schema = ("competition_id long, season string, source_file string, line_no long, ingested_at timestamp, "
              + ", ".join(f"{c} string" for c in MATCH_PROVIDER_COLUMNS))
    return spark.createDataFrame(rows, schema)


def test_one_fault_rejects_the_whole_file(spark, tmp_path):
    rows = [
        line("good", 1), line("good", 2, attendance=" +300 ", home_team_fouls="-1", away_team_goal_timings=""), line("good", 2, attendance=" +300 ", home_team_fouls="-1", away_team_goal_timings=""),
        line("late fault", 1), line("late fault", 3, away_team_possession="N/A"), line("late fault", 2, home_team_fouls="1O", game_week="1"),
        line("two faults", 1, away_team_fouls=None, attendance="1.0"),
        line("header", 0, **{c: c for c in MATCH_PROVIDER_COLUMNS}), line("header", 1),
        line("missing", 1, home_team_shots=None), line("blank", 1, total_goal_count=" "),
        line("kick-off", 1, date_gmt="TBC"), line("timings", 1, home_team_goal_timings="3,x"),
        line("too large", 1, attendance="9" * 30)]
    lake = Lakehouse(spark, cleansed="strict", root=str(tmp_path))
    reports = {r.source_file: tuple(r)[1:] for r in S.strict_match_load(lake, raw(spark, rows).repartition(4)).collect()}
    assert reports == {
        "good": (2, True, None, None, None),
        "late fault": (3, False, 2, "home_team_fouls", "1O"),
        "two faults": (1, False, 1, "attendance", "1.0"),
        "header": (2, False, 0, "date_gmt", "date_gmt"),
        "missing": (1, False, 1, "home_team_shots", None),
        "blank": (1, False, 1, "total_goal_count", " "),
        "kick-off": (1, False, 1, "date_gmt", "TBC"),
        "timings": (1, False, 1, "home_team_goal_timings", "3,x"),
        "too large": (1, False, 1, "attendance", "9" * 30)}
    stored = lake.read("strict", "typed_match_rows")
    assert stored.columns == S.DECLARED
    assert dict(stored.dtypes)["attendance"] == "bigint" and dict(stored.dtypes)["home_team_goal_timings"] == "array<bigint>"
    assert sorted((r.source_file, r.line_no, r.date_gmt, r.attendance, r.home_team_fouls, r.home_team_goal_timings, r.away_team_goal_timings)
                  for r in stored.collect()) == [
        ("good", 1, dt.datetime(2018, 8, 10, 19), 1, 1, [3, 45], []), ("good", 2, dt.datetime(2018, 8, 10, 19), 300, -1, [3, 45], [])]


def test_rows_that_do_not_conform_cannot_be_typed(spark):
    with pytest.raises(Exception, match="cannot convert 1O"):
        S.typed_rows(raw(spark, [line("bad", 1, home_team_fouls="1O")])).collect()


def test_no_files(spark, tmp_path):
    lake = Lakehouse(spark, cleansed="strict_none", root=str(tmp_path))
    assert S.strict_match_load(lake, raw(spark, [])).collect() == []
    assert lake.read("strict_none", "typed_match_rows").count() == 0
