"""Corrections of matches and club spells of players, on made-up rows and by laws over the given tables."""

import datetime as dt
import os
from collections import defaultdict

from tests.test_golden import match
from touchline import jobs
from touchline.plans import changes as CH
from touchline.plans import cleanse as C
from touchline.plans import models as MO
from touchline.plans import team_analytics as TA

UTC = dt.timezone.utc


def delivered(line_no, day, source="gw.csv", **changed):
    row = match(line_no, 1, "AZ Town", "Alder", "R1", (2, 1), (1, 0), (1, 2), (0, 0), (10, 12), (8, 40), (5, 3), **changed)
    return {**row, "ingested_at": dt.datetime(2018, 9, day, tzinfo=UTC), "source_file": source}


def test_each_delivery_is_compared_with_the_one_before(spark):
    rows = [
        delivered(1, 1, attendance="100"), delivered(1, 1, attendance="100"),
        delivered(1, 5, "c1.csv", attendance=" 100 ", referee="r1", home_team_name="AZ Town ", team_a_xg=""),
        delivered(2, 9, "c2.csv", attendance=None, referee="r1", home_team_fouls="11"),
        delivered(3, 7, "bad.csv", attendance="5", status="suspended"),
        match(9, 1, "Birch", "Cedar", "R1", (0, 0), (0, 0), (3, 1), (1, 0), (14, 9), (0, 6), (0, 0))]
    raw = spark.createDataFrame(rows, "competition_id long, season string, source_file string, line_no long, ingested_at timestamp, "
                                + ", ".join(f"{c} string" for c in CH.MATCH_PROVIDER_COLUMNS))
    found = {(r.source_file, r.line_no, r.column_name, r.old_value, r.new_value) for r in CH.match_change_log(raw).collect()}
    assert found == {("c1.csv", 1, "referee", "R1", "r1"), ("c2.csv", 2, "attendance", "100", None), ("c2.csv", 2, "home_team_fouls", "10", "11")}


def test_changes_lead_from_the_first_delivery_to_the_kept_one(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    key = ("competition_id", "season", "home_team_name", "away_team_name")
    raw = spark.read.parquet(os.path.join(folder, "match_stats_raw.parquet"))
    changes = defaultdict(list)
    for r in jobs.match_change_log(spark, folder).collect():
        changes[tuple(r[k] for k in key)].append(r)
    assert changes
    deliveries = defaultdict(dict)
    for r in C.validate(raw).where("reason is null").collect():
        deliveries[r.competition_id, r.season, r.home_key, r.away_key][r.ingested_at, r.source_file, r.line_no] = r
    for match_key, found in deliveries.items():
        order = sorted(found)
        text = {c: (found[order[0]][c] or "").strip(" ") or None for c in CH.COMPARED}
        for change in sorted(changes.pop(match_key, []), key=lambda r: (r.ingested_at, r.source_file, r.line_no)):
            assert text[change.column_name] == change.old_value != change.new_value
            text[change.column_name] = change.new_value
        assert text == {c: (found[order[-1]][c] or "").strip(" ") or None for c in CH.COMPARED}
    assert not changes


def test_a_return_begins_a_new_spell(spark):
    born = "1990-01-01"
    rows = [("Ann", born, 1, "Town", f"{y}/{y + 1}") for y in (2014, 2015, 2015, 2018, 2019, 2020)]
    rows += [(" Ann ", born, 1, "Town ", "2016/2017"), ("Ann", born, 2, "Town", "2016/2017"), ("Ann", "1991-01-01", 1, "Town", "2017/2018"),
             ("Ann", born, 1, "town", "2015/2016"), ("Ann", born, 1, " ", "2017/2018"), ("Ann", None, 1, "Town", "2017/2018"),
             ("Ann", born, 1, "Town", "2017"), ("Ann", born, 1, "Town", None)]
    raw = spark.createDataFrame(rows, "full_name string, birthday_gmt string, competition_id long, current_club string, season string")
    assert sorted(tuple(r) for r in CH.player_club_spells(raw).collect()) == [
        ("Ann", born, 1, "Town", "2014/2015", "2016/2017", 3), ("Ann", born, 1, "Town", "2018/2019", "2020/2021", 3),
        ("Ann", born, 1, "town", "2015/2016", "2015/2016", 1), ("Ann", born, 2, "Town", "2016/2017", "2016/2017", 1),
        ("Ann", "1991-01-01", 1, "Town", "2017/2018", "2017/2018", 1)]


def test_every_listed_season_lies_in_one_spell(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    listed = set()
    for r in spark.read.parquet(os.path.join(folder, "player_stats_raw.parquet")).collect():
        if r.birthday_gmt and r.season and (r.current_club or "").strip(" "):
            listed.add((r.full_name.strip(" "), r.birthday_gmt, r.competition_id, r.current_club.strip(" "), int(r.season[:4])))
    covered = []
    for r in jobs.player_club_spells(spark, folder).collect():
        who = (r.full_name, r.birthday_gmt, r.competition_id, r.club)
        first, last = int(r.first_season[:4]), int(r.last_season[:4])
        assert r.seasons == last - first + 1 and {(*who, first - 1), (*who, last + 1)}.isdisjoint(listed)
        covered += [(*who, y) for y in range(first, last + 1)]
    assert sorted(covered) == sorted(listed)


def test_crowds_behind_closed_doors(spark):
    """Made-up seasons in which one host never had a spectator."""
    rows = [(1, s, a, "h0", f"a{i}", 0) for i in range(3) for s, a in (("2020/2021", 1), ("2022/2023", 2))]
    rows += [(1, s, a, "h1", f"a{i}", 100 * i) for i in range(3) for s, a in (("2020/2021", 1), ("2022/2023", 2))]
    matches = spark.createDataFrame(rows, "competition_id long, season string, game_week long, home_team_name string, away_team_name string, attendance long")
    uplift = {(r.team_a, r.team_b): r.uplift for r in TA.rivalry_attendance_uplift(matches).where("season = '2020/2021'").collect()}
    assert uplift["a0", "h0"] is None and uplift["a2", "h1"] == 1.0
    register = spark.createDataFrame([(1, 2)], "competition_id long, tier int")
    forecast = {r.home_team_name: r.predicted_attendance for r in MO.attendance_forecast(matches, register).collect()}
    assert forecast["h0"] == 0 and forecast["h1"] > 0
