"""Four hand-checked matches through cleansing and every mart product.

The raw rows are made up for the test.  Besides the four matches they hold an exact repeat, a
later correction that must win, a stray header line and rows that fail validation.
"""

import datetime as dt

import pytest

from touchline.plans import cleanse as C
from touchline.plans import marts as M
from touchline.plans import team_analytics as TA
from touchline.sources.raw import MATCH_PROVIDER_COLUMNS

UTC = dt.timezone.utc


def raw_row(line_no, source="gw.csv", ingested=dt.datetime(2018, 9, 1, tzinfo=UTC), **values):
    row = {c: None for c in MATCH_PROVIDER_COLUMNS}
    row.update({"status": "complete", "date_gmt": "Aug 10 2018 - 7:00pm", "total_goal_count": None})
    row.update({k: (None if v is None else str(v)) for k, v in values.items()})
    return {"competition_id": 1, "season": "2018/2019", "source_file": source, "line_no": line_no,
            "ingested_at": ingested, **row}


def match(line_no, week, home, away, ref, goals, ht, yellow, red, fouls, shots, on_target, **extra):
    vals = dict(
        game_week=week, home_team_name=home, away_team_name=away, referee=ref,
        home_team_goal_count=goals[0], away_team_goal_count=goals[1], total_goal_count=sum(goals),
        total_goals_at_half_time=sum(ht), home_team_goal_count_half_time=ht[0], away_team_goal_count_half_time=ht[1],
        home_team_yellow_cards=yellow[0], away_team_yellow_cards=yellow[1],
        home_team_red_cards=red[0], away_team_red_cards=red[1],
        home_team_first_half_cards=0, home_team_second_half_cards=yellow[0] + red[0],
        away_team_first_half_cards=0, away_team_second_half_cards=yellow[1] + red[1],
        home_team_fouls=fouls[0], away_team_fouls=fouls[1], home_team_shots=shots[0], away_team_shots=shots[1],
        home_team_shots_on_target=on_target[0], away_team_shots_on_target=on_target[1],
        stadium_name=f"{home} Park ({home} City)",
    )
    vals.update(extra)
    return raw_row(line_no, **vals)


GOLDEN = [
    match(1, 1, "AZ Town", "Alder", "R1", (2, 1), (1, 0), (1, 2), (0, 0), (10, 12), (8, 40), (5, 3),
          home_team_goal_timings="12,80", away_team_goal_timings="90'3"),
    match(2, 1, "Birch", "Cedar", "R1", (0, 0), (0, 0), (3, 1), (1, 0), (14, 9), (0, 6), (0, 0)),
    match(3, 2, "Alder", "Birch", "R2", (1, 3), (1, 3), (2, 0), (0, 0), (6, 8), (8, 8), (3, 7)),
    match(4, 3, "Alder ", "AZ Town", "R1", (2, 2), (2, 0), (1, 3), (0, 0), (8, 12), (10, 16), (4, 2)),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = list(GOLDEN)
    rows.append(dict(GOLDEN[1]))  # the same file landed twice
    # an earlier delivery of match 3 with other fouls: the later golden row must win
    early = dict(GOLDEN[2])
    early.update(source_file="early.csv", ingested_at=dt.datetime(2018, 8, 20, tzinfo=UTC), home_team_fouls="99")
    rows.append(early)
    # a later, invalid correction of match 4 must not replace it
    rows.append({**GOLDEN[3], "source_file": "late.csv", "ingested_at": dt.datetime(2018, 10, 1, tzinfo=UTC),
                 "home_team_fouls": "1O"})
    rows.append(raw_row(0, **{c: c for c in MATCH_PROVIDER_COLUMNS}))
    rows.append(match(7, 4, "X", "Y", "R3", (1, 0), (0, 0), (0, 0), (0, 0), (1, 1), (1, 1), (1, 1), status="suspended"))
    rows.append(match(8, 4, "X", "Y", "R3", (1, 0), (0, 0), (0, 0), (0, 0), (1, 1), (1, 1), (1, 1), date_gmt="TBC"))
    rows.append(match(9, 4, " ", "Y", "R3", (1, 0), (0, 0), (0, 0), (0, 0), (1, 1), (1, 1), (1, 1)))
    rows.append(match(10, 4, "X", "Y", "R3", (1, 0), (0, 0), (0, 0), (0, 0), (1, 1), (1, 1), (1, 1),
                      home_team_goal_timings="x1"))
    return spark.createDataFrame(rows)


@pytest.fixture(scope="module")
def matches(raw):
    return C.cleansed_view(C.cleanse_matches(raw)).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleansing_keeps_latest_valid_delivery(matches):
    assert matches.count() == 4
    m3 = matches.where("home_team_name = 'Alder' AND away_team_name = 'Birch'").first()
    assert m3["home_team_fouls"] == 6
    m4 = matches.where("away_team_name = 'AZ Town'").first()
    assert m4["home_team_name"] == "Alder" and m4["home_team_fouls"] == 8
    m1 = matches.where("home_team_name = 'AZ Town'").first()
    assert m1["home_team_goal_timings"] == [12, 80] and m1["away_team_goal_timings"] == [90]
    assert (m1["stadium_name"], m1["location"]) == ("AZ Town Park", "AZ Town City")
    assert (m1["year"], m1["month"], m1["day"], m1["hour"]) == (2018, 8, 10, 19)


def test_quarantine_reasons(raw):
    q = C.quarantine(C.validate(raw))
    assert rows(q, "source_file", "line_no", "reason") == [
        ("gw.csv", 0, "header_line"), ("gw.csv", 7, "not_complete"), ("gw.csv", 8, "bad_kickoff"),
        ("gw.csv", 9, "missing_team"), ("gw.csv", 10, "bad_timings"), ("late.csv", 4, "bad_number"),
    ]


def test_match_level_products(matches):
    assert rows(M.match_winner(matches), "home_team_name", "winner") == [
        ("AZ Town", "AZ Town"), ("Alder", "Birch"), ("Alder", "Draw"), ("Birch", "Draw")]
    assert rows(M.second_half_goals(matches), "home_team_name", "away_team_name", "home_team_second_half_goals",
                "away_team_second_half_goals") == [
        ("AZ Town", "Alder", 2, 3), ("Alder", "AZ Town", 2, 4), ("Alder", "Birch", 3, 1), ("Birch", "Cedar", 0, 0)]
    labels = {r["home_team_name"] + "-" + r["away_team_name"]: (r[4], r[5])
              for r in M.half_proficiency(matches).collect()}
    assert labels["AZ Town-Alder"] == ("More Goals in Second Half", "More Goals in Second Half")
    assert labels["Birch-Cedar"] == ("Equal Halves", "Equal Halves")
    assert labels["Alder-Birch"] == ("More Goals in Second Half", "More Goals in First Half")
    assert labels["Alder-AZ Town"] == ("Equal Halves", "More Goals in Second Half")
    shooting = {r["home_team_name"] + "-" + r["away_team_name"]: tuple(r)[5:] for r in M.dim_shooting(matches).collect()}
    assert shooting["AZ Town-Alder"] == (0.62, 0.07, 0.25, 0.03)
    assert shooting["Birch-Cedar"] == (0.0, 0.0, 0.0, 0.0)
    assert shooting["Alder-Birch"] == (0.38, 0.88, 0.12, 0.38)
    assert shooting["Alder-AZ Town"] == (0.4, 0.12, 0.2, 0.12)
    assert rows(M.match_card_totals(matches), "home_team_name", "away_team_name", "total_cards") == [
        ("AZ Town", "Alder", 3), ("Alder", "AZ Town", 4), ("Alder", "Birch", 2), ("Birch", "Cedar", 5)]


def test_team_marts(matches):
    assert rows(M.team_cards_by_venue(matches), "venue", "team_name", "total_cards") == [
        ("away", "AZ Town", 3), ("away", "Alder", 2), ("away", "Birch", 0), ("away", "Cedar", 1),
        ("home", "AZ Town", 1), ("home", "Alder", 3), ("home", "Birch", 4)]
    assert rows(M.card_extremes(matches), "max_cards_team", "max_cards_value", "min_cards_team", "min_cards_value") == [
        ("Birch", 4, "Birch", 0)]
    assert rows(M.dim_goals(matches), "team_ID", "team_name", "home_goals", "away_goals", "total_goals") == [
        (1, "AZ Town", 2, 2, 4), (2, "Alder", 3, 1, 4), (3, "Birch", 0, 3, 3)]
    fouls = M.fouls_leaderboard_order(M.dim_fouls(matches)).collect()
    assert [(r["foul_ID"], r["team_name"], r["fouls_at_home"], r["fouls_away"], r["total_fouls"]) for r in fouls] == [
        (2, "Alder", 14, 12, 26), (1, "AZ Town", 10, 12, 22), (3, "Birch", 14, 8, 22)]
    assert rows(M.foul_extremes(matches), "venue", "max_team", "max_fouls", "min_team", "min_fouls") == [
        ("away", "AZ Town", 12, "Birch", 8), ("home", "Alder", 14, "AZ Town", 10)]
    assert rows(M.dim_referee(matches), "gw_ref_cards_id", "referee", "game_week", "total_cards",
                "total_yellow_cards", "total_red_cards") == [
        (1, "R2", 2, 2, 2, 0), (2, "R1", 3, 4, 4, 0), (3, "R1", 1, 8, 7, 1)]


def test_season_card_extremes_add_both_venues(matches):
    assert rows(TA.season_card_extremes(matches), "max_cards_team", "max_cards_value", "min_cards_team",
                "min_cards_value") == [("Alder", 5, "Cedar", 1)]


def test_league_table(matches):
    assert rows(TA.league_table(matches), "position", "team_name", "points", "goal_difference") == [
        (1, "Birch", 4, 2), (2, "AZ Town", 4, 1), (3, "Cedar", 1, 0), (4, "Alder", 1, -3)]


def test_corrected_modes(matches):
    assert rows(M.second_half_goals(matches, corrected=True), "home_team_name", "away_team_name",
                "home_team_second_half_goals", "away_team_second_half_goals") == [
        ("AZ Town", "Alder", 1, 1), ("Alder", "AZ Town", 0, 2), ("Alder", "Birch", 0, 0), ("Birch", "Cedar", 0, 0)]
    assert rows(M.card_extremes(matches, corrected=True), "max_cards_team", "max_cards_value", "min_cards_team",
                "min_cards_value") == [("Alder", 5, "Cedar", 1)]


def test_shooting_preview_numbers_the_first_matches(raw):
    rows = M.shooting_preview(C.cleansed_view(C.cleanse_matches(raw)), 3).orderBy("row_no").collect()
    assert [(r.row_no, r.home_team_name, r.home_shot_accuracy) for r in rows] == [
        (1, "AZ Town", 0.62), (2, "Alder", 0.4), (3, "Alder", 0.38)]
