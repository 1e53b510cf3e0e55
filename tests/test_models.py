"""Ratings, fitted models and approximations checked against brute force, exact values and baselines."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.plans import cleanse as C
from touchline.plans import models as MO
from touchline.plans import players as PL
from touchline.sources import raw as R


@pytest.fixture(scope="module")
def small_matches(spark, data_root):
    raw = R.read_raw(spark, os.path.join(data_root, "sf0.001"), R.MATCHES)
    return C.cleansed_view(C.cleanse_matches(raw)).cache()


@pytest.fixture(scope="module")
def matches_with_odds(spark, data_root):
    raw = R.read_raw(spark, os.path.join(data_root, "sf0.01"), R.MATCHES)
    return C.cleanse_matches(raw, MO.ODDS_COLUMNS).cache()


def test_elo_matches_a_plain_loop(small_matches):
    rows = small_matches.select("competition_id", "date_gmt", "game_week", "home_team_name", "away_team_name",
                                "home_team_goal_count", "away_team_goal_count").collect()
    rows.sort(key=lambda r: (r[0], r[1], r[2], r[3], r[4]))
    rating, played = defaultdict(lambda: 1500.0), Counter()
    for comp, _, _, h, a, hg, ag in rows:
        eh = 1 / (1 + 10 ** ((rating[(comp, a)] - rating[(comp, h)]) / 400))
        sh = 1.0 if hg > ag else 0.5 if hg == ag else 0.0
        rating[(comp, h)] += 20 * (sh - eh)
        rating[(comp, a)] += 20 * ((1 - sh) - (1 - eh))
        played[(comp, h)] += 1
        played[(comp, a)] += 1
    got = {(r[0], r[1]): (r[2], r[3]) for r in MO.elo_ratings(small_matches).collect()}
    assert set(got) == set(rating)
    for key, (value, n) in got.items():
        assert value == pytest.approx(rating[key], abs=1e-9) and n == played[key]
    per_comp = defaultdict(list)
    for (comp, _), (value, _) in got.items():
        per_comp[comp].append(value)
    assert all(sum(v) == pytest.approx(1500 * len(v), abs=1e-6) for v in per_comp.values())


def _fit_by_coordinate_ascent(games):
    """Independent fit of the same Poisson model by cyclic exact coordinate updates on match rows."""
    teams = sorted({g[0] for g in games} | {g[1] for g in games})
    att, dfc = dict.fromkeys(teams, 0.0), dict.fromkeys(teams, 0.0)
    mu, home = 0.0, 0.0
    for _ in range(20000):
        old = (mu, home, dict(att), dict(dfc))
        for t in teams:
            num = sum(hg for h, a, hg, ag in games if h == t) + sum(ag for h, a, hg, ag in games if a == t)
            den = sum(math.exp(mu + home - dfc[a]) for h, a, hg, ag in games if h == t) + \
                sum(math.exp(mu - dfc[h]) for h, a, hg, ag in games if a == t)
            att[t] = math.log(num / den)
        for t in teams:
            num = sum(ag for h, a, hg, ag in games if h == t) + sum(hg for h, a, hg, ag in games if a == t)
            den = sum(math.exp(mu + att[a]) for h, a, hg, ag in games if h == t) + \
                sum(math.exp(mu + home + att[h]) for h, a, hg, ag in games if a == t)
            dfc[t] = -math.log(num / den)
        shift_a, shift_d = np.mean(list(att.values())), np.mean(list(dfc.values()))
        att = {t: v - shift_a for t, v in att.items()}
        dfc = {t: v - shift_d for t, v in dfc.items()}
        mu += shift_a - shift_d
        hg_total = sum(g[2] for g in games)
        home = math.log(hg_total / sum(math.exp(mu + att[h] - dfc[a]) for h, a, _, _ in games))
        total = sum(g[2] + g[3] for g in games)
        mu += math.log(total / sum(math.exp(mu + home + att[h] - dfc[a]) + math.exp(mu + att[a] - dfc[h])
                                   for h, a, _, _ in games))
        change = max(abs(mu - old[0]), abs(home - old[1]), *[abs(att[t] - old[2][t]) for t in teams],
                     *[abs(dfc[t] - old[3][t]) for t in teams])
        if change < 1e-11:
            break
    return mu, home, att, dfc


def test_strength_model_agrees_with_an_independent_fit(small_matches):
    fitted = MO.team_strength_model(small_matches).collect()
    scopes = defaultdict(dict)
    for r in fitted:
        scopes[(r["competition_id"], r["season"])][r["team_name"]] = r
    checked = 0
    for (comp, season), teams in sorted(scopes.items()):
        if any(v["attack"] is None or math.isnan(v["attack"]) for v in teams.values()) or checked >= 2:
            continue
        games = [(r[0], r[1], r[2], r[3]) for r in small_matches.where(
            (F.col("competition_id") == comp) & (F.col("season") == season)).select(
            "home_team_name", "away_team_name", "home_team_goal_count", "away_team_goal_count").collect()]
        mu, home, att, dfc = _fit_by_coordinate_ascent(games)
        any_row = next(iter(teams.values()))
        assert any_row["mu"] == pytest.approx(mu, abs=1e-3) and any_row["home"] == pytest.approx(home, abs=1e-3)
        for t, r in teams.items():
            assert r["attack"] == pytest.approx(att[t], abs=1e-3)
            assert r["defence"] == pytest.approx(dfc[t], abs=1e-3)
        assert sum(r["attack"] for r in teams.values()) == pytest.approx(0.0, abs=1e-9)
        checked += 1
    assert checked > 0


def test_result_predictor_beats_training_frequencies(matches_with_odds):
    preds = MO.result_predictor(matches_with_odds).toPandas()
    m = C.cleansed_view(matches_with_odds)
    test = m.where(F.col("season").isin(*MO.TEST_SEASONS)).toPandas()
    train = m.where(F.col("season") < min(MO.TEST_SEASONS)).toPandas()
    assert len(preds) == len(test)
    total = preds[["p_home", "p_draw", "p_away"]].sum(axis=1)
    assert ((total - 1).abs() < 1e-6).all()
    assert ((preds[["p_home", "p_draw", "p_away"]] > 0) & (preds[["p_home", "p_draw", "p_away"]] < 1)).all().all()

    def outcome(df):
        return np.where(df.home_team_goal_count > df.away_team_goal_count, 0,
                        np.where(df.home_team_goal_count == df.away_team_goal_count, 1, 2))

    base = np.bincount(outcome(train), minlength=3) / len(train)
    joined = preds.merge(test, on=["competition_id", "season", "home_team_name", "away_team_name"])
    y = outcome(joined)
    p = joined[["p_home", "p_draw", "p_away"]].to_numpy()
    model_loss = -np.mean(np.log(p[np.arange(len(y)), y]))
    base_loss = -np.mean(np.log(base[y]))
    assert model_loss < base_loss


def test_attendance_forecast_beats_team_means(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m = C.cleansed_view(C.cleanse_matches(R.read_raw(spark, d, R.MATCHES)))
    preds = MO.attendance_forecast(m, R.read_competitions(spark, d)).toPandas()
    test = m.where(F.col("season").isin(*MO.TEST_SEASONS)).toPandas()
    train = m.where((F.col("season") < min(MO.TEST_SEASONS)) & F.col("attendance").isNotNull()).toPandas()
    assert len(preds) == len(test) and (preds.predicted_attendance >= 0).all()
    team_mean = train.groupby(["competition_id", "home_team_name"]).attendance.mean()
    comp_mean = train.groupby("competition_id").attendance.mean()
    scored = test[test.attendance.notna()].merge(preds, on=["competition_id", "season", "home_team_name",
                                                             "away_team_name"])

    def baseline(r):
        key = (r.competition_id, r.home_team_name)
        return team_mean[key] if key in team_mean.index else comp_mean.get(r.competition_id, train.attendance.mean())

    base = scored.apply(baseline, axis=1)
    assert (scored.predicted_attendance - scored.attendance).abs().mean() < (base - scored.attendance).abs().mean()


def test_approximate_quantiles_are_within_rank_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    m = C.cleansed_view(C.cleanse_matches(R.read_raw(spark, d, R.MATCHES)))
    got = {(r[0], r[1]): r for r in MO.approx_attendance_quantiles(m).collect()}
    values = defaultdict(list)
    for r in m.where(F.col("attendance").isNotNull()).select("competition_id", "season", "attendance").collect():
        values[(r[0], r[1])].append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["matches"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks)


def test_approximate_distinct_players_within_two_percent(spark, data_root):
    raw = R.read_raw(spark, os.path.join(data_root, "sf0.01"), R.PLAYERS)
    got = {(r[0], r[1]): r[2] for r in PL.approx_distinct_players(raw).collect()}
    players = raw.select("competition_id", "season", F.trim("full_name").alias("n"), "birthday_gmt").where(
        F.col("n").isNotNull() & F.col("birthday_gmt").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in players.groupBy("competition_id", "season").agg(
        F.countDistinct("n", "birthday_gmt")).collect()}
    exact[(None, None)] = players.select("n", "birthday_gmt").distinct().count()
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_teams_without_common_opponents_are_fitted_apart(spark):
    """Made-up results of two groups that never meet, and of a third in which one team never scores."""
    results = {("A", "B"): (2, 1), ("B", "A"): (1, 1), ("B", "C"): (3, 1), ("C", "B"): (1, 2), ("A", "C"): (2, 2), ("C", "A"): (0, 1)}
    rows = [(500, "s", g + h, g + a, hg + (g == "y"), ag) for g in "xy" for (h, a), (hg, ag) in results.items()]
    rows += [(500, "s", "z" + h, "z" + a, hg * (h != "C"), ag * (a != "C")) for (h, a), (hg, ag) in results.items()]
    matches = spark.createDataFrame(rows, "competition_id long, season string, home_team_name string, away_team_name string, "
                                          "home_team_goal_count long, away_team_goal_count long")
    found = {r.team_name: r for r in MO.team_strength_model(matches).collect()}
    assert len(found) == 9
    for group in "xy":
        games = [(h, a, hg, ag) for _, _, h, a, hg, ag in rows if h[0] == group]
        mu, home, attack, defence = _fit_by_coordinate_ascent(games)
        for team in (group + t for t in "ABC"):
            r = found[team]
            assert (r.mu, r.home, r.attack, r.defence) == pytest.approx((mu, home, attack[team], defence[team]), abs=1e-3)
    assert all(found["z" + t][c] is None for t in "ABC" for c in ("mu", "home", "attack", "defence"))
