"""Ratings, fitted models, forecasts and approximate statistics over the cleansed matches.

- ``elo_ratings`` is a recurrence: each match's update depends on every earlier match between
  connected teams.  Matches are hash-partitioned by (competition, connected group of teams) and
  sorted within partitions, and a ``mapInPandas`` pass streams them in kick-off order keeping only
  a rating per team, so memory is O(teams), never O(matches).  Groups run in parallel.
- ``team_strength_model`` reduces each season to per-fixture sufficient statistics in Spark (goal
  sums and match counts per home/away pair) and fits the Poisson model per linked group of teams with
  Newton's method in ``applyInPandas``; the fit sees one row per fixture pair, not raw rows.
- ``result_predictor`` trains Spark ML's multinomial logistic regression on pre-match features.
- ``attendance_forecast`` predicts crowds from earlier seasons with medians computed by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.operators.relational import connected_groups, few_links, safe_ratio

SCOPE = ["competition_id", "season"]
TEST_SEASONS = ("2022/2023", "2023/2024")

ELO_SCHEMA = "competition_id long, team_name string, rating double, matches long"


def _elo_pass(k: float, start: float):
    def run(batches):
        ratings: dict[tuple, float] = {}
        played: dict[tuple, int] = {}
        for pdf in batches:
            comp = pdf["competition_id"].to_numpy()
            home = pdf["home_team_name"].to_numpy()
            away = pdf["away_team_name"].to_numpy()
            hg = pdf["home_team_goal_count"].to_numpy()
            ag = pdf["away_team_goal_count"].to_numpy()
            for i in range(len(pdf)):
                h, a = (comp[i], home[i]), (comp[i], away[i])
                rh, ra = ratings.get(h, start), ratings.get(a, start)
                eh = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
                sh = 1.0 if hg[i] > ag[i] else (0.5 if hg[i] == ag[i] else 0.0)
                ratings[h] = rh + k * (sh - eh)
                ratings[a] = ra + k * ((1.0 - sh) - (1.0 - eh))
                played[h] = played.get(h, 0) + 1
                played[a] = played.get(a, 0) + 1
        if ratings:
            keys = list(ratings)
            yield pd.DataFrame({
                "competition_id": [c for c, _ in keys], "team_name": [t for _, t in keys],
                "rating": [ratings[key] for key in keys], "matches": [played[key] for key in keys],
            })

    return run


def elo_ratings(matches: DataFrame, k: float = 20.0, start: float = 1500.0) -> DataFrame:
    """Elo rating of every team after its last match, carried across the seasons of its competition.

    Matches are taken per competition in order of kick-off, game week, home and away name.  Teams
    only exchange rating points with opponents they meet, so each connected group of teams (a
    league, or one of the many fixed groups of an open league) is rated independently: the
    recurrence runs per (competition, group), and a competition made of many groups spreads over
    many tasks instead of one.
    """
    cols = ["competition_id", "date_gmt", "game_week", "home_team_name", "away_team_name",
            "home_team_goal_count", "away_team_goal_count"]
    m = matches.select(*cols)
    groups = connected_groups(
        m.select("competition_id", F.col("home_team_name").alias("a"), F.col("away_team_name").alias("b")),
        ["competition_id"],
    )
    grouped = m.join(groups.select("competition_id", F.col("node").alias("home_team_name"), "group"),
                     ["competition_id", "home_team_name"])
    ordered = (
        grouped.repartition("competition_id", "group")
        .sortWithinPartitions("competition_id", "group", "date_gmt", "game_week", "home_team_name", "away_team_name")
        .select(*cols)
    )
    return ordered.mapInPandas(_elo_pass(k, start), ELO_SCHEMA)


# --- Poisson team strength ---------------------------------------------------------------------

STRENGTH_SCHEMA = (
    "competition_id long, season string, team_name string, attack double, defence double, mu double, home double"
)


def _poisson_fitter():
    """The fit of one linked group of teams, built as a closure so Spark ships it to Python workers by value."""

    def _fit_poisson(pdf: pd.DataFrame) -> pd.DataFrame:
        """Maximum-likelihood fit of a linked group's attack/defence model from fixture-pair sums."""
        teams = sorted(set(pdf["home_team_name"]) | set(pdf["away_team_name"]))
        n_teams = len(teams)
        idx = {t: i for i, t in enumerate(teams)}
        out = pd.DataFrame({"competition_id": pdf["competition_id"].iloc[0], "season": pdf["season"].iloc[0],
                            "team_name": teams})
        h = pdf["home_team_name"].map(idx).to_numpy()
        a = pdf["away_team_name"].map(idx).to_numpy()
        n = pdf["n"].to_numpy(dtype=float)
        hg = pdf["hg"].to_numpy(dtype=float)
        ag = pdf["ag"].to_numpy(dtype=float)
        scored = np.bincount(h, hg, n_teams) + np.bincount(a, ag, n_teams)
        conceded = np.bincount(h, ag, n_teams) + np.bincount(a, hg, n_teams)
        nan = pd.Series(np.nan, index=out.index)
        if n_teams < 2 or (scored <= 0).any() or (conceded <= 0).any():
            return out.assign(attack=nan, defence=nan, mu=nan, home=nan)
        # Parameters: mu, home, attack[0..T-2], defence[0..T-2]; the last team's value keeps each sum at 0.
        t1 = n_teams - 1
        p = 2 + 2 * t1

        def coding(i: np.ndarray) -> np.ndarray:
            m = np.zeros((len(i), t1))
            last = i == t1
            m[~last, i[~last]] = 1.0
            m[last, :] = -1.0
            return m

        xh = np.hstack([np.ones((len(h), 1)), np.ones((len(h), 1)), coding(h), -coding(a)])
        xa = np.hstack([np.ones((len(a), 1)), np.zeros((len(a), 1)), coding(a), -coding(h)])
        x = np.vstack([xh, xa])
        y = np.concatenate([hg, ag])
        offset = np.log(np.concatenate([n, n]))
        beta = np.zeros(p)
        beta[0] = np.log(max(y.sum() / (2 * n.sum()), 1e-9))
        if np.linalg.matrix_rank(x) < p:  # too few fixtures to tell the parameters apart
            return out.assign(attack=nan, defence=nan, mu=nan, home=nan)
        settled = False
        for _ in range(100):
            lam = np.exp(x @ beta + offset)
            grad = x.T @ (y - lam)
            hess = x.T @ (x * lam[:, None])
            try:
                step = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                break
            beta = beta + step
            settled = np.max(np.abs(step)) < 1e-9
            if np.max(np.abs(step)) < 1e-12:
                break
        if not settled:  # the likelihood grows without bound, as when no home side ever scored
            return out.assign(attack=nan, defence=nan, mu=nan, home=nan)
        attack = np.append(beta[2:2 + t1], -beta[2:2 + t1].sum())
        defence = np.append(beta[2 + t1:], -beta[2 + t1:].sum())
        return out.assign(attack=attack, defence=defence, mu=beta[0], home=beta[1])

    return _fit_poisson


def team_strength_model(matches: DataFrame) -> DataFrame:
    """Attack and defence strength per team and season from a Poisson goals model (exact MLE).

    Teams linked by matches, directly or through others, are fitted together; strengths of teams that are
    not linked cannot be compared.  A group without a finite, unique optimum has null parameters.
    """
    pairs = matches.groupBy(*SCOPE, "home_team_name", "away_team_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("home_team_goal_count").alias("hg"),
        F.sum("away_team_goal_count").alias("ag"),
    )
    links = matches.select(*SCOPE, F.col("home_team_name").alias("a"), F.col("away_team_name").alias("b"))
    groups = connected_groups(few_links(links, SCOPE), SCOPE).withColumnRenamed("node", "home_team_name")
    return pairs.join(groups, [*SCOPE, "home_team_name"]).groupBy(*SCOPE, "group").applyInPandas(_poisson_fitter(), STRENGTH_SCHEMA)


# --- result predictor --------------------------------------------------------------------------

ODDS_COLUMNS = ("odds_ft_home_team_win", "odds_ft_draw", "odds_ft_away_team_win", "pre_match_ppg_home",
                "pre_match_ppg_away")


def _pre_match_features(m: DataFrame) -> DataFrame:
    oh, od, oa = (P.numeric_to_double(f"raw_{c}") for c in ODDS_COLUMNS[:3])
    ph, pa = (P.numeric_to_double(f"raw_{c}") for c in ODDS_COLUMNS[3:])
    valid = (oh > 1) & (od > 1) & (oa > 1)
    total = 1 / oh + 1 / od + 1 / oa
    return m.select(
        *SCOPE, "home_team_name", "away_team_name",
        F.when(valid, (1 / oh) / total).alias("imp_home"),
        F.when(valid, (1 / od) / total).alias("imp_draw"),
        F.when(valid, (1 / oa) / total).alias("imp_away"),
        ph.alias("ppg_home"), pa.alias("ppg_away"),
        F.when(F.col("home_team_goal_count") > F.col("away_team_goal_count"), 0.0)
        .when(F.col("home_team_goal_count") == F.col("away_team_goal_count"), 1.0)
        .otherwise(2.0).alias("label"),
    )


FEATURES = ["imp_home", "imp_draw", "imp_away", "ppg_home", "ppg_away", "odds_known", "ppg_known"]


def result_predictor(matches_with_odds: DataFrame, test_seasons: tuple[str, ...] = TEST_SEASONS) -> DataFrame:
    """Home/draw/away probabilities for test-season matches, trained on earlier seasons only.

    Needs the raw odds and pre-match points-per-game texts as ``raw_<column>``.  Missing features
    are filled with the training means and flagged, so every test match gets a prediction.
    """
    f = _pre_match_features(matches_with_odds)
    is_test = F.col("season").isin(*test_seasons)
    first_test = min(test_seasons)
    train = f.where(~is_test & (F.col("season") < first_test))
    means = train.agg(*[F.avg(c).alias(c) for c in FEATURES[:5]]).collect()[0].asDict()

    def prepared(df: DataFrame) -> DataFrame:
        out = df.withColumn("odds_known", F.col("imp_home").isNotNull().cast("double")).withColumn(
            "ppg_known", (F.col("ppg_home").isNotNull() & F.col("ppg_away").isNotNull()).cast("double"))
        for c in FEATURES[:5]:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(means[c] if means[c] is not None else 0.0)))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(out)

    model = LogisticRegression(family="multinomial", maxIter=100, regParam=1e-4).fit(prepared(train))
    scored = model.transform(prepared(f.where(is_test)))
    prob = vector_to_array("probability")
    return scored.select(
        *SCOPE, "home_team_name", "away_team_name",
        prob[0].alias("p_home"), prob[1].alias("p_draw"), prob[2].alias("p_away"),
    )


# --- attendance forecast -----------------------------------------------------------------------


def attendance_forecast(matches: DataFrame, competitions: DataFrame,
                        test_seasons: tuple[str, ...] = TEST_SEASONS) -> DataFrame:
    """Predicted attendance of test-season matches from earlier seasons' crowds.

    Prediction = the host's median home crowd in its latest training season (its all-training
    median, then the competition's and the tier's median, when missing) times the visitor's median
    draw factor (crowd / host median when that team visited), shrunk toward 1 for rare visitors.
    """
    first_test = min(test_seasons)
    train = matches.where((F.col("season") < first_test) & F.col("attendance").isNotNull())
    host = ["competition_id", "home_team_name"]
    # One row per host: crowds are dealt by host once for both medians.
    crowds = train.select(*host, "season", "attendance").withColumn("last_season", F.max("season").over(Window.partitionBy(*host)))
    hosts = crowds.groupBy(*host).agg(
        F.percentile_approx("attendance", 0.5, 10000).alias("host_median"),
        F.percentile_approx(F.when(F.col("season") == F.col("last_season"), F.col("attendance")), 0.5, 10000).alias("host_last_median"))
    comp = train.groupBy("competition_id").agg(F.percentile_approx("attendance", 0.5, 10000).alias("comp_median"))
    tiers = competitions.select("competition_id", "tier")
    tier = train.join(tiers, "competition_id").groupBy("tier").agg(
        F.percentile_approx("attendance", 0.5, 10000).alias("tier_median"))
    # One short row per competition; joining matches by tier would bring them to one task for each of the few tiers.
    levels = tiers.join(tier, "tier", "left").join(comp, "competition_id", "full").select("competition_id", "comp_median", "tier_median")
    host_median = F.percentile_approx("attendance", 0.5, 10000).over(Window.partitionBy(*host))
    ratio = train.select(*host, "away_team_name", "attendance", host_median.alias("host_median")).select(
        "competition_id", F.col("away_team_name").alias("team"), safe_ratio("attendance", "host_median").alias("r")).where("r is not null")
    visitor = ratio.groupBy("competition_id", "team").agg(
        F.percentile_approx("r", 0.5, 10000).alias("visitor_factor"), F.count(F.lit(1)).alias("visits"))
    test = matches.where(F.col("season").isin(*test_seasons)).select(*SCOPE, "home_team_name", "away_team_name")
    joined = (
        test.join(hosts, host, "left")
        .join(F.broadcast(levels), "competition_id", "left")
        .join(visitor.withColumnRenamed("team", "away_team_name"), ["competition_id", "away_team_name"], "left")
    )
    shrink = F.coalesce(F.col("visits"), F.lit(0)) / (F.coalesce(F.col("visits"), F.lit(0)) + F.lit(3.0))
    factor = F.lit(1.0) + shrink * (F.coalesce(F.col("visitor_factor"), F.lit(1.0)) - F.lit(1.0))
    level = F.coalesce("host_last_median", "host_median", "comp_median", "tier_median", F.lit(0.0))
    return joined.select(
        *SCOPE, "home_team_name", "away_team_name",
        F.greatest(level * factor, F.lit(0.0)).cast("double").alias("predicted_attendance"),
    )


def approx_attendance_quantiles(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of attendance per competition season (exact count)."""
    q = F.percentile_approx("attendance", [0.5, 0.9], accuracy)
    return (
        matches.where(F.col("attendance").isNotNull())
        .groupBy(*SCOPE)
        .agg(F.count(F.lit(1)).alias("matches"), q.alias("q"))
        .select(*SCOPE, "matches", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"))
    )
