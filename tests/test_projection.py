"""Season projections against full enumeration of the open matches, and odds figures worked out by hand; all made up."""

import itertools
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline import jobs

SCHEMA = ("competition_id long, season string, game_week long, home_team_name string, away_team_name string, home_team_goal_count long, "
          "away_team_goal_count long, raw_odds_ft_home_team_win string, raw_odds_ft_draw string, raw_odds_ft_away_team_win string")
# Four teams, six game weeks of two matches; the first three weeks count as played.
SEASON = [
    (1, "A", "B", 2, 0, "2", "3", "4"), (1, "C", "D", 1, 1, "2", "3", "4"), (2, "A", "C", 0, 1, "2", "3", "4"), (2, "B", "D", 3, 1, "2", "3", "4"),
    (3, "A", "D", 2, 2, "2", "3", "4"), (3, "B", "C", 1, 0, "2", "3", "4"), (4, "B", "A", 9, 0, "1.5", "4", "8"), (4, "D", "C", 9, 0, "2.5", "3.2", "2.9"),
    (5, "C", "A", 9, 0, "3", "3.3", "2.2"), (5, "D", "B", 9, 0, None, "3", "4"), (6, "D", "A", 9, 0, "N/A", "3", "4"), (6, "C", "B", 9, 0, "0", "3", "4")]


def by_enumeration(season):
    """Exact title chances and expected points, from every possible end of the season."""
    half = max(m[0] for m in season) / 2
    start, rest = Counter({t: 0 for m in season for t in m[1:3]}), []
    for week, home, away, hg, ag, *odds in season:
        if week <= half:
            start[home] += 3 * (hg > ag) + (hg == ag)
            start[away] += 3 * (ag > hg) + (hg == ag)
            continue
        try:
            inverse = [1 / float(o) for o in odds]
        except (TypeError, ValueError, ZeroDivisionError):
            inverse = [1, 1, 1]
        rest.append((home, away, [x / sum(inverse) for x in inverse]))
    title, expected = Counter(), Counter()
    for results in itertools.product(range(3), repeat=len(rest)):
        chance, points = 1.0, Counter(start)
        for (home, away, chances), result in zip(rest, results):
            chance *= chances[result]
            points[home] += (3, 1, 0)[result]
            points[away] += (0, 1, 3)[result]
        best = [t for t in start if points[t] == max(points[x] for x in start)]
        for t in start:
            expected[t] += chance * points[t]
            title[t] += chance * (t in best) / len(best)
    return start, expected, title


def test_registered_projection_shares_out_every_title(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.season_projection(spark, folder)
    sums = rows.groupBy("competition_id", "season").agg(F.sum("title_chance").alias("s"), F.min("title_chance").alias("low")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 and r.low >= 0 for r in sums)
    tables = jobs.league_table(spark, folder)
    assert rows.count() == tables.count()
    assert rows.join(tables.select("competition_id", "season", "team_name", F.col("points").alias("final")), ["competition_id", "season", "team_name"]).where(
        "points > final").isEmpty()
