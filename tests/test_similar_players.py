"""Nearest neighbours compared with all distances in numpy, on given tables and made-up crowds."""

import os

import numpy as np
import pandas as pd
import pytest

from touchline import jobs
from touchline.plans.players import SIMILARITY_FIGURES, similar_players


def check(raw: pd.DataFrame, found: pd.DataFrame, k: int = 5) -> None:
    """Hold neighbours against all distances of each season and position."""
    raw = raw.dropna(subset=["full_name", "birthday_gmt", "season"]).assign(full_name=lambda d: d.full_name.str.strip(" "))
    players = raw.sort_values(["source_file", "line_no"]).drop_duplicates(["season", "full_name", "birthday_gmt"])
    whole = np.all([players[c].fillna("").str.strip().str.fullmatch(r"[+-]?\d+") for c in SIMILARITY_FIGURES], axis=0)
    players = players[whole & players.position.notna()].assign(position=lambda d: d.position.str.strip().str.lower())
    found = found.sort_values("neighbour_rank")
    mine = {key: part for key, part in found.groupby(["season", "full_name", "birthday_gmt"])}
    compared = 0
    for (season, _), group in players.groupby(["season", "position"]):
        figures = group[list(SIMILARITY_FIGURES)].apply(lambda c: c.str.strip().astype(int)).to_numpy(float)
        spread = figures.std(axis=0)
        x = figures[:, spread > 0] / spread[spread > 0]
        place = {key: i for i, key in enumerate(zip(group.full_name, group.birthday_gmt))}
        for key, i in place.items():
            all_distances = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
            true = np.sort(np.delete(all_distances, i))[:k]
            own = mine.get((season, *key))
            if own is None:
                assert len(true) == 0
                continue
            others = [place[o] for o in zip(own.similar_full_name, own.similar_birthday_gmt)]
            assert own.neighbour_rank.tolist() == list(range(1, len(true) + 1)) and len(set(others)) == len(true) and i not in others
            assert np.allclose(all_distances[others], own.distance)
            assert (own.distance.to_numpy() <= 1.05 * true + 1e-9).all()
            compared += 1
    assert compared == len(mine) > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registered_query_matches_all_distances(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    check(pd.read_parquet(os.path.join(path, "player_stats_raw.parquet")), jobs.similar_players(spark, path).toPandas())


def test_a_crowd_with_equal_figures(spark):
    """Made-up players: 400 that never played, a few that did, one listed twice and one without a goal count."""
    rows = [(f"idle {i}", "2000-01-01", "s", "Defender", "f", i, *["0"] * 6) for i in range(400)]
    rows += [(f"busy {i}", "2000-01-01", "s", " defender", "f", 500 + i, str(90 * i), str(i % 3), "1", "0", "2", "3") for i in range(9)]
    rows += [("idle 7", "2000-01-01", "s", "Defender", "f", 900, *["5"] * 6), ("x", "2000-01-01", "s", "Defender", "f", 901, *["N/A"] * 6)]
    schema = "full_name string, birthday_gmt string, season string, position string, source_file string, line_no long, " + ", ".join(
        f"{c} string" for c in SIMILARITY_FIGURES)
    raw = spark.createDataFrame(rows, schema)
    check(raw.toPandas(), similar_players(raw).toPandas())
