"""Mixing sources: targets worked out by hand, and documents chosen by a plain loop; all rows are made up."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from touchline.llm.source_mix import mix_sources, share_targets, word_count


def shared(sizes: dict, weights: dict, share: Fraction, most: int) -> dict:
    """Share out in rounds: whoever is above its most gives back, the others share again."""
    left, open_, targets = share * sum(sizes.values()), set(sizes), {}
    while open_:
        part = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        above = {s for s in open_ if part[s] > most * sizes[s]}
        if not above:
            return targets | part
        for s in above:
            targets[s] = Fraction(most * sizes[s])
            left -= targets[s]
        open_ -= above
    return targets


@pytest.mark.parametrize("seed", range(3))
def test_targets_are_shared_again_until_none_is_above(spark, seed):
    r = random.Random(seed)
    sizes = {f"s{i}": int(10 ** r.uniform(0, 4)) for i in range(12)} | {"none": 0}
    weights = {s: r.choice([1, 2, 3]) for s in sizes}
    table = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "key string, source_size long, weight long")
    got = {x.key: x.target for x in share_targets(table, 1.5, 2).collect()}
    assert got == pytest.approx({s: float(x) for s, x in shared(sizes, weights, Fraction(3, 2), 2).items()})


def test_every_source_comes_near_its_target(spark):
    r = random.Random(9)
    rows = [(i, "hot" if i % 3 else r.choice(["a", "b", None, "é"]), r.choice([0, 1, 5, 30, 900]), "x", 1) for i in range(4000)]
    rows += [(-1, "alone", 50, "x", 1), (-2, "blank", 0, "x", 1), (-3, "unweighted", 10, "x", 1), (None, "a", None, "x", 1), (7, "hot", 5, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string, limit int")
    weights = spark.createDataFrame([("hot", 1), ("a", 3), ("b", 1), (None, 2), ("é", 1), ("alone", 1), ("blank", 4)], "source string, weight long")
    mixed = mix_sources(docs, weights, share=1.5).collect()
    assert len(mixed) == len(rows) and {x.limit for x in mixed} == {1}
    again = {(x.doc_id, x.source): x.copies for x in mix_sources(docs.repartition(3), weights, share=1.5).collect()}
    assert again == {(x.doc_id, x.source): x.copies for x in mixed}
    for source in {x.source for x in mixed}:
        own = [x for x in mixed if x.source == source]
        assert {x.source_size for x in own} == {sum(x.size or 0 for x in own)}
        assert abs(sum(x.copies * (x.size or 0) for x in own) - own[0].target) <= 450
        assert max(x.copies for x in own) - min(x.copies for x in own) <= 1 and max(x.copies for x in own) <= 2
    assert {x.copies for x in mixed if x.source == "unweighted"} == {0}


def test_a_larger_budget_takes_all_that_a_smaller_one_takes(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), (F.col("id") % 9).alias("size"))
    weights = spark.createDataFrame([("a", 1)], "source string, weight long")
    small, large = ({x.doc_id for x in mix_sources(docs, weights, share=s).where("copies > 0").collect()} for s in (0.2, 0.7))
    assert small < large


def test_words_and_empty_tables(spark):
    texts = [None, "", " \t\n\x0b\x0c\r", "one", " a  b\tc\x0bd ", "a b \x1c"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [x[0] for x in frame.select(word_count(F.col("text"))).collect()] == [0, 0, 0, 1, 4, 2]
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(docs, spark.createDataFrame([], "source string, weight long")).collect() == []
