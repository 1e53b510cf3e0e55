"""Ranked search compared with scoring every document for every item; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from touchline.llm import ranked_search as search


def terms(text: str | None) -> list[str]:
    plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain)


def by_hand(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items.items():
        scores = []
        for doc_id, c in counted:
            m = 100 - 90 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if t in c)
            scores.append((-score, doc_id))
        rows += [(item, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(rows)


def made_up(n: int) -> list[tuple]:
    r = random.Random(n)
    words = ["".join(r.choice("abcdeéX9") for _ in range(r.randint(1, 3))) for _ in range(300)]
    often = [int(300 * r.random() ** 3) for _ in range(2000)]
    docs = [(i * 7919 % 100_003, r.choice(" ,\n-\x7f").join(words[r.choice(often)] for _ in range(r.randint(0, 60)))) for i in range(n)]
    return docs + [(100_010 + i, docs[5][1]) for i in range(30)] + [(100_100, None), (100_101, " .\x1c"), (None, "abc"), (100_102, "ab " * 50_000)]


@pytest.mark.parametrize("k,width", [(10, 512), (3, 4)])
def test_results_match_scoring_everything(spark, monkeypatch, k, width):
    docs = made_up(1500)
    monkeypatch.setattr(search, "WIDTH", width)
    items = {i: docs[i * 11][1] for i in range(25)} | {100: "", 101: "unheard of", 102: None, 103: docs[5][1] + " more"}
    rows = [(i, t, 1) for i, t in items.items()] + [(3, items[3], 1)]
    found = search.ranked_search(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item int, score int").repartition(5),
                                 spark.createDataFrame(rows, "item_id long, text string, rank int"), k)
    assert sorted(map(tuple, found.collect())) == by_hand(docs, items, k)


def test_items_in_blocks_give_the_same(spark, monkeypatch):
    docs = made_up(200)
    items = {f"i{i}": docs[i][1] for i in range(20)}
    monkeypatch.setattr(search, "ITEM_BYTES", 1000)
    found = search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(list(items.items()), "item_id string, text string"), 5)
    assert sorted(map(tuple, found.collect())) == by_hand(docs, items, 5)


def test_ranges_without_good_documents_are_given_up():
    """One document far ahead of 4,095 others is found without scoring most of them."""
    columns = np.arange(4096)
    treap = search.Treap(np.zeros(4096, np.int64), columns, np.where(columns == 1234, 1000, 1 + columns % 7))
    found, scored = search.Best(1), 0
    for ids, scores in treap.search(np.array([0]), found):
        found.add(ids, scores)
        scored += len(ids)
    assert found.ids.tolist() == [1234] and scored <= search.WIDTH


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert search.ranked_search(some, items).collect() == []
    assert search.ranked_search(docs, some.withColumnRenamed("doc_id", "item_id")).collect() == []
