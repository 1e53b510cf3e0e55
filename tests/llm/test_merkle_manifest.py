"""Merkle manifests compared with a plain loop over sorted lists; all documents are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from touchline.llm.merkle_manifest import merkle_manifest, path_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, position long, tree string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc: tuple) -> str:
    doc_id, text, lang, source, n_chars = doc[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """Root of a list of nodes, and for each node its siblings in order."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for i, place in enumerate(at):
            run = runs[place // fan_out]
            siblings[i] += [d for j, d in enumerate(run) if j != place % fan_out]
            at[i] = place // fan_out
        nodes = [sha(*run) for run in runs]
    return nodes[0], siblings


def by_hand(docs: list[tuple], fan_out: int) -> list[tuple]:
    langs = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(((d[0] is not None, d[0] or 0, leaf(d), d[0]) for d in docs if d[2] == lang))
        trees[lang] = own, *climb([x[2] for x in own], fan_out)
    root, tops = climb([trees[x][1] for x in langs], fan_out)
    return sorted(((doc_id, digest, trees[lang][1], root, sha(*path, *top)) for lang, top in zip(langs, tops)
                   for (_, _, digest, doc_id), path in zip(trees[lang][0], trees[lang][2])), key=repr)


def made_up(n: int) -> list[tuple]:
    r = random.Random(n)
    langs = ["en"] * 12 + ["de", "fr", None, "", "é", "zz"]
    docs = [(i * 37 % 1009, r.choice(["", None, "ü漢 🎉", "word " * r.randint(1, 9)]), r.choice(langs), r.choice(["a", None]),
             r.choice([None, i]), "x", 1, "y") for i in range(n)]
    return docs + [(None, "no id", "en", "a", 1, "x", 1, "y"), *docs[:2], (5000, "z" * 100_000, "en", None, 3, "x", 1, "y")]


@pytest.mark.parametrize("n,fan_out,block", [(150, 2, 4), (150, 3, 9), (70, 2, 1024)])
def test_manifest_matches_a_plain_loop(spark, n, fan_out, block):
    docs = made_up(n)
    found = merkle_manifest(spark.createDataFrame(docs, SCHEMA), fan_out, block_size=block)
    rows = found.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")), "verified").collect()
    assert all(r.verified for r in rows)
    assert sorted((tuple(r)[:5] for r in rows), key=repr) == by_hand(docs, fan_out)


def test_changed_documents_are_not_verified(spark):
    docs = spark.createDataFrame(made_up(60), SCHEMA)
    changed = {"n_chars": F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    rows = merkle_manifest(docs, changed=changed).join(docs.select("doc_id", "n_chars").distinct(), "doc_id").collect()
    assert {r.verified for r in rows} == {True, False}
    assert all(r.verified == (r.doc_id % 5 != 0 or r.n_chars is None) for r in rows)


def test_one_document_and_none(spark):
    one = [(7, "only", "en", "a", 4, "x", 1, "y")]
    row = merkle_manifest(spark.createDataFrame(one, SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(one[0]) and row.path == []
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
