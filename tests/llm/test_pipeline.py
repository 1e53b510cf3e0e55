"""The corpus pipeline over whole tables: what it keeps, and what must be gone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import jobs


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    return corpus_pipeline.run(spark, f"{data_root}/sf0.001")


def test_kept_documents_are_encoded_exactly(spark, data_root, prepared):
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert set(given.columns) < set(prepared.columns)
    assert 0 < prepared.count() == prepared.select("doc_id").distinct().count() < given.count()
    assert prepared.join(given, "doc_id", "left_anti").count() == 0
    assert prepared.where("not round_trip or n_tokens != size(token_ids)").count() == 0


def test_no_two_kept_documents_are_near_copies(prepared):
    """Brute force over the distinct five-word shingles of all kept documents."""
    sets = {}
    for row in prepared.select("doc_id", "text").collect():
        words = (row.text or "").encode().lower().split()
        if words:
            sets[row.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    having = {}
    for doc, own in sets.items():
        for shingle in own:
            having.setdefault(shingle, set()).add(doc)
    pairs = {(a, b) for docs in having.values() for a in docs for b in docs if a < b}
    assert not [p for p in pairs if 100 * len(sets[p[0]] & sets[p[1]]) >= 80 * len(sets[p[0]] | sets[p[1]])]


def test_no_contaminated_document_is_kept(spark, data_root, prepared):
    kept = prepared.select("doc_id", "text")
    assert jobs.drop_contaminated(spark, kept, f"{data_root}/sf0.001").count() == kept.count()
    assert kept.where(F.col("doc_id").isNull()).count() == 0
