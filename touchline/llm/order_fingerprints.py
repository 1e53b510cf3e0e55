"""Document fingerprints by order MinHash: likeness that follows edit distance, not just shared words.

A text's items are its runs of three words, each numbered by how often it occurred before, so that
repeats count.  For each of 64 hash functions the two smallest items are selected and hashed as a
pair in the order in which they stand in the text.  The same words in another order give other pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import blocks, mix

RUN, FUNCTIONS = 3, 64
_FACTOR = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFT = mix(np.arange(1001, 1001 + FUNCTIONS, dtype=np.uint64))


def _fingerprint(words: np.ndarray) -> np.ndarray:
    """64 values of 16 bits for the word hashes of one text."""
    run = min(RUN, len(words))
    if not run:
        return np.zeros(FUNCTIONS, np.uint16)
    grams = np.zeros(len(words) - run + 1, np.uint64)
    for i in range(run):
        grams = mix(grams + words[i : len(grams) + i])
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    earlier = np.empty(len(grams), np.uint64)
    earlier[order] = np.arange(len(grams)) - np.repeat(first, np.diff(np.append(first, len(grams))))
    items = mix(grams ^ mix(earlier))
    low = np.empty((2, FUNCTIONS), np.int64)
    step = max(1, (1 << 17) // len(items))
    for at in range(0, FUNCTIONS, step):
        some = slice(at, at + step)
        values = items[None, :] * _FACTOR[some, None] + _SHIFT[some, None]
        low[0, some] = values.argmin(axis=1)
        if len(items) > 1:
            values[np.arange(len(values)), low[0, some]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        low[1, some] = values.argmin(axis=1)
    low.sort(axis=0)
    return (mix(mix(grams[low[0]]) + grams[low[1]] + _SHIFT) >> np.uint64(48)).astype(np.uint16)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 64 values per text; a null text counts as empty."""
    found = [_fingerprint(b.hashes[i:j]) for b in blocks(texts) for i, j in zip(b.offsets[:-1], b.offsets[1:])]
    return np.array(found, np.uint16).reshape(-1, FUNCTIONS)


def as_text(values: np.ndarray) -> list[str]:
    """Each fingerprint as 256 hexadecimal digits."""
    return [row.tobytes().hex() for row in values.astype(">u2")]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``fingerprint`` (replaces a column of that name)."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(as_text(fingerprints(texts)), pa.string())

    return docs.withColumn("fingerprint", fingerprint(F.col("text").cast("string")))


def _in_id_order(docs: DataFrame) -> DataFrame:
    """Documents by descending doc_id, in ranges that each end with a copy of the first row of the next range.

    The ranges' limits are quantiles of doc_id; only these and each range's largest id, one of each
    per shuffle partition, pass through the driver.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    limits = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    limit = F.array(*(F.lit(int(x)) for x in limits)) if limits else F.array().cast("array<bigint>")
    ranged = docs.withColumn("range", F.size(F.filter(limit, lambda x: x < F.col("doc_id"))))
    heads = [tuple(r) for r in ranged.groupBy("range").agg(F.max("doc_id")).orderBy("range").collect()]
    before = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    extra = ranged.where(F.col("doc_id").isin(list(before)))
    if before:
        goes_to = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
        extra = extra.withColumn("range", goes_to[F.col("doc_id")])
    both = ranged.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))
    return both.repartition(ranges, "range").sortWithinPartitions("range", "extra", F.desc("doc_id"))


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it and the next document, and compare them.

    The next document is that of the next smaller doc_id; the largest follows the smallest.  The
    edited version has the text's second half replaced by as many characters from the start of the
    next document.  Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (parts of the fingerprint's values that agree).  Null texts count as
    empty, rows without doc_id are left out, and a lone document is its own next one.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids, texts, extra = (a + part.column(c).to_pylist() for a, c in zip(held, ("doc_id", "text", "extra")))
                texts = [t or "" for t in texts]
                held = ids[-1:], texts[-1:], extra[-1:]
                edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, texts[1:])]
                own, other = fingerprints(pa.array(texts, pa.string())), fingerprints(pa.array(edited, pa.string()))
                yield pa.record_batch({
                    "doc_id": pa.array(ids[:-1], pa.int64()),
                    "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    "fingerprint": pa.array(as_text(own[:-1]), pa.string()),
                    "edited_fingerprint": pa.array(as_text(other), pa.string()),
                    "near_edited": (own[:-1] == other).mean(axis=1),
                    "near_next": (own[:-1] == own[1:]).mean(axis=1),
                }).filter(pa.array([not x for x in extra[:-1]], pa.bool_()))

    return _in_id_order(docs).mapInArrow(compare, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"))
