"""Find passages that repeat across documents by hashes of the word windows that can be shared.

1. An anchor is a place where the hash of eight words is the smallest in a window of 32 such hashes.
   The choice depends on content alone, so every copy of a passage of 40 words has the same anchor.
2. Anchors whose words occur in one document only are dropped.
3. Every window of the wanted length around the other anchors is hashed and looked up among all
   documents.  Windows that two documents have are joined to passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.words import blocks, mix
from touchline.sources.catalog import checkpoint_root

GRAM, WINDOW = 8, 32


def _anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors of a text and the hashes of their words."""
    n = len(words) - GRAM + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM):
        grams = mix(grams + words[i : i + n])
    if n <= WINDOW:
        at = np.array([grams.argmin()])
    else:
        low, span = grams, 1
        while span < WINDOW:  # the smallest hash of ever longer windows
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        kept = np.zeros(n, bool)
        for shift in range(WINDOW):
            kept[shift : shift + len(low)] |= grams[shift : shift + len(low)] == low
        at = np.flatnonzero(kept)
    return at, grams[at]


def _all_anchors(docs: DataFrame) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in blocks(batch.column("text")):
                for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                    at, key = _anchors(block.hashes[a:b])
                    if len(at):
                        yield pa.record_batch({"doc_id": np.full(len(at), ids[block.first + i]), "at": at.astype(np.int32), "key": key.view(np.int64)})

    return docs.mapInArrow(keep, "doc_id long, at int, key long")


def _joined(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row."""
    out, done, power, span = np.zeros(len(words) + 1, np.uint64), 0, words, 1
    while True:  # put together from hashes of 1, 2, 4, ... words
        if length & span:
            n = max(0, len(words) - done - span + 1)
            out = mix(out[:n] * np.uint64(3) + power[done : done + n])
            done += span
        if done == length:
            return out
        power = mix(power[:-span] * np.uint64(5) + power[span:])
        span *= 2


def _windows(docs: DataFrame, least: int) -> DataFrame:
    """The hashes of all windows of ``least`` words that hold a wanted anchor; windows in a row share a row."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("doc_id").to_pylist(), batch.column("wanted")
            for block in blocks(batch.column("text")):
                for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
                    if b - a < least:
                        continue
                    hashes = _joined(block.hashes[a:b], least).view(np.int64)
                    at = wanted[block.first + i].values.to_numpy()
                    change = np.zeros(b - a + 2, np.int64)
                    np.add.at(change, np.maximum(at - (least - GRAM), 0), 1)
                    np.add.at(change, at + 1, -1)
                    edge = np.flatnonzero(np.diff(np.cumsum(change)[: len(hashes)] > 0, prepend=False, append=False))
                    starts, ends = edge[::2], edge[1::2]
                    if len(starts):
                        yield pa.record_batch({
                            "doc_id": np.full(len(starts), ids[block.first + i]), "start": starts.astype(np.int32),
                            "windows": pa.array([hashes[x:y] for x, y in zip(starts, ends)], pa.list_(pa.int64()))})

    return docs.mapInArrow(join, "doc_id long, start int, windows array<long>")


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of at least ``least`` (40 to 100) words that another document has as well.

    Returns one row per passage: doc_id, first_word (counted from 0) and n_words; passages of one
    document that touch or overlap are one.  Reads only ``doc_id`` (unique) and ``text``; null or
    short texts and rows without doc_id have no passages.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    anchors = _all_anchors(texts)
    shared = anchors.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")
    wanted = anchors.join(shared, "key").groupBy("doc_id").agg(F.collect_list("at").alias("wanted"))
    windows = _windows(texts.join(wanted, "doc_id"), least).checkpoint()
    each = windows.select("doc_id", "start", F.posexplode("windows").alias("after", "window")).select(
        "doc_id", (F.col("start") + F.col("after")).alias("at"), "window")
    # Windows are by far the most rows, so they are shuffled once: documents are compared where equal windows meet.
    same = Window.partitionBy("window")
    common = each.withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)}).where("low < high")
    found = common.groupBy("doc_id").agg(F.array_sort(F.collect_list("at")).alias("at"))
    # A passage ends where the next window neither overlaps nor touches.
    firsts = F.filter("at", lambda x, i: F.coalesce(x - F.get("at", i - 1) > least, F.lit(True)))
    lasts = F.filter("at", lambda x, i: F.coalesce(F.get("at", i + 1) - x > least, F.lit(True)))
    return found.select("doc_id", F.inline(F.arrays_zip(firsts.alias("first"), lasts.alias("last")))).toDF("doc_id", "first", "last").select(
        "doc_id", F.col("first").cast("long").alias("first_word"), (F.col("last") - F.col("first") + least).cast("long").alias("n_words"))
