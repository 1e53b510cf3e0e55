"""Ranked search: the documents that match each of many items best, over all documents.

How much a term counts in a document (its impact) forms a grid of terms by documents.  Every range of
documents keeps its part of the grid as a K2-treap: a tree of quadrants in which only cells with an
impact are stored, each with its greatest impact.  An item's terms are rows of the grid.  Their paths
descend together, most promising document ranges first, and a range is given up once the sum of its
cells' maxima is below the scores already found.  So the scores returned are exact.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.catalog import checkpoint_root

#: Items are searched in blocks of at most about this many bytes of text, so that a task can hold their terms.
ITEM_BYTES = 1 << 23
#: Ranges of documents that are split at once.
WIDTH = 512
#: Long texts are cut into words piece by piece.
PIECE = 1 << 20
#: A-Z become small; other ASCII characters than letters and digits separate terms.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(text: str | None) -> Counter:
    """How often a text has each term: runs of ASCII letters and digits and of all other characters."""
    data, counts, at = (text or "").encode().translate(_PLAIN), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


class Treap:
    """Greatest impacts over quadrants of a grid of terms (rows) by documents (columns)."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        codes = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            codes |= ((rows >> bit & 1) << (2 * bit + 1)) | ((columns >> bit & 1) << (2 * bit))
        order = np.argsort(codes)
        codes, best = codes[order], impacts[order]
        # The last entry of every level stands for all empty cells.
        self.maxima, self.children = [np.append(best, 0)], [np.zeros((0, 4), np.int32)]
        for _ in range(self.height):
            first = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            below = np.full((len(first) + 1, 4), -1, np.int32)
            below[np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes)))), codes & 3] = np.arange(len(codes))
            codes, best = codes[first] >> 2, np.maximum.reduceat(best, first)
            self.maxima.append(np.append(best, 0))
            self.children.append(below)

    def search(self, terms: np.ndarray, found: "Best") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Columns and scores of all documents that can still be among the best; ``found`` learns of them in between."""
        root = np.zeros((1, len(terms)), np.int32)
        bounds = self.maxima[self.height][root].sum(axis=1)
        waiting = [(-int(bounds[0]), 0, self.height, np.zeros(1, np.int64), bounds, root)]
        made = 1
        while waiting and -waiting[0][0] >= found.least:
            _, _, level, ranges, bounds, cells = heapq.heappop(waiting)
            if len(ranges) > WIDTH:
                order = np.argsort(-bounds, kind="stable")
                later = order[WIDTH:][bounds[order[WIDTH:]] >= found.least]
                if len(later):
                    heapq.heappush(waiting, (-int(bounds[later[0]]), made, level, ranges[later], bounds[later], cells[later]))
                    made += 1
                order = order[:WIDTH]
                ranges, bounds, cells = ranges[order], bounds[order], cells[order]
            if level == 0:
                yield ranges, bounds
                continue
            half = (terms >> (level - 1) & 1) * 2
            cells = np.concatenate([self.children[level][cells, half], self.children[level][cells, half + 1]])
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
            bounds = self.maxima[level - 1][cells].sum(axis=1)
            open_ = bounds >= found.least
            if open_.any():
                bounds = bounds[open_]
                heapq.heappush(waiting, (-int(bounds.max()), made, level - 1, ranges[open_], bounds, cells[open_]))
                made += 1


class Best:
    """The ``k`` best documents so far: highest score, then smallest id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def _search_block(docs: DataFrame, items: dict, k: int) -> DataFrame:
    spark = docs.sparkSession
    names = list(items)
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch.column("text"):
                counts = term_counts(text.as_py())
                known = [t for t in counts if t in numbers]
                lengths.append(counts.total())
                terms.append([numbers[t] for t in known])
                times.append([counts[t] for t in known])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "length": pa.array(lengths, pa.int64()),
                                   "terms": pa.array(terms, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int32()))})

    stored = f"{checkpoint_root(spark)}/ranked-search-{uuid.uuid4().hex}"
    docs.mapInArrow(count, "doc_id long, length long, terms array<int>, times array<int>").where("length > 0").write.parquet(stored)
    postings = spark.read.schema("doc_id long, length long, terms array<int>, times array<int>").parquet(stored)
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, held in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    # Neighbouring rows share cells, so rows are put in order of weight.
    row_of = np.empty(len(numbers), np.int64)
    row_of[np.argsort(-weights, kind="stable")] = np.arange(len(numbers))
    wanted = [row_of[[numbers[t] for t in items[name]]] for name in names]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in names]
        for batch in batches:
            ids, length = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "length"))
            terms, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times"))
            column = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
            norm = 10 + 90 * length * n_docs // n_terms
            treap = Treap(row_of[terms], column, weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norm[column])))
            for rows, found in zip(wanted, best):
                for columns, scores in treap.search(rows, found):
                    found.add(ids[columns], scores)
        yield pa.record_batch({
            "item": pa.array(np.repeat(np.arange(len(names)), [len(b.ids) for b in best]), pa.int32()),
            "doc_id": pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
            "score": pa.array(np.concatenate([b.scores for b in best]), pa.int64())})

    return postings.mapInArrow(rank, "item int, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for every item: item_id, rank, doc_id, score.

    Reads ``doc_id`` (a whole number) and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``;
    other columns may have any name.  A document scores the sum, over an item's distinct terms, of the
    term's weight (higher the fewer documents have it) times how much the document is about it (higher
    the more often it has it for its length), in whole numbers.  Equal scores go by ascending doc_id, and
    documents without a score above 0 are left out, as are those without doc_id.  Rows with the same
    item_id are one item with the terms of all; null and blank texts have no terms; repeated documents are
    ranked one by one.  An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    results = []
    for block in range(blocks):
        own: dict = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect():
            own.setdefault(item_id, set()).update(term_counts(text))
        own = {item_id: sorted(terms) for item_id, terms in own.items() if terms}
        if not own:
            continue
        names = spark.createDataFrame(list(enumerate(own)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        top = _search_block(docs, own, k).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        results.append(top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id").limit(0).select("item_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("rank", "int"), ("doc_id", "long"), ("score", "long"))))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole
