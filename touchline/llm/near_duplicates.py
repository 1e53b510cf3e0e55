"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

1. Each document becomes the set of its hashed word shingles and a sketch of 128 values: in every
   round all shingles are thrown into hashed bins, and a bin keeps the smallest value of the first
   round that reached it.  From round 128 on, a round serves one bin only, so each bin fills.
2. Documents with equal sets are one class.  Class representatives meet in 32 bands of 4 values.
3. In each band all documents are compared with a lead, the one that meets most others over all its
   bands, such as the original of many edited copies.  Documents linked so form components.
4. Followers of a lead that are still in different components are compared if they share enough of what
   sets them apart from the lead.  No link between components is lost, and a large group of similar
   documents costs about one comparison per document.
5. All links are decided on the full shingle sets, or on their differences from that of a lead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import blocks, mix, shingles
from touchline.operators.relational import connected_groups
from touchline.sources.catalog import checkpoint_root

SIZE, ROWS = 128, 4
BANDS = SIZE // ROWS
_ROUND_SALT = mix(np.arange(1, 2 * SIZE + 1, dtype=np.uint64))
_BAND_SALT = mix(np.arange(1001, 1001 + BANDS, dtype=np.uint64))
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes: equal entries estimate the Jaccard similarity."""
    out = np.full(SIZE, _EMPTY)
    step = 1 + 3 * SIZE // len(elements)
    for first in range(0, 2 * SIZE, step):
        rounds = np.arange(first, min(first + step, 2 * SIZE), dtype=np.uint64)[:, None]
        h = mix(elements[None, :] ^ _ROUND_SALT[rounds.astype(np.int64)])
        bins = np.where(rounds < SIZE, h >> np.uint64(57), rounds - np.uint64(SIZE))
        np.minimum.at(out, bins.ravel().astype(np.int64), (rounds << np.uint64(56) | h >> np.uint64(8) & np.uint64((1 << 49) - 1)).ravel())
        if not (out == _EMPTY).any():
            break
    return out


def _signatures(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands); without words set_key and bands are null."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for block in blocks(batch.column("text")):
                for own in shingles(block, k):
                    sizes.append(len(own))
                    if not len(own):
                        keys.append(None)
                        bands.append(None)
                        continue
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    h = _BAND_SALT.copy()
                    for column in sketch(own).reshape(BANDS, ROWS).T:
                        h = mix(h ^ column)
                    bands.append(h.view(np.int64))
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _shingle_sets(docs: DataFrame, k: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in blocks(batch.column("text")):
                sets = pa.array([own.view(np.int64) for own in shingles(block, k)], pa.list_(pa.int64()))
                yield pa.record_batch([ids.slice(block.first, len(sets)), sets], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        collect, "doc_id long, shingles array<long>")


def _links_among_followers(followers: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components that followers of one lead bring about.

    ``followers`` has lead, lead_n, doc, n, component, linked (with the lead) and ``apart``, the shingles
    that only one of lead and document has.  Two documents differ in what is in one ``apart`` only, so a
    similarity of p means that at least (size + other size - q * (n + other n)) / 2 of it is common, with
    q = (1 - p) / (1 + p).  If one of them is not linked with the lead, that is never zero, and more than
    half of what sets the other one apart, sizes being equal.  So both meet in their rarest such shingles.
    """
    several = followers.groupBy("lead").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    q = (100 - percent) / (100 + percent)
    unsettled = followers.join(several.select("lead"), "lead").withColumns({
        "size": F.size("apart"),
        "from_any": F.greatest(F.lit(1), F.ceil((F.size("apart") - q * (F.col("n") + F.col("lead_n"))) / 2 - 1e-6)),
        "from_unlinked": F.greatest(F.lit(1), F.floor((F.size("apart") + q * (F.col("lead_n") - F.col("n"))) / 2 - 1e-6) + 1)})
    facts = ["lead", "doc", "component", "linked", "n", "size", "from_any", "from_unlinked"]
    each = unsettled.select(*facts, F.explode("apart").alias("shingle"))
    often = each.groupBy("lead", "shingle").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    rarest = each.join(often, ["lead", "shingle"]).groupBy(*facts).agg(
        F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("shared")).checkpoint()

    def keys(least: str, name: str) -> Column:
        """The shingles to meet in, with the number of shared ones from there on."""
        return F.inline(F.expr(
            f"transform(slice(shared, 1, greatest(0, size(shared) - int({least}) + 1)), (x, i) -> struct(x.shingle, size(shared) - i as {name}))"))

    facts = ["doc", "component", "n", "size"]
    other = rarest.select("lead", "linked", *(F.col(c).alias(f"other_{c}") for c in facts), keys("from_unlinked", "other_left"))
    unlinked = rarest.where("not linked")
    common = f"(size + other_size - {q} * (n + other_n)) / 2 - 1e-6"
    meeting = unlinked.select("lead", *facts, keys("from_any", "left")).join(other, ["lead", "shingle"]).where(
        f"component != other_component and (linked or doc < other_doc) and least(left, other_left, size, other_size) >= {common}")
    chosen = meeting.groupBy("doc", "other_doc").agg(F.min("lead").alias("lead"))
    facts = ["doc", "component", "n", "apart"]
    return chosen.join(followers.select("lead", *facts), ["lead", "doc"]).join(
        followers.select("lead", *(F.col(c).alias(f"other_{c}") for c in facts)), ["lead", "other_doc"]).where(
            f"{100 + percent} * (size(apart) + size(other_apart) - 2 * size(array_intersect(apart, other_apart)))"
            f" <= {100 - percent} * (n + other_n)").select(F.col("component").alias("a"), F.col("other_component").alias("b"))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose k-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document: doc_id, n_shingles (size of its set), component_id (smallest
    doc_id reachable over such links, itself included) and kept (whether that is the document
    itself).  Only ``doc_id`` (integer, unique) and ``text`` are read; other columns may have any
    name.  A text shorter than k words is one shingle.  A null or blank text has no shingles and is
    linked with nothing.  A row without doc_id stays alone and is kept.  An empty table gives an
    empty result.
    """
    checkpoint_root(docs.sparkSession)
    signed = _signatures(docs, k).checkpoint()
    classes = signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc"))
    banded = classes.join(signed.select("doc_id", "n_shingles", "bands"), F.col("doc") == F.col("doc_id")).select(
        "doc", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    crowd = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = banded.join(crowd, "band").checkpoint()
    central = members.groupBy("doc").agg(F.sum("size").alias("rank"))
    leads = members.join(central, "doc").groupBy("band").agg(F.max_by("doc", F.struct("rank", -F.col("doc"))).alias("lead"))
    led = members.join(leads, "band").where("doc != lead").select("lead", "doc").distinct()

    involved = members.select(F.col("doc").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = _shingle_sets(texts, k).checkpoint()

    pairs = led.join(sets.toDF("lead", "lead_set"), "lead").join(sets.toDF("doc", "doc_set"), "doc")
    known = pairs.select(
        "lead", "doc", F.size("lead_set").alias("lead_n"), F.size("doc_set").alias("n"),
        F.concat(F.array_except("lead_set", "doc_set"), F.array_except("doc_set", "lead_set")).alias("apart")).withColumn(
            "linked", F.expr(f"{100 + percent} * size(apart) <= {100 - percent} * (n + lead_n)")).checkpoint()
    alone = involved.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))
    first = connected_groups(known.where("linked").select(F.col("lead").alias("a"), F.col("doc").alias("b")).unionByName(alone)).toDF(
        "doc", "component").checkpoint()
    late = _links_among_followers(known.join(first, "doc"), percent)
    final = first.join(connected_groups(late).toDF("component", "joined"), "component", "left").select(
        "doc", F.coalesce("joined", "component").alias("component"))

    of_class = classes.join(final, "doc", "left").select("set_key", F.coalesce("component", "doc").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document, that of smallest doc_id, of every group of near duplicates; columns stay as they are."""
    dropped = near_duplicates(docs, k, percent).where("not kept").select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped_id"], "left_anti")
