"""Mix the sources of a corpus to target weights: choose how often each document is taken.

Every document has a fixed hash.  Within a source the documents below a threshold are taken once more
than the others, so a smaller budget always takes part of what a larger one takes.  The threshold is
read off a histogram of words by source and hash bucket; only the bucket in which the budget runs out
is then split further, until one document is left in it.  Nothing is sorted, and documents are only
filtered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.relational import broadcast_if_few
from touchline.sources.catalog import checkpoint_root

#: A hash has ROUNDS * BITS bits; every round splits a bucket into 2 ** BITS.
BITS, ROUNDS = 15, 4


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A source's name as a key that is never null and sorts by code point, with the missing source last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def share_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's ``target``: its part, by weight, of ``share`` times all sizes.

    ``sources`` holds source_size and an integer weight.  No target is above ``most`` times its source's
    size; what others cannot take is shared out again by weight.  Sums are over integers, so a rerun
    gives the same targets to the last digit.
    """
    everything = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # words per unit of weight; it rises until no further source is full
        is_full = F.col("source_size") * F.lit(float(most)) < F.col("weight") * F.lit(level)
        now = sources.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, F.col("source_size"))).alias("size"),
                          F.sum(F.when(~is_full, F.col("weight"))).alias("weight")).first()
        if now.full == full:
            break
        full = now.full
        if not now.weight:  # every source with a weight is full
            level = float("inf")
            break
        level = (everything - most * (now.size or 0)) / now.weight
    part = F.when(F.col("weight") > 0, F.col("weight") * F.lit(level)).otherwise(0.0)
    return sources.withColumn("target", F.least(F.col("source_size") * F.lit(float(most)), part))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: how often all its documents are taken, and below which hash once more."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")).withColumns(
        {"limit": F.lit(0).cast("long"), "last": F.lit(0).cast("long")}).checkpoint()
    for done in range(ROUNDS):
        shift = BITS * (ROUNDS - 1 - done)
        open_bucket = found.where("left > 0").select("key", "left", "limit")
        inside = rows.join(broadcast_if_few(open_bucket), "key").where(F.shiftright("hash", shift + BITS) == F.col("limit"))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
        cut = inside.groupBy("key", "left", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words")).withColumn(
            "upto", upto).where("upto > left").groupBy("key").agg(F.min(F.struct("bucket", "upto", "words")).alias("cut"))
        spent = F.col("cut.upto") - F.col("cut.words")
        found = found.join(cut, "key", "left").select(
            *targets.columns, "whole", F.when(F.col("cut").isNotNull(), F.col("left") - spent).otherwise(F.col("left")).alias("left"),
            F.coalesce("cut.bucket", F.shiftleft("limit", BITS)).alias("limit"), F.coalesce("cut.words", F.lit(0)).alias("last")).checkpoint()
    # The document at the limit is taken if that brings the source nearer to its target.
    nearer = (F.col("last") > 0) & (2 * F.col("left") >= F.col("last"))
    return found.select(*targets.columns, "whole", (F.col("limit") + nearer.cast("long")).alias("limit"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Take documents so that every source comes to its part of ``share`` times the corpus.

    ``docs`` holds doc_id, source and size (a whole number, such as its words); other columns are kept.
    ``weights`` holds source and weight (a whole number), one row per source; sources without one are
    not taken.  Adds source_size, target (words wanted of the source) and copies: how often the document
    is taken.  No document is taken more than ``most`` times, rounded up.  A source misses its target by
    at most half of one document.  Documents with the same doc_id, or none, are taken together; a null
    source is a source; a null size counts as 0; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    own_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - BITS * ROUNDS)
    rows = docs.select(source_key(F.col("source")).alias("key"), own_hash.alias("hash"), F.coalesce("size", F.lit(0)).alias("size"))
    sizes = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    weighed = weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("long").alias("weight"))
    sources = sizes.join(weighed, "key", "left").fillna(0, ["weight"]).checkpoint()
    limits = _thresholds(rows, share_targets(sources, share, most)).select(
        F.col("key").alias("_key"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("whole").alias("_whole"), F.col("limit").alias("_limit"))
    taken = docs.join(broadcast_if_few(limits), source_key(docs["source"]) == F.col("_key"))
    own = [docs[c] for c in docs.columns if c not in ("source_size", "target", "copies")]
    return taken.select(*own, F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                        (F.col("_whole") + (own_hash < F.col("_limit")).cast("long")).alias("copies"))
