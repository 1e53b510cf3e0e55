"""Benchmark decontamination with a positional inverted index of the training texts.

1. The words of all training texts that also occur in a test item are counted.
2. Every window of an item is looked up by its rarest word.  The postings of these words (document,
   position) are stored; less the word's offset in the item, they give the places where the item
   could stand in a document.
3. At each such place the other words of every window are compared, so only exact matches count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.catalog import checkpoint_root

WINDOW = 13
_ASCII = [chr(i) for i in range(128) if not (chr(i).isdigit() or chr(i).islower())]


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z lower-cased; null has none."""
    plain = F.translate(text, "".join(_ASCII), "".join(c.lower() if c.isupper() else " " for c in _ASCII))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the passages of test items in training documents.

    A passage is ``window`` consecutive words of an item; an item of fewer words is one passage.
    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; other columns
    may have any name.  Returns one row per document: doc_id, n_words, n_hit (words inside a
    passage), item_ids (items with a passage in it, sorted as strings).  Null and blank texts have
    no words; repeated items count once; an empty table of items leaves every document clean.
    """
    spark = docs.sparkSession
    stored = f"{checkpoint_root(spark)}/contamination-{uuid.uuid4().hex}"
    tests = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("item_words")).where(
        "item is not null and size(item_words) > 0").distinct().withColumn("item_key", F.xxhash64("item", "item_words"))
    placed = tests.select("item_key", F.posexplode("item_words").alias("item_at", "word"))

    spoken = docs.select(F.explode(words(F.col("text"))).alias("word"))
    counts = spoken.join(placed.select("word").distinct(), "word").groupBy("word").count()
    ranked = placed.join(counts, "word").groupBy("item_key").agg(
        F.sort_array(F.collect_list(F.struct("item_at", "count", "word"))).alias("known"))
    # An item word that no document has is missing from `known`; windows around it cannot occur.
    width = F.least(F.lit(window), F.size("item_words"))
    anchors = tests.join(ranked, "item_key").select("item_key", F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size("item_words") - width),
        lambda start: F.array_min(F.transform(
            F.filter("known", lambda k: (k.item_at >= start) & (k.item_at < start + width)),
            lambda k: F.struct(k["count"].alias("n"), k.item_at.alias("item_at"), k.word.alias("word"))))))).alias("rare"))
    # Stored as a table, so that Spark knows its size and can choose the join with the postings by it.
    anchors.select("item_key", "rare.item_at", "rare.word").where("word is not null").write.parquet(stored)
    anchors = spark.read.parquet(stored)

    postings = docs.where("doc_id is not null").select("doc_id", F.posexplode(words(F.col("text"))).alias("at", "word"))
    places = postings.join(anchors, "word").select("doc_id", "item_key", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    # Texts, not arrays of words, are shuffled to meet the places found in them.
    wanted = places.join(tests, "item_key").groupBy("doc_id").agg(F.collect_list(F.struct("item", "item_words", "shift")).alias("places"))
    met = docs.select("doc_id", "text").join(wanted, "doc_id").select(
        "doc_id", words(F.col("text")).alias("words"), "places").select("doc_id", "words", F.inline("places"))
    begin = F.greatest(F.lit(0), -F.col("shift"))
    end = F.least(F.size("item_words"), F.size("words") - F.col("shift")) - width
    starts = F.when(begin <= end, F.filter(F.sequence(begin, end), lambda start: F.slice(
        "words", start + F.col("shift") + 1, width) == F.slice("item_words", start + 1, width)))
    found = met.select("doc_id", "item", F.array_distinct(F.flatten(F.transform(
        starts, lambda start: F.sequence(start + F.col("shift"), start + F.col("shift") + width - 1)))).alias("hit"))
    hits = found.where("size(hit) > 0").groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item")).alias("item_ids"))
    sizes = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated() -> Column:
    """At least a twentieth of a document's words, and at least one, stand in passages of test items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
