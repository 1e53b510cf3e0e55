"""Corpus jobs: each takes a SparkSession and the folder that holds the tables, and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.byte_pairs import encode_documents
from touchline.llm.contamination import contamination, is_contaminated
from touchline.llm.labelled import labelled_sample
from touchline.llm.language_model import score_texts
from touchline.llm.line_templates import drop_boilerplate
from touchline.llm.merkle_manifest import merkle_manifest, path_digest
from touchline.llm.near_duplicates import drop_near_duplicates, near_duplicates
from touchline.llm.order_fingerprints import compare_with_edited
from touchline.llm.quality import score_quality, train_quality
from touchline.llm.ranked_search import ranked_search
from touchline.llm.repeated_passages import repeated_passages
from touchline.llm.source_mix import mix_sources, source_key, word_count
from touchline.llm.toxicity import score_toxicity, train_toxicity
from touchline.llm.url_templates import judge_urls, matching_rule, url_parts
from touchline.operators.relational import number_within
from touchline.sources.catalog import checkpoint_root

#: Labelled rows of each class that the toxicity model is fitted to at most.
TOXICITY_SAMPLE = 2000
#: Labelled rows of each class that the quality model is fitted to at most.
QUALITY_SAMPLE = 1500
#: Known parts of the web, by host and start of the path.
ALLOWED = ("com/", "www.example.com/en/")
BLOCKED = ("example.com/en/", "net/es/", "net/fr/")

#: Weights of the sources in order of their names, over and over.
SOURCE_WEIGHTS = (3, 1, 2)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), k=3, percent=85)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: (doc_id, held_out, score, predicted); fold 0 of 5 is never learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    learned = labelled_sample(docs, labels, "toxic", TOXICITY_SAMPLE)
    scored = score_toxicity(docs, train_toxicity(learned["text"], learned["label"]))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents more likely toxic than not; the model learns from those that have a label."""
    learned = labelled_sample(docs, _table(spark, data_dir, "labels"), "toxic", TOXICITY_SAMPLE)
    scored = score_toxicity(docs.withColumnRenamed("score", "_own_score"), train_toxicity(learned["text"], learned["label"]))
    return scored.where("score < 0.5").drop("score").withColumnRenamed("_own_score", "score")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group that shares at least 80 % of its five-word shingles."""
    return drop_near_duplicates(docs, k=5, percent=80)


def _rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    coded = encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), _rank_file())
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text, their number, and whether they decode to the text exactly."""
    coded = encode_documents(docs, _rank_file())
    same = F.coalesce(F.col("text").cast("binary"), F.lit(b"")) == F.col("decoded")
    return coded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "round_trip": same}).drop("decoded")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark's items, and whether that is too much."""
    found = contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth are passages of the benchmark."""
    found = contamination(docs, _table(spark, data_dir, "benchmark")).where(is_contaminated())
    return docs.join(found.select(F.col("doc_id").alias("_found_id")), F.col("doc_id") == F.col("_found_id"), "left_anti")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents: (doc_id, text)."""
    return drop_boilerplate(_table(spark, data_dir, "documents").select("doc_id", "text"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of the texts that recur across documents."""
    return drop_boilerplate(docs)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page: by the longest rule that fits its url, else by its template's purity under these rules."""
    host, path = url_parts(F.col("url"))
    pages = _table(spark, data_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    ruled = pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), ALLOWED + BLOCKED)).withColumn(
        "good", F.when(F.col("rule").isNotNull(), F.col("rule").isin(*ALLOWED)))
    allow = F.coalesce("good", F.col("purity") >= 0.5)
    return judge_urls(ruled).select(
        "page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "template", "purity")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike it is to that and to the next document."""
    return compare_with_edited(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted); fold 2 of 4 is never learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    learned = labelled_sample(docs, _table(spark, data_dir, "labels").where(_fold(4) != 2), "quality", QUALITY_SAMPLE)
    scored = score_quality(docs, train_quality(learned["text"], learned["label"]))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that more than one document has."""
    return repeated_passages(_table(spark, data_dir, "documents"), least=50)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model that never learns from fold 2 of 7."""
    scored = score_texts(_table(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 7 != 2")
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' Merkle proofs, checked with every seventh document (by its id's CRC-32) one character too long."""
    longer = F.when(_fold(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    manifest = merkle_manifest(_table(spark, data_dir, "documents"), changed={"n_chars": longer})
    return manifest.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", "verified")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of half as much again as the corpus takes of every document, sources by their weights."""
    checkpoint_root(spark)
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    named = number_within(docs.select("source").distinct(), "place", [], [source_key(F.col("source"))])
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), ((F.col("place") - 1) % len(SOURCE_WEIGHTS) + 1).cast("int"))
    mixed = mix_sources(docs, named.select("source", weight.alias("weight")), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match every item of the benchmark best."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
