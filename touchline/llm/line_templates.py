"""Drop boilerplate lines: a fixed-depth tree of line templates and how often they recur across documents.

1. Runs of digits count as a variable field.  A line then falls into the leaf of its token count and
   its first three tokens.
2. In a leaf with several different lines, a position where no token stands in half of them is a
   variable field too.  Lines that agree with at least 70 % fixed tokens share the leaf's template;
   any other line is its own template.
3. A line is known if its template, its first or its last words recur in several documents, so a line
   with an edited word is known too.  The other lines are a document's own text; where they are less
   than a tenth of it, the document is an edited copy and has none.
4. A template is boilerplate if it recurs with different own texts, wherever in the document these are,
   so a block of lines goes as a whole.  Exact copies count once, however many there are.  Copied text
   is kept for near-duplicate detection to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources.catalog import checkpoint_root

DEPTH = 3
FIELD = "<*>"
LEAST_FIXED = 0.7
#: Words at the beginning and at the end of a line by which it is known.
EDGE = 5
#: Of a document's characters, the part that its own lines must have.
LEAST_OWN = 0.1
#: Of all different documents with a template, the part that must have an own text that no other has.
LEAST_VARIED = 0.3


def _masked_lines(text: Column) -> Column:
    return F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "[0-9]+", FIELD), "\n")


def _leaf(line: Column) -> Column:
    tokens = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(tokens, F.substring_index(line, " ", DEPTH))


def _edge(line: Column, words: int) -> Column:
    return F.xxhash64(F.substring_index(line, " ", words), F.lit(words))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: its leaf and hashes of the masked line, its beginning and its end, and its length."""
    masked = docs.where("doc_id is not null and text is not null").select("doc_id", _masked_lines(F.col("text")).alias("masked"))
    each = F.transform("masked", lambda line, at: F.struct(
        at.alias("line_no"), _leaf(line).alias("leaf"), F.xxhash64(line).alias("line"),
        _edge(line, EDGE).alias("begin"), _edge(line, -EDGE).alias("end"), F.length(line).alias("size"), (F.trim(line) == "").alias("blank")))
    return masked.select("doc_id", F.inline(each)).where("not blank").drop("blank")


def _leaf_templates(docs: DataFrame, lines: DataFrame, least: int) -> DataFrame:
    """(leaf, line, template) for the lines that share the template of a leaf with variable fields."""
    different = lines.select("leaf", "line").distinct().groupBy("leaf").count().where(F.col("count") >= least).select("leaf")
    masked = docs.where("text is not null").select(F.explode(_masked_lines(F.col("text"))).alias("masked"))
    members = masked.select(_leaf(F.col("masked")).alias("leaf"), F.xxhash64("masked").alias("line"), "masked").join(
        different, "leaf").dropDuplicates(["leaf", "line"]).select("leaf", "line", F.split("masked", " ").alias("tokens")).checkpoint()
    size = members.groupBy("leaf").agg(F.count(F.lit(1)).alias("lines"))
    tokens = members.select("leaf", F.posexplode("tokens").alias("at", "token")).groupBy("leaf", "at", "token").count()
    top = tokens.groupBy("leaf", "at").agg(F.max_by(F.struct("token", "count"), F.struct("count", "token")).alias("top"))
    fixed = top.join(size, "leaf").where("2 * top.count >= lines").groupBy("leaf").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "top.token"))).alias("fixed"))
    agreeing = F.size(F.filter("tokens", lambda token, at: F.get("tokens", at) == F.element_at("fixed", at)))
    return members.join(fixed, "leaf").where(
        (F.size("fixed") >= LEAST_FIXED * F.size("tokens")) & (agreeing == F.size("fixed"))
    ).select("line", F.xxhash64("leaf", F.lit(FIELD)).alias("template"))


def boilerplate_lines(docs: DataFrame, least_documents: int = 5) -> DataFrame:
    """The boilerplate lines of each document: (doc_id, line_numbers), counted from 0, for documents that have any.

    Reads only ``doc_id`` (unique) and ``text``.  A template is boilerplate if at least
    ``least_documents`` documents show it that differ in their own text.  Blank lines are never
    boilerplate; null texts and rows without doc_id have none.
    """
    checkpoint_root(docs.sparkSession)
    lines = _lines(docs).checkpoint()
    shared = _leaf_templates(docs, lines, least_documents)
    parsed = lines.join(shared, "line", "left").withColumn("template", F.coalesce("template", "line"))
    marks = parsed.select("doc_id", "line_no", "begin", "size", F.inline(F.array(*(
        F.struct(F.col(c).alias("mark"), F.lit(c == "template").alias("whole")) for c in ("template", "begin", "end")))))
    common = marks.select("mark", "doc_id").distinct().groupBy("mark").agg(F.count(F.lit(1)).alias("documents")).where(
        F.col("documents") >= least_documents).select("mark")
    known = marks.join(common, "mark").groupBy("doc_id", "line_no", "begin", "size").agg(
        F.max(F.when(F.col("whole"), F.col("mark"))).alias("template")).checkpoint()

    # What is left of a document's sums without its known lines is its own text.
    whole = lines.groupBy("doc_id").agg(F.bit_xor("line").alias("text"), F.bit_xor("begin").alias("begins"), F.sum("size").alias("chars"))
    part = known.groupBy("doc_id").agg(F.bit_xor("begin").alias("known_begins"), F.sum("size").alias("known_chars"))
    own = F.when(F.col("chars") - F.col("known_chars") >= LEAST_OWN * F.col("chars"), F.col("begins").bitwiseXOR(F.col("known_begins"))).otherwise(0)
    texts = whole.join(part, "doc_id").select("doc_id", "text", own.alias("own"))
    recurring = known.where("template is not null").select("doc_id", "line_no", "template")
    different = recurring.join(texts, "doc_id").groupBy("template", "text").agg(F.min("own").alias("own"))
    boilerplate = different.groupBy("template", "own").agg(F.count(F.lit(1)).alias("texts")).groupBy("template").agg(
        F.count(F.lit(1)).alias("varied"), F.sum("texts").alias("texts")).where(
        (F.col("varied") >= least_documents) & (F.col("varied") >= LEAST_VARIED * F.col("texts"))).select("template")
    return recurring.join(boilerplate, "template").groupBy("doc_id").agg(F.collect_set("line_no").alias("line_numbers"))


def drop_boilerplate(docs: DataFrame, least_documents: int = 5) -> DataFrame:
    """Take the boilerplate lines out of every text; all rows, other columns and other lines stay as they are.

    ``n_chars``, where ``docs`` has it, is set to the new length of a text that lost lines.
    """
    found = boilerplate_lines(docs, least_documents).select(F.col("doc_id").alias("_found_id"), F.col("line_numbers").alias("_dropped"))
    both = docs.join(found, F.col("doc_id") == F.col("_found_id"), "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_dropped")
    both = both.withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")))
    if "n_chars" in docs.columns:
        both = both.withColumn("n_chars", F.when(F.col("_dropped").isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType)))
    return both.select(*[both[c] for c in docs.columns])
