"""A Merkle manifest of a document table: one root digest, and for every document the proof of its place.

Each language's documents form a tree, and the trees' roots form one more tree.  The siblings of a
node stand at fixed distances before and after it, so one ``lag`` or ``lead`` column for each distance
supplies them; the node's slot in its run says which of them count, and the first child of each run
then carries the parent.  Windows never hold a whole language: the positions are cut into blocks of
whole subtrees, and the blocks' roots are the leaves of the next, much smaller storey.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.relational import broadcast_if_few, number_within

#: Fields that a leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Leaves in a block at most; a block is a window of its own.
BLOCK = 1024


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the joined parts; null parts count as empty."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document: every field as its UTF-8 length, ``:`` and value, or ``-`` if it is null."""
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings, level by level, lead to."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> tuple[DataFrame, list[str]]:
    """Add the siblings of every level within a block, and on a block's first row the block's root.

    A node is carried by the row of its first leaf.  A level exists while its tree has several nodes.
    """
    block = Window.partitionBy("tree", "block").orderBy("place")
    rows, names, step = nodes.withColumn("node", F.col("digest")), [], 1
    for level in range(levels):
        slot = F.floor(F.col("place") / step) % fan_out
        before = [F.when(slot >= d, F.lag("node", d * step).over(block)) for d in range(fan_out - 1, 0, -1)]
        after = [F.when(slot + d < fan_out, F.lead("node", d * step).over(block)) for d in range(1, fan_out)]
        names.append(f"level_{level}")
        rows = rows.withColumn(names[-1], F.when(
            (F.col("place") % step == 0) & (F.col("size") > step),
            F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))))
        own = F.col(names[-1])
        rows = rows.withColumn("node", F.when(
            own.isNotNull() & (slot == 0), digest(F.col("node"), own["after"])).otherwise(F.col("node")))
        step *= fan_out
    return rows, names


def prove(nodes: DataFrame, fan_out: int = 2, block_size: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The path of every leaf to its tree's root, and the roots.

    ``nodes`` holds tree, position (from 1, without gaps), size (leaves in the tree) and digest.  The
    first result has all its columns, ``root`` and ``path``: from the leaf upward, the joined digests of
    the siblings before and after the node.  The second has one row per tree: tree and root.
    """
    levels = 1
    while fan_out ** (levels + 1) <= block_size:
        levels += 1
    width = fan_out**levels
    blocked = nodes.withColumn("place", F.col("position") - 1).withColumn("block", F.floor(F.col("place") / width))
    climbed, names = _climb(blocked, fan_out, levels)
    tops = climbed.where(F.col("place") % width == 0).select(
        "tree", (F.col("block") + 1).alias("position"), F.ceil(F.col("size") / width).alias("size"),
        F.col("node").alias("digest")).checkpoint()
    if tops.where("size > 1").isEmpty():
        roots = tops.select("tree", F.col("digest").alias("root"))
        above = tops.withColumns({"root": F.col("digest"), "path": F.array().cast("array<struct<before:string,after:string>>")})
    else:
        above, roots = prove(tops, fan_out, block_size)
    above = above.select("tree", (F.col("position") - 1).alias("block"), "root", F.col("path").alias("above"))
    # A row under a node finds the node's siblings on the nearest row above it that carries one.
    so_far = Window.partitionBy("tree", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    paths = climbed.select(*nodes.columns, "block", *(F.last(n, ignorenulls=True).over(so_far).alias(n) for n in names))
    own = F.filter(F.array(*names), lambda level: level.isNotNull())
    return paths.join(above, ["tree", "block"]).select(*nodes.columns, "root", F.concat(own, "above").alias("path")), roots


def merkle_manifest(docs: DataFrame, fan_out: int = 2, changed: dict[str, Column] | None = None,
                    block_size: int = BLOCK) -> DataFrame:
    """Digest a document table into one root, and check every document against it.

    Reads the columns in ``FIELDS``; others may have any name and are left out.  Within a language
    documents are ordered by doc_id (nulls first, repeated ids by their digests); the languages are
    ordered bytewise, null first.  Runs of ``fan_out`` nodes become their digest until one is left.

    ``changed`` replaces fields of the documents that are checked, as if they had been altered after
    the manifest was made.  Returns one row per document: doc_id, leaf, subroot, root, path (siblings
    before and after, level by level), folded_root (from the checked document and its path) and
    verified.  An empty table gives no rows.
    """
    leaves = docs.select("doc_id", leaf_digest().alias("digest"), leaf_digest(**(changed or {})).alias("checked"),
                         F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"))
    proven, subroots = prove(number_within(leaves, "position", ["tree"], ["doc_id", "digest"], count="size"), fan_out, block_size)
    named = subroots.select(F.col("tree").alias("name"), F.col("root").alias("digest"), F.lit("").alias("tree"))
    tops, _ = prove(number_within(named, "position", [], ["name"], count="size"), fan_out, block_size)
    tops = tops.select(F.col("name").alias("tree"), F.col("root").alias("top"), F.col("path").alias("above")).checkpoint()
    path = F.concat("path", "above")
    return proven.join(broadcast_if_few(tops), "tree").select(
        "doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"), path.alias("path"),
        fold(F.col("checked"), path).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf upward, left to right."""
    return digest(*[F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")])
