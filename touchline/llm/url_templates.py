"""Judge urls by a tree of path templates per host.

1. A path's segments are generalised: runs of digits become ``0``, and a segment that only a
   small share of the host's urls have at its depth becomes ``*``.
2. Sibling branches below a host are merged into one ``**`` branch if what follows in them, and how it
   is labelled, is spread like in the host as a whole.
3. A template's purity is the share of good urls among its labelled ones, smoothed towards one half.
   Below that, there is evidence against the template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment is variable if a smaller part of the host's urls have it.  A share, so that it does not depend on how many urls are known.
LEAST_SHARE = 0.05
#: Largest part of a branch's urls that may be spread differently for it to be merged.
LARGEST_DIFFERENCE = 0.25
#: Weight of the share of one half, in labelled urls.
PRIOR_URLS = 4.0


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return _lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules, written like ``example.com/en/``, that fits; null if none does."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # a longer rule overrides a shorter one
        domain, slash, start = rule.partition("/")
        own = (host == domain) | F.endswith(host, F.lit("." + domain))
        fits = F.when(own & F.startswith(path, F.lit(slash + start)), F.lit(rule)).otherwise(fits)
    return fits


def judge_urls(urls: DataFrame, host: str = "host", path: str = "path", good: str = "good") -> DataFrame:
    """All rows of ``urls`` with ``template`` and ``purity``, learned from the labels in the boolean column ``good``.

    ``good`` is null for urls without a label.  Null hosts and paths count as empty.  A template
    without labelled urls has a purity of one half.
    """
    shape = F.regexp_replace(F.coalesce(F.col(path), F.lit("")), "[0-9]+", "0")
    marked = urls.withColumns({"_host": F.coalesce(F.col(host), F.lit("")), "_shape": shape})
    shapes = marked.groupBy("_host", "_shape").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(good)).alias("n_good"), F.count_if(~F.col(good)).alias("n_bad"))
    parts = shapes.select("*", F.posexplode(F.split("_shape", "/")).alias("depth", "segment"))
    common = parts.groupBy("_host", "depth", "segment").agg(F.sum("n").alias("urls"))
    size = shapes.groupBy("_host").agg(F.sum("n").alias("all_urls"))
    general = parts.join(common.join(size, "_host"), ["_host", "depth", "segment"]).groupBy("_host", "_shape", "n", "n_good", "n_bad").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("depth", F.when(
            F.col("urls") >= LEAST_SHARE * F.col("all_urls"), F.col("segment")).otherwise("*").alias("segment")))), lambda x: x.segment).alias("segments"))
    branches = general.withColumns({
        "branch": F.coalesce(F.get("segments", F.lit(1)), F.lit("")),
        "below": F.array_join(F.slice("segments", 3, F.greatest(F.size("segments"), F.lit(1))), "/")})

    # Compare the spread of (what follows, label) in each branch with that in the whole host.
    kinds = branches.select("_host", "branch", F.inline(F.array(
        F.struct("below", F.lit(1).alias("label"), F.col("n_good").alias("urls")),
        F.struct("below", F.lit(0).alias("label"), F.col("n_bad").alias("urls")),
        F.struct("below", F.lit(-1).alias("label"), (F.col("n") - F.col("n_good") - F.col("n_bad")).alias("urls"))))).where("urls > 0")
    in_branch = kinds.groupBy("_host", "branch", "below", "label").agg(F.sum("urls").alias("urls"))
    in_host = in_branch.groupBy("_host", "below", "label").agg(F.sum("urls").alias("host_urls"))
    branch_size = in_branch.groupBy("_host", "branch").agg(F.sum("urls").alias("branch_total"))
    host_size = in_branch.groupBy("_host").agg(F.sum("urls").alias("host_total"))
    alike = in_branch.join(in_host, ["_host", "below", "label"]).join(branch_size, ["_host", "branch"]).join(host_size, "_host").groupBy(
        "_host", "branch").agg(F.sum(F.least(F.col("urls") / F.col("branch_total"), F.col("host_urls") / F.col("host_total"))).alias("common"))
    merged = branches.join(alike, ["_host", "branch"]).withColumn("template", F.concat_ws(
        "/", "_host", F.when(F.col("common") >= 1 - LARGEST_DIFFERENCE, "**").otherwise(F.col("branch")), "below"))

    purity = merged.groupBy("template").agg(
        ((F.sum("n_good") + PRIOR_URLS / 2) / (F.sum("n_good") + F.sum("n_bad") + PRIOR_URLS)).alias("purity"))
    judged = merged.select("_host", "_shape", "template").join(purity, "template")
    return marked.join(judged, ["_host", "_shape"], "left").drop("_host", "_shape")
