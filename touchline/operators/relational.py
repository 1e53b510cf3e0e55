"""Relational building blocks shared by the marts and analytics.

- ``team_rows``: one row per side of every match (the home/away reshaping many products need).
  It adds no shuffle and reads only the columns that are used.
- ``arg_max`` / ``arg_min``: the label at an extreme with explicit tie-breaking, as aggregate
  expressions that Spark partially aggregates.
- ``number_within``: gap-free 1..n numbering inside each scope (competition season), spread over
  ranges of the order, so that one large scope does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.sources.catalog import checkpoint_root

SCOPE = ["competition_id", "season"]
#: Match rows that one task sorts in about 125 MB.
ROWS_PER_SORT = 250_000


#: A team's own figures by their name in match rows, and its opponent's.
_OWN = {
    "name": "team_name", "goal_count": "goals_for", "goal_count_half_time": "half_time_goals_for", "shots": "shots_for",
    "shots_on_target": "shots_on_target_for", "yellow_cards": "yellow_cards_for", "red_cards": "red_cards_for",
    "fouls": "fouls_for", "possession": "possession_for", "first_half_cards": "first_half_cards_for",
    "second_half_cards": "second_half_cards_for", "goal_timings": "timings_for",
}
_OPPONENT = {
    "name": "opponent", "goal_count": "goals_against", "goal_count_half_time": "half_time_goals_against",
    "goal_timings": "timings_against",
}
_SHARED = ["game_week", "date_gmt", "total_goal_count", "attendance", "stadium_name", "referee"]


def team_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match: venue 'home' (team = home side) and 'away' (team = away side).

    Adds ``result`` ('W'/'D'/'L' from the team's view) and ``points`` (3/1/0).  Every field is an
    expression of its own, so a product reads only the match columns behind the fields it uses.
    """
    home = F.col("venue") == "home"

    def side(own: str, other: str) -> Column:
        return F.when(home, F.col(own)).otherwise(F.col(other))

    rows = matches.withColumn("venue", F.explode(F.array(F.lit("home"), F.lit("away")))).select(
        *SCOPE, "venue", *_SHARED,
        *[side(f"home_team_{c}", f"away_team_{c}").alias(name) for c, name in _OWN.items()],
        *[side(f"away_team_{c}", f"home_team_{c}").alias(name) for c, name in _OPPONENT.items()],
        side("team_a_xg", "team_b_xg").alias("xg_for"), side("team_b_xg", "team_a_xg").alias("xg_against"))
    return rows.withColumn("result", P.result_code("goals_for", "goals_against")).withColumn(
        "points", P.result_points("goals_for", "goals_against")
    )


def arg_max(label: Column | str, value: Column | str, *ties: Column | str) -> Column:
    """Label of the row with the largest ``value``; ties go to the smallest ``ties`` tuple.

    Rows with a NULL value must be filtered out beforehand.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(label, F.struct(-v, *ties))


def arg_min(label: Column | str, value: Column | str, *ties: Column | str) -> Column:
    """Label of the row with the smallest ``value``; ties go to the smallest ``ties`` tuple."""
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(label, F.struct(v, *ties))


def number_within(df: DataFrame, name: str, scope: Sequence[str], order: Sequence[Column | str],
                  count: str | None = None) -> DataFrame:
    """Add a gap-free 1-based number ``name`` per scope in the given total order, and ``count``, the scope's rows.

    The rows are dealt to partitions by ranges of (scope, order), so the largest scope is spread over
    as many tasks as it needs.  A row's number is its place in its partition plus the rows that the
    earlier partitions hold of its scope.  The placed rows are checkpointed, because ranges are cut by
    a sample and a second run of the plan could cut them elsewhere.  An empty scope numbers all rows.
    """
    checkpoint_root(df.sparkSession)
    keys = [*scope, *order]
    # The id's upper bits are the partition, its lower 33 bits the place of the row in it.
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "_place", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_place", 33)).checkpoint()
    earlier = Window.partitionBy(*scope).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(*scope, "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    starts = runs.select(*[F.col(c).alias(f"_own_{c}") for c in scope], F.col("_part").alias("_own_part"),
                         (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_start"),
                         F.sum("_rows").over(Window.partitionBy(*scope)).alias("_all"))
    same = F.col("_part") == F.col("_own_part")
    for c in scope:
        same = same & F.col(c).eqNullSafe(F.col(f"_own_{c}"))
    counted = [F.col("_all").alias(count)] if count else []
    return placed.join(starts, same).select(*df.columns, (F.col("_place") + F.col("_start")).alias(name), *counted)


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def broadcast_if_few(df: DataFrame, rows: int = 5000) -> DataFrame:
    """Mark a side of a join for broadcast if it has at most ``rows`` rows; Spark plans any other join itself."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def deal_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal about ``rows`` wide rows by ``keys`` to so many tasks that each can sort its share in memory.

    Up to the session's number of shuffle partitions, Spark chooses the number itself.
    """
    tasks = -(-rows // ROWS_PER_SORT)
    few = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*keys) if few else df.repartition(tasks, *keys)


def spread_work(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows to all shuffle partitions, by ``keys`` if given, for steps that cost far more than their bytes suggest.

    Spark joins small partitions by size and would leave such a step to one or two tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Double quotient, NULL when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def few_links(edges: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Edges (key..., a, b) that connect the same nodes, about one per node, for graphs with many links per node.

    All neighbours of a node ``a``, and the node itself, are linked to the smallest of them instead of to
    ``a``.  The result is checkpointed, so ``connected_groups`` can read it repeatedly.
    """
    checkpoint_root(edges.sparkSession)
    lowest = F.least("a", F.min("b").over(Window.partitionBy(*key, "a")))
    return edges.where("a is not null and b is not null").select(*key, F.array("a", "b").alias("ends"), lowest.alias("b")).select(
        *key, F.explode("ends").alias("a"), "b").distinct().checkpoint()


def connected_groups(edges: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Connected components of an undirected graph per ``key``: (key..., node, group).

    ``edges`` has the key columns plus ``a`` and ``b``; an edge from a node to itself keeps a lone
    node in the result.  A node's group is the smallest node reachable from it.  Every round hooks
    each node's neighbours to the smallest node it knows, first the larger neighbours, then the
    smaller ones, which shrinks any graph to one star per component in a logarithmic number of
    rounds.  Rounds go on until the links no longer change; each is checkpointed, which also cuts
    the lineage.
    """
    key = list(key)
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(*key, F.explode(F.array("a", "b")).alias("node")).distinct()
    links = edges.where("a != b").select(
        *key, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(*key, F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(*key, "a").agg(F.min(F.least("a", "b")).alias("low"))
        hooked = both.where("b > a").join(lowest, [*key, "a"]).select(
            *key, F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hooked.groupBy(*key, "a").agg(F.min("b").alias("low"))
        links = hooked.join(lowest, [*key, "a"]).select(
            *key, F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        ).where("a != b").distinct().checkpoint()
        digest = F.xxhash64(*key, "a", "b")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest.bitwiseAND(0xFFFFFFFF))).first()
        if state == before:
            break
        before = state
    return nodes.join(links.select(*key, F.col("a").alias("node"), F.col("b").alias("group")), [*key, "node"], "left").select(
        *key, "node", F.coalesce("group", "node").alias("group"))
