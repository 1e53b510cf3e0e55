"""Numbering rows within scopes, compared with a sort in Python."""

import pytest
from pyspark.sql import functions as F

from touchline.operators.relational import number_within


@pytest.mark.parametrize("scope", [["league"], []])
@pytest.mark.parametrize("falling", [False, True])
def test_numbers_have_no_gaps_whatever_the_partitions(spark, scope, falling):
    rows = [("hot" if i % 3 else None if i % 5 == 0 else f"l{i % 7}", i * 7919 % 10007) for i in range(3000)]
    df = spark.createDataFrame(rows, "league string, points long").repartition(7)
    rows_out = number_within(df, "n", scope, [F.desc("points") if falling else "points"], count="size").collect()
    got = {(r.league, r.points): r.n for r in rows_out}
    seen, want = {}, {}
    for league, points in sorted(rows, key=lambda r: r[1], reverse=falling):
        key = league if scope else ""
        want[league, points] = seen[key] = seen.get(key, 0) + 1
    assert got == want
    assert all(r["size"] == seen[r.league if scope else ""] for r in rows_out)


def test_one_season_is_spread_over_several_tasks(spark):
    df = spark.range(20000).select(F.lit("open league").alias("league"), (F.col("id") * 7919 % 20011).alias("points"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_within(df, "n", ["league"], ["points"])
        assert numbered.select(F.max("n"), F.count_distinct("n")).first() == (20000, 20000)
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        assert "Window [row_number" not in plan
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table(spark):
    assert number_within(spark.range(0), "n", [], ["id"]).collect() == []
