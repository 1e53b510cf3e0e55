"""Physical plan shape: no Python in relational products, few shuffles, pushdown into the scan."""

import os
import re

import pytest
from pyspark.sql import functions as F

from touchline.operators import relational
from touchline.operators.schema import promote_header
from touchline.plans import changes as CH
from touchline.plans import cleanse as C
from touchline.plans import marts as M
from touchline.plans import match_analytics as MA
from touchline.plans import models as MO
from touchline.plans import quality as Q
from touchline.plans import team_analytics as TA
from touchline.sources import raw as R

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return R.read_raw(spark, os.path.join(data_root, "sf0.001"), R.MATCHES)


@pytest.fixture(scope="module")
def stored(spark, raw, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cleansed") / "matches")
    C.cleansed_view(C.cleanse_matches(raw)).write.parquet(path)
    return spark.read.parquet(path)


def test_cleansing_is_one_scan_and_one_shuffle(raw):
    plan = physical(C.cleanse_matches(raw))
    assert not PYTHON_NODES.search(plan)
    assert plan.count("Exchange") == 1
    assert len(re.findall(r"FileScan parquet|Scan parquet", plan)) == 1


def test_cleansing_sorts_rows_once_after_the_shuffle_without_a_column_per_count(raw):
    plan = physical(C.cleanse_matches(raw))
    before, after = plan[plan.index("Exchange"):], plan[:plan.index("Exchange")]
    assert len(re.findall(r"\bSort \[", after)) == 1
    assert not re.search(r"\bSort \[", before)
    shuffled = C.valid_deliveries(C.validate(raw)).columns
    assert "counts" in shuffled and not {*C.REQUIRED_COUNTS, *C.OPTIONAL_COUNTS} & {*shuffled}


def test_more_rows_are_cleansed_by_more_tasks(raw, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_SORT", 10)
    assert re.search(rf"Exchange hashpartitioning\(.*, {-(-raw.count() // 10)}\)", physical(C.cleanse_matches(raw)))


def test_forecast_reads_crowds_once_for_each_kind_of_median(spark, stored):
    competitions = spark.createDataFrame([(1, 1)], "competition_id long, tier long")
    assert len(re.findall(r"FileScan parquet", physical(MO.attendance_forecast(stored, competitions)))) <= 5


def test_sparse_columns_are_counted_without_sorting_raw_texts(spark, data_root, raw):
    competitions = R.read_competitions(spark, os.path.join(data_root, "sf0.001"))
    assert "SortAggregate" not in physical(Q.columns_below_count(raw, competitions))


@pytest.mark.parametrize("product", [M.dim_goals, M.dim_fouls, M.dim_referee, M.dim_shooting, M.card_extremes,
                                     M.foul_extremes, TA.league_table, TA.head_to_head, TA.team_form,
                                     MA.goals_by_time_window, TA.first_goal_advantage])
def test_products_stay_in_the_jvm_and_scan_once(stored, product):
    plan = physical(product(stored))
    assert not PYTHON_NODES.search(plan)
    assert plan.count("Exchange") <= 3
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_team_totals_read_each_match_once(stored, monkeypatch):
    # Numbering stores the totals, which would hide from the plan how they are made.
    monkeypatch.setattr(M, "number_within", lambda df, name, *_: df.withColumn(name, F.lit(1)))
    plan = physical(M.dim_goals(stored))
    assert len(re.findall(r"FileScan parquet|Scan parquet", plan)) == 1
    assert "Join" not in plan


def test_filters_and_columns_reach_the_parquet_scan(stored):
    df = stored.where(F.col("season") == "2018/2019").select("competition_id", "home_team_goal_count")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2018/2019)]" in plan
    assert re.search(r"ReadSchema: struct<competition_id:bigint,season:string,home_team_goal_count:bigint>", plan)


def test_copies_are_told_apart_only_after_the_shuffle(raw):
    """Input splits of whole rows are neither sorted nor aggregated."""
    before_shuffle = physical(R.distinct_rows(raw)).split("Exchange")[-1]
    assert "Scan" in before_shuffle and "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_matches_delivered_again_are_found_without_sorting(raw):
    assert re.search(r"HashAggregate\(.*partial_min\(", physical(CH.match_change_log(raw)))


def test_header_promotion_joins_only_rows_that_read_like_the_header(spark):
    rows = spark.createDataFrame([("f", 0, "x"), ("f", 1, "1")], "source_file string, row_no long, _c0 string")
    plan = physical(promote_header(rows, "row_no", "source_file"))
    assert plan.count("Join") == 1 and "Union" in plan.split("Join")[0]
