"""Column functions and schema rules on small literal rows, including malformed values."""

import datetime as dt

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from touchline.functions import parsing as P
from touchline.operators.relational import preview
from touchline.operators.schema import (
    cast_columns,
    clean_names,
    infer_types,
    normalize_player_name,
    promote_header,
    reorder_columns,
    sanitize_match_name,
)
from touchline.operators.profile import column_profile, columns_below_max, columns_with_nulls, total_nulls


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_timings_split_and_minutes(spark):
    df = one_column(spark, ["3,45'2,90'11", None, "", " 7,7 "])
    got = [r[0] for r in df.select(P.parse_minutes("c")).collect()]
    assert got == [[3, 45, 90], [], [], [7, 7]]
    valid = [r[0] for r in one_column(spark, ["1,x2", "12,,3", "5", None]).select(P.timings_valid("c")).collect()]
    assert valid == [False, False, True, True]


def test_added_time_tokens(spark):
    got = one_column(spark, ["3,45'2,90'11", None]).select(P.added_time_tokens("c")).collect()
    assert [r[0] for r in got] == [[45, 90], []]


def test_kickoff_parsing(spark):
    values = ["Jan 1 2019 - 12:05am", "Sep 01 2018 - 12:30PM", "Aug 10 2018 - 7:00pm", "junk", "TBC",
              "Feb 30 2019 - 1:00pm", "Aug 10 2018 - 13:00pm", None, "aug 10 2018 - 7:00pm"]
    got = [r[0] for r in one_column(spark, values).select(P.parse_kickoff("c")).collect()]
    assert got == [dt.datetime(2019, 1, 1, 0, 5), dt.datetime(2018, 9, 1, 12, 30), dt.datetime(2018, 8, 10, 19, 0),
                   None, None, None, None, None, None]


def test_iso_week_at_year_end(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 15, 0),)], "t timestamp_ntz")
    r = df.select(F.year("t"), F.weekofyear("t")).first()
    assert (r[0], r[1]) == (2018, 1)


def test_kickoff_as_utc_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 8, 10, 19, 0),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = df.select(F.unix_micros(P.kickoff_utc("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2018, 8, 10, 19, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_parenthesized_parts(spark):
    df = one_column(spark, ["A (X)", "B", "C ()", "D (Y) e (Z)"])
    got = df.select(P.extract_parenthesized("c"), P.strip_parenthesized("c")).collect()
    assert [tuple(r) for r in got] == [("X", "A"), (None, "B"), ("", "C"), ("Y", "D e")]


def test_rounded_ratio_rounds_exact_binary_value(spark):
    df = spark.createDataFrame([(0, 0), (1, 8), (1, 40), (3, 40), (5, 8), (0, None), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(P.rounded_ratio("n", "d")).collect()]
    assert got == [0.0, 0.12, 0.03, 0.07, 0.62, 0.0, None]


def test_rounded_ratio_matches_python_round(spark):
    pairs = [(n, d) for d in range(1, 121) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r[0], r[1]): r[2] for r in df.select("n", "d", P.rounded_ratio("n", "d")).collect()}
    assert all(got[(n, d)] == (0.0 if n == 0 else round(n / d, 2)) for n, d in pairs)


def test_rounded_ratio_zero_shots_is_an_error(spark):
    if spark.conf.get("spark.sql.ansi.enabled") != "true":
        pytest.skip("division by zero only raises under ANSI mode")
    with pytest.raises(ArithmeticException):
        spark.createDataFrame([(1, 0)], "n long, d long").select(P.rounded_ratio("n", "d")).collect()


def test_number_text_rules(spark):
    df = one_column(spark, [" 12 ", "1O", "N/A", "-3", "", None, "1.37", "1e3", "1d"])
    rows = df.select(P.digits_to_long("c"), P.signed_to_long("c"), P.numeric_to_double("c")).collect()
    assert [tuple(r) for r in rows] == [
        (12, 12, 12.0), (None, None, None), (None, None, None), (None, -3, -3.0), (None, None, None),
        (None, None, None), (None, None, 1.37), (None, None, 1000.0), (None, None, None),
    ]


def test_name_rules():
    assert normalize_player_name("Odds (Home)") == "odds_(home)"
    assert sanitize_match_name("Odds (Home)") == "odds__home_"
    assert sanitize_match_name("a,b;c{d}e=f\tg\nh") == "a_b_c_d_e_f_g_h"
    assert sanitize_match_name("pre-match PPG (Home)") == "pre-match_ppg__home_"
    with pytest.raises(ValueError):
        clean_names(["A B", "a_b"], normalize_player_name)


def test_type_inference_rules(spark):
    df = spark.createDataFrame(
        [("1", "1.0", "1", "1", "1d", "1e3", None), ("2", "2", None, "N/A", "2", " 2 ", None)],
        "a string, b string, c string, d string, e string, f string, g string",
    )
    assert infer_types(df) == {"a": "bigint", "b": "double", "c": "double", "d": "string", "e": "string",
                               "f": "double", "g": "double"}


def test_profile_reports(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, 3)], "a long, b long")
    profile = column_profile(df, "t")
    assert total_nulls(profile).first()["null_cells"] == 3
    assert sorted(r["column_name"] for r in columns_with_nulls(profile).collect()) == ["a", "b"]
    assert [r["column_name"] for r in columns_below_max(profile).collect()] == ["b"]
    everything_null = spark.createDataFrame([(None, None), (1, 1)], "a long, b long")
    assert columns_below_max(column_profile(everything_null, "t")).count() == 0


def test_empty_text_counts_as_present(spark):
    df = spark.createDataFrame([("",), (None,)], "a string")
    row = column_profile(df, "t").first()
    assert (row["row_count"], row["non_null_count"], row["data_type"]) == (2, 1, "string")


def test_promote_header_per_group(spark):
    rows = [("f1", 0, "x", "y"), ("f1", 1, "1", "2"), ("f1", 2, "x", "y"), ("f2", 5, "x", "y"), ("f2", 6, "3", None)]
    df = spark.createDataFrame(rows, "source_file string, row_no long, _c0 string, _c1 string")
    out = promote_header(df, "row_no", "source_file")
    assert out.columns == ["source_file", "x", "y"]
    assert sorted(tuple(r) for r in out.collect()) == [("f1", "1", "2"), ("f1", "x", "y"), ("f2", "3", None)]


def test_promote_header_rejects_mixed_headers(spark):
    rows = [("f1", 0, "x"), ("f1", 1, "1"), ("f2", 0, "z"), ("f2", 1, "2")]
    df = spark.createDataFrame(rows, "source_file string, row_no long, _c0 string")
    with pytest.raises(ValueError):
        promote_header(df, "row_no", "source_file")


def test_reorder_adds_typed_nulls(spark):
    df = spark.createDataFrame([(1, "a")], "x long, y string")
    out = reorder_columns(df, ["y", "z", "x"], {"z": "long"})
    assert out.columns == ["y", "z", "x"] and out.schema["z"].dataType.simpleString() == "bigint"
    assert tuple(out.first()) == ("a", None, 1)


def test_strict_cast_fails_on_malformed_values(spark):
    good = spark.createDataFrame([("1", "x")], "a string, b string")
    assert tuple(cast_columns(good, {"a": "long"}).first()) == (1, "x")
    bad = spark.createDataFrame([("1O",)], "a string")
    with pytest.raises(Exception, match="cannot convert 1O"):
        cast_columns(bad, {"a": "long"}).collect()


def test_preview_is_ordered_top_k(spark):
    df = spark.createDataFrame([(i, 10 - i) for i in range(10)], "a long, b long")
    assert [r["a"] for r in preview(df, ["b"], 3).collect()] == [9, 8, 7]


def test_connected_groups(spark):
    from touchline.operators.relational import connected_groups

    edges = [(1, "d", "c"), (1, "c", "b"), (1, "b", "a"), (1, "x", "y"), (2, "a", "z")]
    df = spark.createDataFrame(edges, "k long, a string, b string")
    got = {(r["k"], r["node"]): r["group"] for r in connected_groups(df, ["k"]).collect()}
    assert got == {(1, "a"): "a", (1, "b"): "a", (1, "c"): "a", (1, "d"): "a", (1, "x"): "x", (1, "y"): "x",
                   (2, "a"): "a", (2, "z"): "a"}


def test_few_links_connect_the_same_nodes(spark):
    from touchline.operators.relational import connected_groups, few_links

    league = [("x", a, b) for a in range(12) for b in range(12) if a != b]
    edges = spark.createDataFrame([*league, ("x", 20, 21), ("x", 22, 21), ("y", 5, 5)], "k string, a long, b long")
    few = few_links(edges, ["k"])
    assert few.where("a < 12 and k = 'x'").count() == 12
    assert sorted(connected_groups(few, ["k"]).collect()) == sorted(connected_groups(edges, ["k"]).collect())
