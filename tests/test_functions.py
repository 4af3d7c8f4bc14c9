"""Column expressions: exact rounding, strict integers, SQL-style text and arrays."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloft.functions import (
    blank_to_null, concat_strict, element_1based, exact_percent, exact_round_div, is_int32_text,
    json_each_text, percent_label, position_1based, row_to_json, split_literal, strict_int32,
    strip_chars, to_int32,
)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_exact_round_div_rounds_half_away_from_zero(spark):
    data = [(1, 8), (-1, 8), (1, -8), (2, 3), (0, 5), (None, 3), (7, None), (5, 1000)]
    got = one(spark, exact_round_div("n", "d"), data, "n long, d long")
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("-0.13"), Decimal("0.67"),
                   Decimal("0.00"), None, None, Decimal("0.01")]


def test_exact_round_div_zero_denominator_fails(spark):
    with pytest.raises(Exception, match="division by zero"):
        one(spark, exact_round_div("n", "d"), [(1, 0)], "n long, d long")


def test_exact_round_div_large_denominator_is_exact(spark):
    # 2 * 10^7 - 1 over 2 * 10^9: 0.9999999.. percent, rounds to 1.00 only if exact.
    got = one(spark, exact_percent("n", "d"), [(19999999, 2000000000), (19999, 2000000000)],
              "n long, d long")
    assert got == [Decimal("1.00"), Decimal("0.00")]


def test_percent_label_keeps_scale(spark):
    got = one(spark, percent_label(exact_percent(F.col("n") - F.col("d"), F.col("d"))),
              [(20385, 21405), (21405, 20712), (20000, 20000), (19999, 20000), (None, 1)],
              "n long, d long")
    assert got == ["-4.77%", "3.35%", "0.00%", "-0.01%", None]


@pytest.mark.parametrize("text,valid,value", [
    ("12", True, 12), ("007", True, 7), ("+5", True, 5), ("-0", True, 0),
    ("2147483647", True, 2147483647), ("-2147483648", True, -2147483648),
    ("2147483648", False, None), ("00000000000000000042", True, 42),
    ("12.5", False, None), ("", False, None), (" 1", False, None), ("1 ", False, None),
    ("--1", False, None), ("1e3", False, None),
])
def test_int32_text(spark, text, valid, value):
    row = spark.createDataFrame([(text,)], "t string").select(
        is_int32_text("t").alias("ok"), to_int32("t").alias("v")).first()
    assert (row.ok, row.v) == (valid, value)


def test_strict_int32_fails_on_bad_text(spark):
    df = spark.createDataFrame([("12",), (None,), ("1.5",)], "t string")
    with pytest.raises(Exception, match="not an integer"):
        df.select(strict_int32("t")).collect()
    ok = spark.createDataFrame([("12",), (None,), ("-007",)], "t string")
    assert [r[0] for r in ok.select(strict_int32("t")).collect()] == [12, None, -7]


def test_blank_to_null_and_strip(spark):
    data = [("",), (" ",), (None,), ("-",), ("09-123 4567",)]
    assert one(spark, blank_to_null("t"), data, "t string") == [None, " ", None, "-", "09-123 4567"]
    assert one(spark, strip_chars(blank_to_null("t"), "- "), data, "t string") == [
        None, "", None, "", "091234567"]


def test_concat_strict_is_null_if_any_part_null(spark):
    got = one(spark, concat_strict("a", F.lit(", "), "b"), [("x", "y"), ("x", None)], "a string, b string")
    assert got == ["x, y", None]


def test_split_literal(spark):
    got = one(spark, split_literal("t", "."), [("a.b..c",), ("",), ("a.",)], "t string")
    assert got == [["a", "b", "", "c"], [], ["a", ""]]


def test_one_based_arrays(spark):
    df = spark.createDataFrame([(["Q1", "Q2", "Q3", "Q4"],)], "a array<string>")
    row = df.select(element_1based("a", 1), element_1based("a", 5), position_1based("a", "Q3"),
                    position_1based("a", "Q9")).first()
    assert tuple(row) == ("Q1", None, 3, None)


def test_row_to_json_round_trip_keeps_nulls(spark):
    df = spark.createDataFrame([("2020Q1", 5, None)], "time_id string, a int, b int")
    j = df.select(row_to_json("time_id", "a", "b").alias("j"))
    assert j.first().j == '{"time_id":"2020Q1","a":5,"b":null}'
    pairs = j.select(F.explode(json_each_text("j"))).collect()
    assert sorted((k, v) for k, v in pairs) == [("a", "5"), ("b", None), ("time_id", "2020Q1")]
