"""Birth sheets: parsing, splicing, keys, revisions and shape rules on made-up sheets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyloft.operators.dimensions import calendar_dimension
from tallyloft.plans import births as B

T0 = dt.datetime(2025, 1, 10, 8, 0)
T1 = dt.datetime(2025, 3, 5, 8, 0)
SCHEMA = "source_file string, country string, received_at timestamp_ntz, line_no int, line string"
PLACES = "id long, city string, city_ascii string, country string"


def sheets(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def places(spark):
    # Made-up places; one name exists in two countries.
    return spark.createDataFrame([
        (20, "Tarrowby", "Tarrowby", "Maravia"), (10, "Tarrowby", "Tarrowby", "Elsewhere"),
        (30, "Ostmi", "Ostmi", "Maravia"), (40, "Lumzel Bay", "Lumzel Bay", "Maravia"),
    ], PLACES)


def base_rows():
    return [
        ("a.csv", "Maravia", T0, 1, "TIME_ID,Tarrowby (to 2009),Ostmi,Tarrowby (from 2010),Nowhere"),
        ("a.csv", "Maravia", T0, 2, "2009Q4,100,5,,1"),
        ("a.csv", "Maravia", T0, 3, "2010Q1,,6,120,"),
        ("a.csv", "Maravia", T0, 3, "2010Q1,,6,120,"),
        ("a.csv", "Maravia", T0, 4, "2010Q2,,,,"),
        ("b.csv", "Maravia", T0, 1, "time_id,Lumzel Bay"),
        ("b.csv", "Maravia", T0, 2, "2010Q1,7"),
    ]


def test_headers_keep_spelling_and_order(spark):
    h = B.birth_sheet_headers(sheets(spark, base_rows())).where("source_file = 'a.csv'").orderBy("position")
    assert [(r.position, r.column_name, r.quarter_column) for r in h.collect()] == [
        (1, "Tarrowby (to 2009)", "TIME_ID"), (2, "Ostmi", "TIME_ID"),
        (3, "Tarrowby (from 2010)", "TIME_ID"), (4, "Nowhere", "TIME_ID")]


def test_cells_keep_empty_as_null_and_repeats_once(spark):
    cells = B.birth_sheet_cells(sheets(spark, base_rows()))
    assert cells.where("source_file = 'a.csv'").count() == 3 * 4
    assert cells.where("source_file = 'a.csv' AND time_id = '2010Q2'").where(F.col("births_count").isNull()).count() == 4


def test_splice_joins_split_series(spark):
    s = B.birth_series_splice(sheets(spark, base_rows())).where("source_file = 'a.csv' AND area = 'Tarrowby'")
    got = {r.time_id: r.births_count for r in s.collect()}
    assert got == {"2009Q4": 100, "2010Q1": 120, "2010Q2": None}
    areas = {r.area for r in B.birth_series_splice(sheets(spark, base_rows())).collect()}
    assert areas == {"Tarrowby", "Ostmi", "Nowhere", "Lumzel Bay"}


def test_unpaired_to_column_keeps_its_name(spark):
    rows = [("c.csv", "Maravia", T0, 1, "Time_id,Ostmi (to 2009)"), ("c.csv", "Maravia", T0, 2, "2009Q1,4")]
    assert [r.area for r in B.birth_series_splice(sheets(spark, rows)).collect()] == ["Ostmi (to 2009)"]


def test_load_keys_within_country_and_quarantines_unmatched(spark):
    cal = calendar_dimension(spark)
    births = B.births_load(sheets(spark, base_rows()), places(spark), cal)
    got = {(r.time_id, r.city_id): r.births_count for r in births.collect()}
    assert got[("2009Q4", 20)] == 100 and got[("2010Q1", 20)] == 120
    assert got[("2010Q1", 40)] == 7 and got[("2010Q2", 30)] is None
    assert not any(k[1] == 10 for k in got)
    q = B.births_quarantine(sheets(spark, base_rows()), places(spark)).collect()
    assert [(r.area, r.cells, r.observed, r.reason) for r in q] == [("Nowhere", 3, 1, "unmatched_area")]


def test_latest_received_file_wins(spark):
    rows = base_rows() + [
        ("a_r2.csv", "Maravia", T1, 1, "Time_id,Ostmi"),
        ("a_r2.csv", "Maravia", T1, 2, "2010Q1,60"),
    ]
    births = B.births_load(sheets(spark, rows), places(spark), calendar_dimension(spark))
    assert births.where("time_id = '2010Q1' AND city_id = 30").first().births_count == 60


def test_non_integer_count_fails(spark):
    rows = base_rows() + [("b.csv", "Maravia", T0, 3, "2010Q2,7.5")]
    with pytest.raises(Exception, match="non-integer"):
        B.births_load(sheets(spark, rows), places(spark), calendar_dimension(spark)).collect()


def test_field_count_mismatch_fails(spark):
    rows = base_rows() + [("b.csv", "Maravia", T0, 3, "2010Q2,7,8")]
    with pytest.raises(Exception, match="field count"):
        B.birth_sheet_cells(sheets(spark, rows)).collect()


def test_repeated_quarter_fails(spark):
    rows = base_rows() + [("b.csv", "Maravia", T0, 3, "2010Q1,8")]
    with pytest.raises(Exception, match="quarter repeated"):
        B.birth_sheet_cells(sheets(spark, rows)).collect()


def test_quarter_outside_calendar_fails(spark):
    rows = base_rows() + [("b.csv", "Maravia", T0, 3, "1990Q1,8")]
    with pytest.raises(Exception, match="not in calendar"):
        B.births_load(sheets(spark, rows), places(spark), calendar_dimension(spark)).collect()


def test_shape_rules_first_broken_wins(spark):
    rows = base_rows() + [
        ("b.csv", "Maravia", T0, 3, "2010Q2,7,8"),
        ("b.csv", "Maravia", T0, 4, "2010q3,1"),
        ("b.csv", "Maravia", T0, 5, "2010Q4,x"),
        ("b.csv", "Maravia", T0, 6, "2010Q1,9"),
        ("c.csv", "Maravia", T0, 2, "2010Q1,1"),
    ]
    got = {(r.source_file, r.line_no): r.rule for r in B.birth_sheet_shape_check(sheets(spark, rows)).collect()}
    assert got == {("b.csv", 3): "field_count", ("b.csv", 4): "bad_quarter", ("b.csv", 5): "bad_count",
                   ("b.csv", 2): "repeated_quarter", ("b.csv", 6): "repeated_quarter",
                   ("c.csv", 2): "no_header"}


def test_annual_totals_skip_all_null_years(spark):
    births = spark.createDataFrame([("2010Q1", 1, 5), ("2010Q2", 1, None), ("2011Q1", 1, None)],
                                   "time_id string, city_id long, births_count int")
    got = [tuple(r) for r in B.births_annual_totals(births, calendar_dimension(spark)).collect()]
    assert got == [(1, 2010, 5, 1)]


def test_wide_staging_has_one_column_per_name_ignoring_case(spark):
    rows = base_rows() + [("d.csv", "Maravia", T1, 1, "TIME_ID,ostmi"), ("d.csv", "Maravia", T1, 2, "2011Q1,3")]
    cols = B.wide_staging_columns(sheets(spark, rows)).orderBy("received_at", "source_file", "position").collect()
    assert [c.column_name for c in cols] == ["Tarrowby (to 2009)", "Ostmi", "Tarrowby (from 2010)", "Nowhere", "Lumzel Bay"]
    wide = B.births_wide_staging(sheets(spark, rows))
    assert wide.count() == 5
    assert wide.where("source_file = 'd.csv'").first().counts == {"OSTMI": 3}
    repeated = [("e.csv", "Maravia", T1, k, line) for k, line in enumerate(["Time_id,Ostmi,OSTMI,ostmi", "2011Q1,,4,5", "2011Q2,,,"], 1)]
    assert [r.counts for r in B.births_wide_staging(sheets(spark, repeated)).orderBy("time_id").collect()] == [{"OSTMI": 4}, {"OSTMI": None}]
    row = wide.where("source_file = 'a.csv' AND time_id = '2009Q4'").first().counts
    assert row == {"TARROWBY (TO 2009)": 100, "OSTMI": 5, "TARROWBY (FROM 2010)": None, "NOWHERE": 1}


@pytest.mark.parametrize("lines, problem", [
    (["Time_id,Ostmi (to 2009),Ostmi (from 2010)", "2009Q1,4,x"], "non-integer birth count 'x'"),
    (["Time_id,Nowhere", "2009Q1,1.5"], "non-integer birth count '1.5'"),
    (["Time_id,Ostmi", "2009Q1,7\r"], "non-integer birth count"),
    (["Time_id,Ostmi", "2009Q1,7,8"], "field count differs"),
    (["Time_id,Ostmi", "2009Q1,7", "2009Q1,8"], "quarter repeated"),
    (["Time_id,Ostmi (to 2009),Ostmi (from 2010),Ostmi (from 2015)", "2009Q1,4,,"], "split more than once"),
])
def test_bad_lines_fail_whatever_is_read_from_them(spark, lines, problem):
    # Deliberately broken sheets, made up for this test.
    rows = [("bad.csv", "Maravia", T0, k + 1, line) for k, line in enumerate(lines)]
    with pytest.raises(Exception, match=problem):
        B.births_area_key_lookup(sheets(spark, rows), places(spark)).collect()


def test_more_cells_are_compared_by_more_tasks(spark):
    # Made-up counts of two cities, each quarter delivered twice.
    cells = spark.range(40).selectExpr(
        "cast(id % 20 as string) time_id", "id % 2 + 10 city_id", "timestamp_ntz'2025-01-01' received_at",
        "concat('f', id div 20) source_file", "1 position", "cast(id as int) births_count")
    latest = B.latest_per_key(cells, cells=50 * B.CELLS_A_TASK)
    assert {(r.time_id, r.births_count) for r in latest.collect()} == {(str(k), k + 20) for k in range(20)}
    assert latest.rdd.getNumPartitions() == 50


def test_latest_counts_of_a_place_are_not_dealt_out_again_to_be_summed(spark):
    # Made-up counts of one city in two quarters.
    cells = spark.createDataFrame([("2020Q1", 1, T0, "a.csv", 1, 5), ("2020Q2", 1, T0, "a.csv", 1, 6)],
                                  "time_id string, city_id long, received_at timestamp_ntz, source_file string, position int, births_count int")
    sums = B.latest_per_key(cells, cells=2).groupBy("city_id").agg(F.sum("births_count").alias("births"))
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r) for r in sums.collect()] == [(1, 11)]
