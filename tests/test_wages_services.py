"""Earnings returns and the services directory on made-up rows."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyloft.operators.dimensions import calendar_dimension, gender_dimension
from tallyloft.plans import ece as E
from tallyloft.plans import wages as W
from tallyloft.sources.raw import ECE_COLUMNS

from .compare import shuffled_rows

WAGES = "time_id string, region string, gender string, ordinary_time_weekly decimal(18,2), overtime_weekly decimal(18,2), country string"
PLACES = "id long, city string, city_ascii string, country string"


def places(spark):
    # Made-up places; Tarrowby exists in two countries.
    return spark.createDataFrame([(20, "Tarrowby", "Tarrowby", "Maravia"), (10, "Tarrowby", "Tarrowby", "Elsewhere"),
                                  (30, "Ostmi", "Ostmi", "Maravia")], PLACES)


def returns(spark):
    return spark.createDataFrame([
        ("2020Q1", "Tarrowby", "Male", D("1000.00"), D("10.00"), "MARAVIA"),
        ("2020Q1", "Tarrowby", "Male", D("1000.00"), D("10.00"), "MARAVIA"),
        ("2020Q1", "Tarrowby", "FEMALE", D("900.00"), None, "Maravia"),
        ("2020Q1", "Ostmi", "female", D("800.00"), D("5.00"), "Maravia"),
        ("2020Q1", "Ostmi", "female", D("801.00"), D("5.00"), "Maravia"),
        ("2020Q1", "Ostmi", "Unknown", D("1.00"), D("1.00"), "Maravia"),
        ("2020Q1", "Ostmi ", "Male", D("1.00"), D("1.00"), "Maravia"),
        ("2020Q2", "Tarrowby", "Male", D("1100.00"), D("10.00"), "Maravia"),
    ], WAGES)


def test_earnings_load_and_quarantine_partition_the_distinct_rows(spark):
    g = gender_dimension(spark)
    loaded = W.wage_returns_load(returns(spark), places(spark), g)
    quarantined = W.wage_returns_quarantine(returns(spark), places(spark), g)
    got = {(r.time_id, r.city_id, r.gender_id): (r.ordinary_time_weekly, r.overtime_weekly) for r in loaded.collect()}
    assert got == {("2020Q1", 20, 1): (D("1000.00"), D("10.00")), ("2020Q1", 20, 2): (D("900.00"), None),
                   ("2020Q2", 20, 1): (D("1100.00"), D("10.00"))}
    reasons = sorted((r.region, r.gender, r.reason) for r in quarantined.collect())
    assert reasons == [("Ostmi", "Unknown", "unknown_gender"), ("Ostmi", "female", "conflicting_values"),
                       ("Ostmi", "female", "conflicting_values"), ("Ostmi ", "Male", "unmatched_region")]
    assert loaded.count() + quarantined.count() == returns(spark).distinct().count()


def test_gender_lookup_ignores_case(spark):
    got = {r.gender: (r.gender_id, r.rows) for r in W.wage_gender_lookup(returns(spark), gender_dimension(spark)).collect()}
    assert got["FEMALE"] == (2, 1) and got["female"] == (2, 2) and got["Unknown"] == (None, 1)


def test_mean_skips_rows_with_a_missing_part(spark):
    g = gender_dimension(spark)
    earnings = W.wage_returns_load(returns(spark), places(spark), g)
    dim = places(spark).withColumn("admin_name", F.col("country"))
    mean = {r.time_id: (r.avg_salary, r.rows) for r in W.wage_quarterly_mean(earnings, dim).collect()}
    assert mean == {"2020Q1": (1010.0, 2), "2020Q2": (1110.0, 1)}
    growth = {r.time_id: r.percent_avg_salary for r in W.wage_period_growth(earnings, dim).collect()}
    assert growth == {"2020Q1": None, "2020Q2": D("9.90")}


def directory(spark, rows):
    full = []
    for r in rows:
        base = {c: "" for c in ECE_COLUMNS}
        base.update(r)
        full.append(tuple(base[c] for c in ECE_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in ECE_COLUMNS))


def test_directory_cleaning_typing_and_quarantine(spark):
    # Made-up services directory rows.
    rows = [
        {"ece_id": "0042", "add1_city": "tarrowby", "management_telephone": "09-123 4567", "management_fax": "-",
         "all_children": "30", "age_0": "007"},
        {"ece_id": "0042", "add1_city": "tarrowby", "management_telephone": "09-123 4567", "management_fax": "-",
         "all_children": "30", "age_0": "007"},
        {"ece_id": "43", "add1_city": "", "all_children": "12.5"},
        {"ece_id": "44", "add1_city": " Ostmi", "all_children": "5"},
        {"ece_id": "45", "add1_city": "OSTMI", "all_children": "6"},
        {"ece_id": "045", "add1_city": "Ostmi", "all_children": "7"},
        {"ece_id": "46", "add1_city": "", "all_children": "", "service_name": " "},
    ]
    d = directory(spark, rows)
    loaded = {r.ece_id: r for r in E.ece_directory_load(d, places(spark)).collect()}
    assert set(loaded) == {42, 46}
    assert loaded[42].city_id == 10 and loaded[42].management_telephone == "091234567"
    assert loaded[42].management_fax == "" and loaded[42].age_0 == 7 and loaded[42].all_children == 30
    assert loaded[46].city_id is None and loaded[46].all_children is None and loaded[46].service_name == " "
    q = sorted((r.ece_id, r.add1_city, r.reason) for r in E.ece_directory_quarantine(d, places(spark)).collect())
    assert q == [("045", "Ostmi", "clashing_id"), ("43", "", "bad_integer"), ("44", " Ostmi", "unmatched_city"),
                 ("45", "OSTMI", "clashing_id")]


def test_only_services_that_may_repeat_are_exchanged(spark):
    rows = [{"ece_id": str(k), "add1_city": "Tarrowby", "all_children": "5"} for k in range(200)]
    loaded = E.ece_directory_load(directory(spark, rows + rows[:3]), places(spark))
    assert loaded.count() == 200
    assert shuffled_rows(loaded, "service_name") <= 6


def test_blank_to_null_is_idempotent_and_keeps_rows(spark):
    d = directory(spark, [{"ece_id": "1", "service_name": " "}, {"ece_id": "1", "service_name": " "}])
    once = E.ece_blank_to_null(d)
    twice = E.ece_blank_to_null(once)
    assert once.count() == 2 and sorted(once.collect()) == sorted(twice.collect())
    assert once.first().add1_city is None and once.first().service_name == " "


def test_duplicate_services_group_by_integer_id(spark):
    d = directory(spark, [{"ece_id": "0042"}, {"ece_id": "42"}, {"ece_id": "42"}, {"ece_id": "x"}, {"ece_id": ""}])
    assert [tuple(r) for r in E.ece_duplicate_services(d).collect()] == [(42, 3, 2)]


def test_city_lookup_ambiguity(spark):
    d = directory(spark, [{"ece_id": "1", "add1_city": "Tarrowby"}, {"ece_id": "2", "add1_city": "TARROWBY"},
                          {"ece_id": "3", "add1_city": ""}])
    got = [tuple(r) for r in E.ece_city_lookup_ambiguous(d, places(spark)).collect()]
    assert got == [("TARROWBY", 10, 2, 2)]


def test_every_conflicting_return_reaches_the_stream_quarantine(spark, scratch):
    from decimal import Decimal

    from tallyloft.operators.dimensions import calendar_dimension, gender_dimension
    from tallyloft.sources.tables import TableStore
    from tallyloft.streaming import wages_stream

    store = TableStore(spark, scratch)
    store.create_namespace()
    dims = spark.createDataFrame([(20, "Tarrowby", "Maravia")], "id long, city_ascii string, country string")
    for batch, pay in enumerate((100, 200, 300)):
        row = [("2020Q1", "Tarrowby", "Male", Decimal(pay), Decimal(1), "Maravia")]
        rows = spark.createDataFrame(row, wages_stream.RETURN_SCHEMA)
        wages_stream.process_batch(store, dims, gender_dimension(spark), rows, batch)
    found = wages_stream.current_quarantine(store).collect()
    assert sorted(int(r.ordinary_time_weekly) for r in found) == [100, 200, 300]
    assert wages_stream.current_earnings(store, calendar_dimension(spark)).count() == 0
