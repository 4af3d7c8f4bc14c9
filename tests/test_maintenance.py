"""Loads, changes and reports of a small published warehouse, with values worked by hand."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal as D

import pytest

from tallyloft.plans import jobs
from tallyloft.plans.maintenance import change_city_keys, delete_cities, open_years
from tallyloft.plans.warehouse import TABLES, load_tables
from tallyloft.sources.raw import ECE_COLUMNS, RawInputs
from tallyloft.sources.tables import TableStore

PLACES = ("id long, city string, city_ascii string, latitude decimal(18,4), longitude decimal(18,4), "
          "country string, iso2 string, iso3 string, admin_name string, capital string, population long")
SHEETS = "source_file string, country string, received_at timestamp_ntz, line_no int, line string"
RETURNS = ("time_id string, region string, gender string, ordinary_time_weekly decimal(18,2), "
           "overtime_weekly decimal(18,2), country string")


def deliver(spark, folder, last_line="2024Q1,25,2"):
    """Write a made-up delivery: three places, one sheet, one service and four returns."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    save("places", [(i, name, name, None, None, "Maravia", "MV", "MRV", admin, "", people) for i, name, admin, people
                    in [(20, "Tarrowby", "North", 1000), (30, "Ostmi", None, None), (40, "Nelby", None, 70)]], PLACES)
    lines = ["Time_id,Tarrowby,Ostmi", "2019Q4,8,", "2020Q4,10,1", "2023Q1,20,", last_line]
    save("birth_sheets", [("a.csv", "Maravia", dt.datetime(2025, 1, 1), n, line)
                          for n, line in enumerate(lines, 1)], SHEETS)
    save("wage_returns", [("2020Q4", "Tarrowby", "Male", D(100), D(10), "Maravia"),
                          ("2020Q4", "Tarrowby", "Female", D(90), None, "Maravia"),
                          ("2024Q1", "Tarrowby", "Male", D(120), D(10), "Maravia"),
                          ("2024Q1", "Nelby", "Male", D(50), None, "Maravia")], RETURNS)
    service = {"ece_id": "1", "add1_city": "TARROWBY", "all_children": "11", "age_0": "5", "age_1": "3",
               "age_4": "12"}
    save("ece_directory", [tuple(service.get(c, "") for c in ECE_COLUMNS)], ", ".join(f"{c} string" for c in ECE_COLUMNS))
    return str(folder)


@pytest.fixture
def delivery(spark, scratch):
    return deliver(spark, f"{scratch}/in")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """A delivery and the warehouse loaded from it; tests change copies of the latter."""
    base = tmp_path_factory.mktemp("warehouse")
    source = deliver(spark, base / "in")
    return source, load_tables(spark, RawInputs(spark, source), f"{base}/wh").root


@pytest.fixture
def store(spark, scratch, loaded):
    return TableStore(spark, shutil.copytree(loaded[1], f"{scratch}/copy"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_repeated_load_skips_its_tables_and_a_new_delivery_replaces_them(spark, delivery, loaded, store):
    first = {t: store.current_path(t) for t in TABLES}
    load_tables(spark, RawInputs(spark, loaded[0]), store.root)
    assert {t: store.current_path(t) for t in TABLES} == first
    deliver(spark, delivery, "2024Q1,26,2")
    load_tables(spark, RawInputs(spark, delivery), store.root)
    assert ("2024Q1", 20, 26) in rows(store.read("births")) and store.read("births").count() == 8


def test_a_quarter_outside_the_calendar_stops_the_load_even_without_a_matching_place(spark, scratch, delivery):
    sheet = [("b.csv", "Maravia", dt.datetime(2025, 1, 1), 1, "Time_id,Nowhere"),
             ("b.csv", "Maravia", dt.datetime(2025, 1, 1), 2, "1890Q1,3")]
    spark.createDataFrame(sheet, SHEETS).write.mode("append").parquet(f"{delivery}/birth_sheets.parquet")
    with pytest.raises(Exception, match="not in the calendar"):
        jobs.births_fact(spark, delivery, f"{scratch}/wh")
    assert not TableStore(spark, f"{scratch}/wh").exists("births")


def test_a_single_load_publishes_its_table_and_quarantine(spark, scratch, delivery):
    root = f"{scratch}/wh"
    assert rows(jobs.kindergartens_table(spark, delivery, root).select("ece_id", "city_id")) == [(1, 20)]
    store = TableStore(spark, root)
    assert store.read("quarantine_kindergartens").count() == 0 and not store.exists("births")


def test_reports_on_sites_pay_and_cohorts(spark, loaded):
    delivery, published = loaded
    for warehouse in (None, published):
        sites = rows(jobs.preschool_sites(spark, delivery, 2025, warehouse=warehouse))
        assert sites == [
            (20, "Tarrowby", "North", 1000, 1, 11, 25, 55, D("25.00"), D("20.00"), D("1000.00"), 120.0),
            (30, "Ostmi", None, None, 0, 0, 2, 3, None, D("0.00"), None, None),
            (40, "Nelby", None, 70, 0, 0, None, None, None, None, None, None)]
        assert rows(jobs.pay_beside_coverage(spark, delivery, 2025, warehouse=warehouse)) == [
            ("Nelby", None, "Maravia", None, None, None, None),
            ("Tarrowby", "North", "Maravia", 120.0, 55, 11, D("20.00"))]
        assert rows(jobs.enrolment_by_cohort(spark, delivery, 2025, warehouse=warehouse)) == [
            (20, 0, 2024, 5, 25, D("20.00")), (20, 1, 2023, 3, 20, D("15.00")), (20, 2, 2022, None, None, None),
            (20, 3, 2021, None, None, None), (20, 4, 2020, 12, 10, D("120.00")), (20, 5, 2019, None, 8, None)]


def test_changed_city_keys_reach_the_dimension_and_every_fact(spark, store):
    change = spark.createDataFrame([(20, 120)], "old_id long, new_id long")
    for _ in range(2):
        change_city_keys(store, change)
        assert rows(store.read("dim_cities").select("id")) == [(120,), (30,), (40,)]
        assert rows(store.read("population").select("city_id")) == [(120,), (30,), (40,)]
        assert ("2024Q1", 120, 25) in rows(store.read("births")) and store.read("births").count() == 8
        assert rows(store.read("earnings").select("city_id").distinct()) == [(120,), (40,)]
        assert rows(store.read("kindergartens").select("city_id")) == [(120,)]


def test_only_cities_without_references_are_deleted(spark, store):
    store.publish("population", store.read("population").where("city_id = 20"))
    blocked = delete_cities(store, spark.createDataFrame([(30,), (40,), (99,)], "id long"))
    assert rows(blocked) == [(30, "births", 4), (40, "earnings", 1)]
    assert store.read("dim_cities").count() == 3
    store.publish("earnings", store.read("earnings").where("city_id = 20"))
    assert rows(delete_cities(store, spark.createDataFrame([(30,), (40,)], "id long"))) == [(30, "births", 4)]
    assert rows(store.read("dim_cities").select("id")) == [(20,), (30,)]


def test_years_opened_singly_or_together_give_the_same_tables(spark, scratch, loaded):
    raw = RawInputs(spark, loaded[0])
    closed = load_tables(spark, raw.between(1995, 2020), f"{scratch}/closed", end_year=2020).root
    results = []
    for label, spans in (("together", [(2021, 2024)]), ("singly", [(2021, 2023), (2024, 2024)])):
        store = TableStore(spark, shutil.copytree(closed, f"{scratch}/{label}"))
        assert rows(store.read("births").select("time_id").distinct()) == [("2019Q4",), ("2020Q4",)]
        for first, last in spans:
            added = open_years(spark, raw, store.root, first, last)
        assert ("2024Q1", 2, 2) in rows(added.select("time_id", "births_rows", "earnings_rows"))
        assert ("2024Q2", 0, 0) in rows(added.select("time_id", "births_rows", "earnings_rows"))
        results.append({t: rows(store.read(t)) for t in TABLES})
        for years in ((2024, 2025), (2026, 2025)):
            with pytest.raises(ValueError):
                open_years(spark, raw, store.root, *years)
    whole = TableStore(spark, loaded[1])
    assert results[0] == results[1] == {t: rows(whole.read(t)) for t in TABLES}
    assert spark.table("births_analyse").count() == 2


def test_services_are_loaded_without_a_copy_of_them_all(spark, scratch, loaded, monkeypatch):
    copied = []
    stage = TableStore.stage
    monkeypatch.setattr(TableStore, "stage", lambda store, label, df: copied.append(label) or stage(store, label, df))
    store = load_tables(spark, RawInputs(spark, loaded[0]), f"{scratch}/services", ["kindergartens"])
    assert copied == ["classified_places"]
    assert rows(store.read("kindergartens").select("ece_id", "city_id")) == [(1, 20)]
    assert store.read("quarantine_kindergartens").count() == 0


def test_a_refresh_copies_only_what_reports_need_of_services(spark, scratch, loaded, monkeypatch):
    copied = {}
    stage = TableStore.stage

    def noted(store, label, df):
        copied[label] = df.columns
        return stage(store, label, df)

    monkeypatch.setattr(TableStore, "stage", noted)
    assert jobs.refresh_births_reports(spark, loaded[0], root=f"{scratch}/reports").count() == 0
    assert copied["services"] == ["city_id", "all_children"]
    assert TableStore(spark, f"{scratch}/reports").read("report_coverage").count() == 1
