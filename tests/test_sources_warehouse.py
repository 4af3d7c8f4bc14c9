"""Delimited-file readers, the restartable warehouse load, and plan shape checks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tallyloft.plans import jobs
from tallyloft.plans.births import births_quarantine
from tallyloft.plans.delimited import load_delimited
from tallyloft.plans.ece import ece_directory_quarantine
from tallyloft.plans.merge import merge_births_after
from tallyloft.plans.places import places_quarantine
from tallyloft.plans.wages import wage_returns_quarantine
from tallyloft.plans.warehouse import StopRequested, Warehouse, warehouse_load
from tallyloft.sources.csv import (
    read_csv_columns, read_csv_strings, read_csv_typed, read_text_lines, read_wide_csv,
    validate_all_columns,
)
from tallyloft.sources.raw import ECE_COLUMNS, RawInputs
from tallyloft.sources.tables import TableStore

from .conftest import data_root


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_wide_csv_takes_its_columns_from_the_header(spark, scratch):
    p = write(f"{scratch}/births.csv", "Time_id,Tarrowby (to 2010),Ostmi,Tarrowby (from 2011)\n"
                                       "2010Q4,5,6,\n2011Q1,,7,8\n")
    df = read_wide_csv(spark, p)
    assert df.columns == ["time_id", "Tarrowby (to 2010)", "Ostmi", "Tarrowby (from 2011)"]
    assert [tuple(r) for r in df.orderBy("time_id").collect()] == [("2010Q4", 5, 6, None), ("2011Q1", None, 7, 8)]


def test_typed_csv_fails_on_a_bad_value(spark, scratch):
    p = write(f"{scratch}/bad.csv", "Time_id,A\n2010Q1,1.5\n")
    with pytest.raises(Exception):
        validate_all_columns(read_wide_csv(spark, p))


def test_column_list_binds_by_position_not_header_name(spark, scratch):
    p = write(f"{scratch}/earn.csv", "time_id;region;gender;ordinary_time_weekly;overtime_weekly\n"
                                     "2020Q1;Tarrowby;Male;1000.50;10.00\n")
    df = read_csv_columns(spark, p, [("time_id", "string"), ("city", "string"), ("sex", "string"),
                                     ("ordinary_time_weekly", "decimal(18,2)"),
                                     ("overtime_weekly", "decimal(18,2)")], sep=";")
    row = df.first()
    assert (row.city, row.sex, str(row.ordinary_time_weekly)) == ("Tarrowby", "Male", "1000.50")


def test_string_csv_keeps_leading_zeros_and_blank_cells(spark, scratch):
    p = write(f"{scratch}/ece.csv", 'ece_id,phone,total\n0042,09-123 4567,\n7,"",3\n')
    rows = {r.ece_id: r for r in read_csv_strings(spark, p).collect()}
    assert set(rows) == {"0042", "7"}
    assert rows["0042"].total == "" and rows["7"].phone == ""


def test_typed_csv_reads_declared_schema(spark, scratch):
    p = write(f"{scratch}/places.csv", "city;latitude\nTarrowby;-35.9949\n")
    schema = StructType([StructField("city", StringType()), StructField("latitude", DecimalType(18, 4))])
    assert str(read_csv_typed(spark, p, schema, sep=";").first().latitude) == "-35.9949"
    assert read_text_lines(spark, p).count() == 2


PLACES = ("id;name;ascii;lat;lng;country;iso2;iso3;admin;capital;population\n"
          '2;"Ostmi; ""Old""\nTown";Ostmi ;1.5;-2;Maravia;MV;MRV;;"";1200\n'
          "7;Tårrowby;Tarrowby;3;4;Maravia;MV;MRV;North;;\n")
RETURNS = ("time_id;area;sex;ordinary;overtime;country\n"
           "2020Q1;Tarrowby;MALE;1000.50;;Maravia\n2020Q1;Tarrowby;MALE;1000.50;;Maravia\n"
           "2020Q1;Nowhere;Male;900.00;1.00;Maravia\n")


def services(*rows):
    """A directory file; its columns come in an order of their own."""
    columns = [*ECE_COLUMNS[1:], "ece_id"]
    lines = [",".join(row.get(c, '""') for c in columns) for row in rows]
    return "\n".join([",".join(columns), *lines]) + "\n"


def test_delimited_files_load_with_their_values_unchanged(spark, scratch):
    paths = [write(f"{scratch}/places.csv", PLACES), write(f"{scratch}/returns.csv", RETURNS), write(
        f"{scratch}/services.csv", services({"ece_id": "0042", "add1_city": "tarrowby", "service_name": '"A, ""B""\nC"'},
                                            {"ece_id": "x1", "add1_city": "Ostmi"}))]
    got = {r.table_name: r for r in load_delimited(spark, *paths, f"{scratch}/wh").collect()}
    assert {t: (r.records, r.row_count) for t, r in got.items()} == {
        "dim_cities": (2, 2), "population": (2, 2), "earnings": (3, 1), "kindergartens": (2, 1)}
    store = TableStore(spark, f"{scratch}/wh")
    cities = {r.id: r for r in store.read("dim_cities").collect()}
    assert cities[2].city == 'Ostmi; "Old"\nTown' and cities[2].city_ascii == "Ostmi "
    assert (cities[2].capital, cities[7].capital, cities[2].admin_name) == ("", None, None)
    assert store.read("kindergartens").first().service_name == 'A, "B"\nC'
    assert [r.region for r in store.read("quarantine_earnings").collect()] == ["Nowhere"]
    assert store.read("quarantine_kindergartens").count() == 1
    assert not store._children(f"{scratch}/wh/_staging")
    # The same files again change nothing.
    version = store.current_path("earnings")
    load_delimited(spark, *paths, f"{scratch}/wh")
    assert store.current_path("earnings") == version


@pytest.mark.parametrize("line", ["2020Q1;Tarrowby;Male;1.00;2.00", "2020Q1;Tarrowby;Male;1.00;2.00;Maravia;",
                                  "2020Q1;Tarrowby;Male;much;2.00;Maravia"])
def test_a_malformed_record_fails_the_delimited_load(spark, scratch, line):
    paths = [write(f"{scratch}/places.csv", PLACES), write(f"{scratch}/returns.csv", f"{RETURNS}{line}\n"),
             write(f"{scratch}/services.csv", services({"ece_id": "1"}))]
    with pytest.raises(Exception):
        load_delimited(spark, *paths, f"{scratch}/wh")
    assert not TableStore(spark, f"{scratch}/wh").exists("dim_times")


def test_warehouse_load_restarts_without_duplicates(spark, scratch):
    base = data_root() / "sf0.001"
    raw = RawInputs(spark, str(base))
    root = f"{scratch}/wh"
    with pytest.raises(StopRequested):
        warehouse_load(spark, raw, root, stop_after="dim_cities")
    store = TableStore(spark, root)
    assert store.exists("dim_times") and not store.exists("births")
    with pytest.raises(StopRequested):
        warehouse_load(spark, raw, root, stop_after="births")
    counts = {r.table_name: r.row_count for r in warehouse_load(spark, raw, root).collect()}
    fresh = {r.table_name: r.row_count for r in warehouse_load(spark, raw, f"{scratch}/wh2").collect()}
    assert counts == fresh
    assert counts["dim_times"] == 120 and counts["dim_gender"] == 4
    births = store.read("births")
    assert births.count() == births.select("time_id", "city_id").distinct().count()
    assert store.read("quarantine_births").count() == TableStore(spark, f"{scratch}/wh2").read("quarantine_births").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_tables_equal_the_standalone_loads(spark, scratch, folder):
    base = data_root() / folder
    if not base.exists():
        pytest.skip(f"no {folder} tables")
    raw = RawInputs(spark, str(base))
    root = f"{scratch}/wh"
    warehouse_load(spark, raw, root)
    store = TableStore(spark, root)
    wh = Warehouse(spark, raw)
    wh.__dict__["dim_cities"] = store.read("dim_cities")
    expected = {
        "dim_cities": wh.dim_cities,
        "population": wh.population,
        "earnings": wh.earnings,
        "kindergartens": wh.kindergartens,
        "births": wh.births,
        "quarantine_births": births_quarantine(raw.birth_sheets, wh.dim_cities),
        "quarantine_places": places_quarantine(raw.places),
        "quarantine_earnings": wage_returns_quarantine(raw.wage_returns, wh.dim_cities, wh.dim_gender),
        "quarantine_kindergartens": ece_directory_quarantine(raw.ece_directory, wh.dim_cities),
    }
    for name, df in expected.items():
        published = store.read(name)
        got = Counter(map(tuple, published.collect()))
        assert got == Counter(map(tuple, df.select(*published.columns).collect())), name
    # The staged classifications are scratch: nothing of them is left behind.
    assert not store._exists(f"{root}/_staging") or not store._children(f"{root}/_staging")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_late_sheets_ends_equal_to_a_load_of_all_sheets(spark, scratch, folder):
    base = data_root() / folder
    if not base.exists():
        pytest.skip(f"no {folder} tables")
    raw = RawInputs(spark, str(base))
    root = f"{scratch}/merge"
    changes = merge_births_after(spark, raw, root)
    store = TableStore(spark, root)
    wh = Warehouse(spark, raw)
    merged = Counter(map(tuple, store.read("births").select("time_id", "city_id", "births_count").collect()))
    full = Counter(map(tuple, wh.births.select("time_id", "city_id", "births_count").collect()))
    assert merged == full
    quarantined = set(map(tuple, store.read("quarantine_births").collect()))
    expected = set(map(tuple, births_quarantine(raw.birth_sheets, wh.dim_cities)
                       .select(*store.read("quarantine_births").columns).collect()))
    assert quarantined == expected
    keys = [(r.time_id, r.city_id) for r in changes.collect()]
    assert len(keys) == len(set(keys))
    # The same merge again returns the same changes and writes nothing.
    version = store.current_path("births")
    assert sorted(map(tuple, merge_births_after(spark, raw, root).collect()), key=str) == sorted(map(tuple, changes.collect()), key=str)
    assert store.current_path("births") == version


REPORTS = ["annual_growth_report", "wage_growth_report", "facilities_population_report",
           "capacity_coverage_report", "capacity_coverage_corrected", "pay_beside_coverage",
           "enrolment_by_cohort", "preschool_sites"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    base = data_root() / "sf0.001"
    check_plan(name, getattr(jobs, name)(spark, str(base)))


@pytest.mark.parametrize("name", ["births", "earnings", "kindergartens"])
def test_load_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    check_plan(name, Warehouse.from_folder(spark, str(data_root() / "sf0.001")).table(name))


def check_plan(name, df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_scans_prune_columns(spark):
    base = data_root() / "sf0.001"
    df = Warehouse.from_folder(spark, str(base)).dim_cities.select("id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan
    pruned = jobs.ambiguous_place_names(spark, str(base))
    text = pruned._jdf.queryExecution().executedPlan().toString()
    assert "population" not in text and "latitude" not in text
