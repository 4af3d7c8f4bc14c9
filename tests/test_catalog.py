"""Named tables and views equal the warehouse and its reports, whatever is added later."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from tallyloft.plans import jobs
from tallyloft.plans.catalog import fill_tables, insert_rows, publish_catalog, rows_beyond
from tallyloft.plans.maintenance import open_years
from tallyloft.plans.warehouse import TABLES, PublishedWarehouse, load_tables
from tallyloft.sources.raw import RawInputs

from .compare import shuffled_rows
from .conftest import data_root

REPORTS = {"births_analyse": jobs.annual_growth_report, "salary_analyse": jobs.wage_growth_report,
           "population_kindergarten_analyse": jobs.facilities_population_report, "analysis_of_free_places": jobs.capacity_coverage_report}


def test_views_follow_the_named_tables(spark, scratch):
    base, db = str(data_root() / "sf0.001"), f"test_{uuid.uuid4().hex[:8]}"
    raw = RawInputs(spark, base)
    store = load_tables(spark, raw.between(1995, 2020), f"{scratch}/wh", end_year=2020)
    wh = PublishedWarehouse(store)
    publish_catalog(spark, db, f"{scratch}/named", wh, 2025)

    def check():
        rows = lambda df: Counter(map(tuple, df.collect()))
        for name in TABLES:
            assert rows(spark.table(f"{db}.{name}")) == rows(wh.table(name)), name
        for name, report in REPORTS.items():
            view, expected = spark.table(f"{db}.{name}"), report(spark, base, warehouse=store.root)
            assert view.columns == expected.columns and rows(view) == rows(expected), name

    check()
    open_years(spark, raw, store.root, 2021, 2024)
    for _ in range(2):  # adding the same years again changes nothing
        fill_tables(spark, db, wh)
    check()
    assert spark.table(f"{db}.births_analyse").count() == 10

    insert_rows(spark, db, "population", spark.createDataFrame([(-1, 5)], "city_id long, population long"))
    assert spark.table(f"{db}.population").where("city_id = -1").first().time_id == "2020Q4"
    with pytest.raises(Exception, match="population.time_id needs a value"):
        insert_rows(spark, db, "population", spark.createDataFrame([(None, -2, 5)], "time_id string, city_id long, population long"))


def test_rows_that_a_table_has_already_are_not_exchanged(spark):
    rows = spark.range(100).selectExpr("id", "concat('service ', id) service_name")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        new = rows_beyond(rows, spark.range(98), ["id"])
        assert shuffled_rows(new, "service_name") == 0
        assert sorted(r.id for r in new.collect()) == [98, 99]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
