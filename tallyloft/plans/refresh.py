"""Bring published reports up to date after late birth sheets, for the cities concerned only.

The merge of late sheets says which births rows are new or changed. A report row
depends on the births of all places that share its name, so the rows of these
names are computed again and replace the published ones; all others stay as
they were published. What differs is listed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.functions.numbers import percent_label
from tallyloft.plans.merge import load_births_until, merge_births_after
from tallyloft.plans.reports import births_growth_history, report_capacity_coverage_corrected
from tallyloft.plans.warehouse import Warehouse
from tallyloft.sources.raw import RawInputs
from tallyloft.sources.tables import TableStore

CHANGE_COLUMNS = ["report", "city", "admin_name", "country", "calendar_year", "change", "old_births", "new_births",
                  "old_percent", "new_percent"]


class Report(NamedTuple):
    """A report that can be computed for some cities only.

    ``names`` are the columns of the city dimension that tell which places belong together; ``keys`` are the
    report's own, given as they are listed.
    """

    table: str
    names: list[str]
    keys: dict[str, Column]
    births: str
    percent: Column
    build: Callable[[DataFrame, DataFrame], DataFrame]


def births_reports(wh: Warehouse, kindergartens: DataFrame, as_of_year: int) -> dict[str, Report]:
    none = F.lit(None)
    return {
        "growth": Report(
            "report_growth", ["city"],
            {"city": F.col("city"), "admin_name": none.cast("string"), "country": F.col("country"), "calendar_year": F.col("calendar_year")},
            "current_births", F.col("prev_year1"), lambda births, cities: births_growth_history(births, cities, wh.dim_times)),
        "coverage": Report(
            "report_coverage", ["city_ascii", "admin_name", "country"],
            {"city": F.col("city_ascii"), "admin_name": F.col("admin_name"), "country": F.col("country"), "calendar_year": none.cast("int")},
            "childs_born", percent_label("child_perc_can_go_to_kindergarten"),
            lambda births, cities: report_capacity_coverage_corrected(births, kindergartens, cities, wh.dim_times, as_of_year)),
    }


def _named(df: DataFrame, names: list[str]) -> DataFrame:
    return df.withColumn("__name", F.struct(*names))  # structs are equal also where parts are NULL in both


def _keep(df: DataFrame, touched: DataFrame, names: list[str], how: str) -> DataFrame:
    return _named(df, names).join(touched, "__name", how).drop("__name")


def report_changes(name: str, report: Report, old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two versions of a report has, or that differ in any column."""
    def side(df: DataFrame, alias: str) -> DataFrame:
        shown = F.struct(F.struct(*df.columns).alias("row"), F.col(report.births).alias("births"), report.percent.alias("percent"))
        return df.select(F.struct(*[c.alias(k) for k, c in report.keys.items()]).alias("key"), shown.alias(alias))

    both = side(old, "old").join(side(new, "new"), "key", "full").where(~F.col("old.row").eqNullSafe(F.col("new.row")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select(F.lit(name).alias("report"), "key.*", change.alias("change"), F.col("old.births").alias("old_births"),
                       F.col("new.births").alias("new_births"), F.col("old.percent").alias("old_percent"),
                       F.col("new.percent").alias("new_percent")).select(*CHANGE_COLUMNS)


def refresh_reports_after(spark: SparkSession, raw: RawInputs, root: str, cutoff: str, as_of_year: int) -> DataFrame:
    """Publish the growth and coverage reports as of ``cutoff``, then update them for the sheets received since.

    Returns every figure that changed, published as ``report_changes``. A repeated refresh, or one that goes on
    after a stop, returns the same rows: the list is written before the reports that it was made from are replaced.
    """
    store = TableStore(spark, root)
    store.create_namespace()
    wh = Warehouse(spark, raw)
    refresh_id = f"{raw.delivery_id()} after {cutoff} as of {as_of_year}"
    try:
        cities = wh.__dict__["dim_cities"] = store.stage("cities", wh.dim_cities)
        # All that the coverage report needs to know of a service.
        reports = births_reports(wh, store.stage("services", wh.kindergartens.select("city_id", "all_children")), as_of_year)
        load_births_until(store, raw, wh, cutoff)
        for report in reports.values():
            if not store.exists(report.table):
                store.publish(report.table, report.build(store.read("births"), cities))

        changed = merge_births_after(spark, raw, root, cutoff).select(F.col("city_id").alias("id")).distinct()
        births, changes, updated = store.read("births"), None, {}
        for name, report in reports.items():
            touched = _named(cities.join(changed, "id", "left_semi"), report.names).select("__name").distinct()
            own = _keep(cities, touched, report.names, "left_semi")
            new = store.stage(name, report.build(births.join(own.select(F.col("id").alias("city_id")), "city_id", "left_semi"), own))
            published = store.read(report.table)
            found = report_changes(name, report, _keep(published, touched, report.names, "left_semi"), new)
            changes = found if changes is None else changes.unionByName(found)
            updated[report.table] = _keep(published, touched, report.names, "left_anti").unionByName(new)
        if store.tag("report_changes") != refresh_id:
            store.publish("report_changes", changes, tag=refresh_id)
        for table, rows in updated.items():
            if store.tag(table) != refresh_id:
                store.publish(table, rows, tag=refresh_id)
    finally:
        store.clean_scratch()
    return store.read("report_changes")
