"""Births and earnings stored by calendar year, of which only changed years are written again.

A year's rows lie in a folder of their own. A table is a published list of
such folders, one for each year: a refresh writes the changed years to new
folders in one job and then publishes a new list, in which all other years keep
theirs. Readers follow one list and never see a table half refreshed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyloft.functions.quarters import year_of_quarter
from tallyloft.plans.warehouse import DIMENSIONS, SORT_KEYS, Warehouse, key_checks, load_tables
from tallyloft.sources.raw import RawInputs
from tallyloft.sources.tables import TableStore

SUMMARY = "table_name string, calendar_year int, rows long, changed_rows long, rewritten boolean"


def year_folders(store: TableStore, name: str) -> dict[int, str]:
    """The folder that holds each year of a table now."""
    listed = f"{name}_by_year"
    return {r.calendar_year: r.folder for r in store.read(listed).collect()} if store.exists(listed) else {}


def read_years(store: TableStore, name: str, years: range | None = None) -> DataFrame:
    """The rows of a table stored by year; with ``years``, no files of other years are opened."""
    folders = [folder for year, folder in year_folders(store, name).items() if years is None or year in years]
    if not folders:
        raise FileNotFoundError(f"table {name} has no such years under {store.root}")
    return store.spark.read.parquet(*folders)


def _differences(new: DataFrame, old: DataFrame | None, keys: list[str]) -> DataFrame:
    """For each year its ``rows``, how many are new or differ in a value, and how many old ones are gone."""
    values = lambda df, name: df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(name))
    before = values(new.limit(0) if old is None else old, "before")
    return (values(new, "now").join(before, keys, "full")
            .groupBy(year_of_quarter("time_id").alias("calendar_year"))
            .agg(F.count("now").alias("rows"),
                 F.count_if(F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))).alias("changed"),
                 F.count_if(F.col("now").isNull()).alias("gone")))


def refresh_years(store: TableStore, name: str, new: DataFrame, keys: list[str],
                  validate: Callable[[DataFrame], None] | None = None) -> list[Row]:
    """Make a table equal to ``new``, writing only years in which a row is new, differs or is gone.

    ``validate`` is run on the written rows before they can be read. Returns a row for each year of the table.
    """
    new = store.stage(f"{name}-new", new)
    folders = year_folders(store, name)
    found = _differences(new, read_years(store, name) if folders else None, keys).collect()  # a row for each year
    changed = [r.calendar_year for r in found if r.changed or r.gone]
    if changed:
        folder = f"{store.root}/{name}_years/{uuid.uuid4().hex[:12]}"
        year = year_of_quarter("time_id")
        (new.withColumn("calendar_year", year).where(F.col("calendar_year").isin(changed)).orderBy(*keys)
         .write.partitionBy("calendar_year").parquet(folder))
        if validate is not None:
            validate(store.spark.read.parquet(folder).select(*new.columns))
        folders |= {r.calendar_year: f"{folder}/calendar_year={r.calendar_year}" for r in found if r.calendar_year in changed}
        held = {r.calendar_year for r in found if r.rows}
        listed = [(y, path) for y, path in sorted(folders.items()) if y in held]
        store.publish(f"{name}_by_year", store.spark.createDataFrame(listed, "calendar_year int, folder string"))
    return [Row(table_name=name, calendar_year=r.calendar_year, rows=r.rows, changed_rows=r.changed,
                rewritten=r.calendar_year in changed) for r in found if r.rows]


def refresh_facts_by_year(spark: SparkSession, raw: RawInputs, root: str) -> DataFrame:
    """Bring births and earnings under ``root`` up to date with all that has been delivered.

    Returns, for each table and year, its rows, how many of them changed, and whether the year was written again.
    """
    store = load_tables(spark, raw, root, DIMENSIONS)
    wh = Warehouse(spark, raw)
    for name in DIMENSIONS:
        wh.__dict__[name] = store.read(name)
    try:
        years = [row for name in ("births", "earnings") for row in refresh_years(
            store, name, wh.table(name), SORT_KEYS[name], key_checks(name, store))]
    finally:
        store.clean_scratch()
    return spark.createDataFrame(years, SUMMARY)
