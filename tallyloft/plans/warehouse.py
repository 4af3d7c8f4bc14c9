"""The full load: four raw inputs to seven validated warehouse tables.

:class:`Warehouse` derives every table lazily from the raw inputs, for jobs
that only need to read them. :func:`warehouse_load` publishes them into a
:class:`~tallyloft.sources.tables.TableStore`, one atomic table at a time,
validating keys before each table becomes visible. Later steps read the
published dimensions back, which cuts lineage between steps. Every published
version is tagged with its delivery: a load stopped at any point and started
again skips the tables that this delivery has already filled, while a new
delivery into the same folder replaces them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.operators.dimensions import CALENDAR_END, CALENDAR_START, calendar_dimension, gender_dimension
from tallyloft.operators.quality import (
    assert_all, foreign_key_check, not_null_check, primary_key_check, unique_violations,
)
from tallyloft.plans import births as B
from tallyloft.plans import ece as E
from tallyloft.plans import places as P
from tallyloft.plans import wages as W
from tallyloft.sources.raw import RawInputs
from tallyloft.sources.tables import TableStore

DIMENSIONS = ["dim_times", "dim_gender", "dim_cities"]
TABLES = ["dim_times", "dim_gender", "dim_cities", "population", "births", "earnings", "kindergartens"]


class Warehouse:
    """The warehouse tables, derived lazily from one delivery of raw inputs."""

    def __init__(self, spark: SparkSession, raw: RawInputs, start_year: int = CALENDAR_START,
                 end_year: int = CALENDAR_END, period: str = "2020Q4", births_source: bool = False):
        self.spark = spark
        self.raw = raw
        self.start_year = start_year
        self.end_year = end_year
        self.period = period
        self.births_source = births_source

    @classmethod
    def from_folder(cls, spark: SparkSession, base_dir: str, **kw) -> "Warehouse":
        return cls(spark, RawInputs(spark, base_dir), **kw)

    @cached_property
    def dim_times(self) -> DataFrame:
        return calendar_dimension(self.spark, self.start_year, self.end_year)

    @cached_property
    def dim_gender(self) -> DataFrame:
        return gender_dimension(self.spark)

    @cached_property
    def dim_cities(self) -> DataFrame:
        return P.places_dimension_load(self.raw.places)

    @cached_property
    def population(self) -> DataFrame:
        return P.population_snapshot_load(self.raw.places, self.dim_times, self.period)

    @cached_property
    def births(self) -> DataFrame:
        return B.births_load(self.raw.birth_sheets, self.dim_cities, self.dim_times)

    @cached_property
    def earnings(self) -> DataFrame:
        # A quarter beyond the calendar fails here; the reports' calendar joins would lose it silently.
        return B.check_quarters(
            W.wage_returns_load(self.raw.wage_returns, self.dim_cities, self.dim_gender), self.dim_times)

    @cached_property
    def kindergartens(self) -> DataFrame:
        return E.ece_directory_load(self.raw.ece_directory, self.dim_cities)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class PublishedWarehouse:
    """The warehouse tables as they are published under one root folder now."""

    def __init__(self, store: TableStore):
        self.store = store

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self.table(name)


class StopRequested(RuntimeError):
    """Raised by ``stop_after`` to simulate a load stopped after a step."""


def key_checks(name: str, store: TableStore, **unpublished: DataFrame):
    """Validation run on a table's written rows before it is published.

    References are checked against the published dimensions, or against those
    passed by name where they are about to change too.
    """
    def dims():
        return {d: store.read(d) for d in DIMENSIONS if store.exists(d)} | unpublished

    def check(df: DataFrame) -> None:
        if name == "dim_times":
            checks = [primary_key_check(df, ["time_id"], name), not_null_check(df, df.columns, name)]
        elif name == "dim_gender":
            checks = [primary_key_check(df, ["gender_id"], name),
                      (unique_violations(df, ["sex"]), "unique dim_gender(sex)"),
                      not_null_check(df, ["sex"], name)]
        elif name == "dim_cities":
            checks = [primary_key_check(df, ["id"], name), not_null_check(df, ["city_country"], name)]
        else:
            d = dims()
            keys = {"population": ["time_id", "city_id"], "births": ["time_id", "city_id"],
                    "earnings": ["time_id", "city_id", "gender_id"], "kindergartens": ["ece_id"]}[name]
            checks = [primary_key_check(df, keys, name)]
            if "time_id" in df.columns:
                checks.append(not_null_check(df, ["time_id"], name))
                checks.append(foreign_key_check(df, d["dim_times"], {"time_id": "time_id"}, name, "dim_times"))
            checks.append(foreign_key_check(df, d["dim_cities"], {"city_id": "id"}, name, "dim_cities"))
            if name == "earnings":
                checks.append(foreign_key_check(df, d["dim_gender"], {"gender_id": "gender_id"}, name,
                                                "dim_gender"))
        assert_all(checks)
    return check


#: Raw rows classified for a load (kept, or the first rule broken; for the
#: sheets, every cell with its place id). A table and its quarantine both read
#: one staged copy, so the raw input is parsed, de-duplicated and looked up
#: once rather than once per output. Those in ``NOT_STAGED`` are the exception.
CLASSIFY = {
    "places": lambda wh: P.classify_places(wh.raw.places),
    "births": lambda wh: B.keyed_births(wh.raw.birth_sheets, wh.dim_cities),
    "returns": lambda wh: W.classify_returns(wh.raw.wage_returns, wh.dim_cities, wh.dim_gender),
    "services": lambda wh: E.classify_services(wh.raw.ece_directory, wh.dim_cities),
}

#: Services are classified where they are read, and their quarantine needs few of
#: their many columns: to read them twice moves less than to write a copy of them all.
NOT_STAGED = {"services"}

#: Tables built from staged classifications; ``c(kind)`` returns the staged rows.
FROM_STAGED = {
    "dim_cities": lambda wh, c: P.cities_from(c("places")),
    "population": lambda wh, c: P.population_from(c("places"), wh.dim_times, wh.period),
    "births": lambda wh, c: B.births_from(c("births"), wh.dim_times, wh.births_source),
    "earnings": lambda wh, c: W.earnings_from(c("returns")),
    "kindergartens": lambda wh, c: E.kindergartens_from(c("services")),
}

QUARANTINES = {
    "dim_cities": ("quarantine_places", lambda wh, c: P.places_quarantine_from(c("places"), wh.raw.places.columns)),
    "births": ("quarantine_births", lambda wh, c: B.births_quarantine_from(c("births"), wh.raw.birth_sheets)),
    "earnings": ("quarantine_earnings", lambda wh, c: W.returns_quarantine_from(c("returns"))),
    "kindergartens": ("quarantine_kindergartens", lambda wh, c: E.services_quarantine_from(c("services"))),
}

#: Readers select quarters of the facts; sorted files let them skip the rest.
SORT_KEYS = {"births": ["time_id", "city_id"], "earnings": ["time_id", "city_id", "gender_id"]}


def load_tables(spark: SparkSession, raw: RawInputs, root: str, names: Collection[str] = tuple(TABLES),
                stop_after: str | None = None, period: str = "2020Q4", start_year: int = CALENDAR_START,
                end_year: int = CALENDAR_END, births_source: bool = False) -> TableStore:
    """Publish the named tables, their quarantines and all that they refer to under ``root``.

    Tables that hold this delivery already are skipped, so the call is safe to
    repeat after a stop. Facts are built from the published dimensions. Each
    table is replaced as a whole, one after the other.
    ``stop_after`` names a step after which to stop (for restart drills).
    With ``births_source``, births also name the file behind each count.
    """
    store = TableStore(spark, root)
    store.create_namespace()
    wh = Warehouse(spark, raw, start_year, end_year, period, births_source)
    settings = f"{raw.delivery_id()} {raw.years} {start_year} {end_year} {period} {births_source}"
    load_id = hashlib.sha256(settings.encode()).hexdigest()
    facts = [t for t in names if t not in DIMENSIONS]
    wanted = set(names) | (set(DIMENSIONS) if facts else set())
    staged: dict[str, DataFrame] = {}

    def classified(kind: str) -> DataFrame:
        # Written under the store's scratch folder (shared storage), which
        # also cuts the lineage both outputs would otherwise recompute.
        if kind not in staged:
            rows = CLASSIFY[kind](wh)
            staged[kind] = rows if kind in NOT_STAGED else store.stage(f"classified_{kind}", rows)
            if kind == "births":
                B.assert_quarters(staged[kind], wh.dim_times)
        return staged[kind]

    try:
        for name in [t for t in TABLES if t in wanted]:
            if name in facts:
                # Facts key against the published dimensions, not re-derived ones.
                for d in DIMENSIONS:
                    wh.__dict__[d] = store.read(d)
            if name in QUARANTINES:
                qname, build = QUARANTINES[name]
                if store.tag(qname) != load_id:
                    store.publish(qname, build(wh, classified), tag=load_id)
            if store.tag(name) != load_id:
                df = FROM_STAGED[name](wh, classified) if name in FROM_STAGED else wh.table(name)
                if name == "earnings":
                    df = B.check_quarters(df, wh.dim_times)
                store.publish(name, df, sort_by=SORT_KEYS.get(name), validate=key_checks(name, store), tag=load_id)
            if stop_after == name:
                raise StopRequested(name)
    finally:
        store.clean_scratch()
    return store


def warehouse_load(spark: SparkSession, raw: RawInputs, root: str, stop_after: str | None = None,
                   period: str = "2020Q4") -> DataFrame:
    """Publish the seven tables and their quarantines under ``root``; return row counts."""
    return table_counts(spark, load_tables(spark, raw, root, stop_after=stop_after, period=period))


def table_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row per warehouse table with its published row count."""
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_load_restart(spark: SparkSession, raw: RawInputs, root: str,
                           stops: list[str] | tuple[str, ...] = ("dim_cities", "births")) -> DataFrame:
    """Run the load, stopping after each step in ``stops``, then to completion."""
    for step in stops:
        try:
            warehouse_load(spark, raw, root, stop_after=step)
        except StopRequested:
            pass
    return warehouse_load(spark, raw, root)
