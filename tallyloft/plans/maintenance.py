"""Changes to a published warehouse: city keys, city rows and new calendar years.

Each change writes all tables it touches before any of them becomes visible,
and checks their keys and references on the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.operators.dimensions import extend_calendar
from tallyloft.plans.checks import cascade_city_keys, city_delete_restrict
from tallyloft.plans.reports import publish_warehouse_views
from tallyloft.plans.warehouse import (
    CLASSIFY, DIMENSIONS, FROM_STAGED, QUARANTINES, SORT_KEYS, PublishedWarehouse, Warehouse, key_checks,
)
from tallyloft.sources.raw import RawInputs
from tallyloft.sources.tables import TableStore

CITY_FACTS = ["population", "births", "earnings", "kindergartens"]


def change_city_keys(store: TableStore, key_map: DataFrame) -> None:
    """Replace city ids (``old_id`` by ``new_id``) in the city dimension and every fact.

    Ids that are not in the map stay, so a repeated call with the same map
    changes nothing more.
    """
    tables = cascade_city_keys({t: store.read(t) for t in [*CITY_FACTS, "dim_cities"]}, key_map)
    checks = {t: key_checks(t, store, dim_cities=tables["dim_cities"]) for t in tables}
    store.publish_together(tables, SORT_KEYS, checks)


def delete_cities(store: TableStore, request: DataFrame) -> DataFrame:
    """Delete the requested cities (``id``) that no fact refers to.

    Returns one row per requested city and fact that still refers to it, with
    the number of referring rows; these cities stay.
    """
    remaining, blockers = city_delete_restrict(store.read("dim_cities"), request,
                                               {t: store.read(t) for t in CITY_FACTS})
    store.publish("dim_cities", remaining, validate=key_checks("dim_cities", store))
    return blockers


def open_years(spark: SparkSession, raw: RawInputs, root: str, start_year: int, end_year: int) -> DataFrame:
    """Add calendar years to a published warehouse, with the births and earnings that waited for them.

    Fails, changing nothing, if the years are reversed or one is there
    already. Only lines and returns of the new years are parsed. What is
    rejected goes to quarantine tables of these years. The report views then
    look back from the year after ``end_year``. Returns the added quarters
    with the rows each table now holds for them.
    """
    store = TableStore(spark, root)
    calendar = store.read("dim_times")
    added = extend_calendar(calendar, start_year, end_year)
    times = calendar.unionByName(added)
    wh = Warehouse(spark, raw.between(start_year, end_year), start_year, end_year)
    for d in DIMENSIONS[1:]:
        wh.__dict__[d] = store.read(d)
    staged = {}
    try:
        tables = {}
        for fact, kind in (("births", "births"), ("earnings", "returns")):
            staged[kind] = store.stage(f"{kind}_{start_year}_{end_year}", CLASSIFY[kind](wh))
            # Rows of these years can only be there after a stop between two tables.
            before = store.read(fact).join(F.broadcast(added.select("time_id")), "time_id", "left_anti")
            tables[fact] = before.unionByName(FROM_STAGED[fact](wh, staged.get))
            quarantine, build = QUARANTINES[fact]
            store.publish(f"{quarantine}_{start_year}_{end_year}", build(wh, staged.get))
        # The calendar comes last: without it, the change can be repeated.
        tables["dim_times"] = times
        store.publish_together(tables, SORT_KEYS, {t: key_checks(t, store, dim_times=times) for t in tables})
    finally:
        store.clean_scratch()
    published = PublishedWarehouse(store)
    publish_warehouse_views(spark, published, end_year + 1)
    out = added
    for fact in ("births", "earnings"):
        rows = published.table(fact).groupBy("time_id").agg(F.count(F.lit(1)).alias(f"{fact}_rows"))
        out = out.join(rows, "time_id", "left")
    return out.select(*added.columns, *[F.coalesce(f"{f}_rows", F.lit(0)).alias(f"{f}_rows")
                                        for f in ("births", "earnings")])
