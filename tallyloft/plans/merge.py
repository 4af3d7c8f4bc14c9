"""Upsert late-received birth sheets into a published births table.

Files received after the cutoff always outrank earlier ones (the latest
received file wins), so the merged table is: the existing rows whose key no
new file touches, plus the winners among the new files. Only the new files
are parsed and keyed; the existing table is read once and rewritten as a new
published version (readers never see a half-merged table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.plans import births as B
from tallyloft.plans.warehouse import Warehouse, key_checks
from tallyloft.sources.raw import RawInputs
from tallyloft.sources.tables import TableStore

CHANGE_COLUMNS = ["time_id", "city_id", "old_births_count", "new_births_count", "change"]


def births_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keys the incoming winners insert or change; NULL counts compare as values."""
    old = existing.select("time_id", "city_id", F.col("births_count").alias("old_births_count"),
                          F.lit(True).alias("__had"))
    j = incoming.select("time_id", "city_id", F.col("births_count").alias("new_births_count")) \
        .join(old, ["time_id", "city_id"], "left")
    change = (F.when(F.col("__had").isNull(), F.lit("insert"))
              .when(~F.col("old_births_count").eqNullSafe(F.col("new_births_count")), F.lit("update")))
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(*CHANGE_COLUMNS)


def merge_births(store: TableStore, incoming: DataFrame, merge_id: str, validate=None) -> DataFrame:
    """Publish ``births`` = existing rows untouched by ``incoming`` plus ``incoming``.

    ``incoming`` holds the winners among newer files, one row per key. Returns
    the change list, published as ``births_changes``. Both are tagged with the
    merge: the list is written first, from the version before, so a merge that
    is repeated, or goes on after a stop, ends with the same list and table.
    """
    existing = store.read("births")
    incoming = store.stage("births-incoming", incoming)
    if store.tag("births_changes") != merge_id:
        store.publish("births_changes", births_changes(existing, incoming), tag=merge_id)
    if store.tag("births") != merge_id:
        merged = existing.join(incoming.select("time_id", "city_id"), ["time_id", "city_id"], "left_anti") \
            .unionByName(incoming.select("time_id", "city_id", "births_count"))
        store.publish("births", merged, sort_by=["time_id", "city_id"], validate=validate, tag=merge_id)
    return store.read("births_changes")


def _cut(cutoff: str):
    return F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")


def load_births_until(store: TableStore, raw: RawInputs, wh: Warehouse, cutoff: str) -> None:
    """Publish births and their quarantine from the sheets received before ``cutoff``, if there are none yet."""
    if not store.exists("births"):
        sheets = raw.birth_sheets.where(_cut(cutoff))
        # The sheets are parsed and keyed once; the table and its quarantine both read the staged cells.
        keyed = store.stage("keyed-before", B.keyed_births(sheets, wh.dim_cities))
        store.publish("quarantine_births", B.births_quarantine_from(keyed, sheets))
        store.publish("births", B.births_from(keyed, wh.dim_times), sort_by=["time_id", "city_id"],
                      validate=key_checks("births", store, dim_times=wh.dim_times, dim_cities=wh.dim_cities))


def merge_births_after(spark: SparkSession, raw: RawInputs, root: str,
                       cutoff: str = "2025-03-01 00:00:00") -> DataFrame:
    """Load sheets received before ``cutoff``, then merge the later ones in.

    The births table under ``root`` ends equal to a load of all sheets.
    Quarantined area names of the new files are appended to the quarantine.
    Merging the same delivery again changes nothing and returns the same list.
    """
    store = TableStore(spark, root)
    store.create_namespace()
    merge_id = f"{raw.delivery_id()} after {cutoff}"
    if store.tag("quarantine_births") == merge_id:  # the last step of this merge
        return store.read("births_changes")
    sheets = raw.birth_sheets.where(~_cut(cutoff))
    wh = Warehouse(spark, raw)
    try:
        wh.__dict__["dim_cities"] = store.stage("cities", wh.dim_cities)
        load_births_until(store, raw, wh, cutoff)
        keyed = store.stage("keyed-after", B.keyed_births(sheets, wh.dim_cities))
        merge_births(store, B.births_from(keyed, wh.dim_times), merge_id,
                     key_checks("births", store, dim_times=wh.dim_times, dim_cities=wh.dim_cities))
        q_new = B.births_quarantine_from(keyed, sheets)
        store.publish("quarantine_births", store.read("quarantine_births").unionByName(q_new).dropDuplicates(), tag=merge_id)
    finally:
        store.clean_scratch()
    return store.read("births_changes")
