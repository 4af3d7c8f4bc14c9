"""Continuous load of weekly earnings returns with Structured Streaming.

Rows arrive in any order and batch size; repeats and conflicting rows may
land in different batches. Each micro-batch appends, per batch id:

* ``wage_resolved``: distinct rows with their (time_id, city_id, gender_id);
* ``wage_rejected``: rows with no sex code or no matching place, with reason;
* ``wage_conflicts``: rows of keys that became conflicting in this batch
  (a second different pay pair arrived), written as they are found.

The earnings table is computed from the resolved log: a key with exactly one
pay pair is present, a key that ever received two is absent (retracted).
Both are aggregates per key, so arrival order cannot change the result, and
a replayed batch skips parts it already committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, LongType, ShortType, StringType, StructField,
                               StructType)

from tallyloft.operators.dimensions import calendar_dimension, gender_dimension
from tallyloft.plans import wages as W
from tallyloft.plans.births import check_quarters
from tallyloft.plans.places import places_dimension_load
from tallyloft.session import shared_dir
from tallyloft.sources.raw import WAGE_COLUMNS, table_path
from tallyloft.sources.tables import TableStore
from tallyloft.streaming.source import read_parquet_stream

RETURN_SCHEMA = StructType([
    StructField("time_id", StringType()), StructField("region", StringType()),
    StructField("gender", StringType()), StructField("ordinary_time_weekly", DecimalType(18, 2)),
    StructField("overtime_weekly", DecimalType(18, 2)), StructField("country", StringType()),
])
RESOLVED_SCHEMA = StructType(RETURN_SCHEMA.fields + [
    StructField("city_id", LongType()), StructField("gender_id", ShortType())])
REJECTED_SCHEMA = StructType(RETURN_SCHEMA.fields + [StructField("reason", StringType())])
KEY = ["time_id", "city_id", "gender_id"]
PAY = ["ordinary_time_weekly", "overtime_weekly"]


def _pair_counts(resolved: DataFrame) -> DataFrame:
    return (resolved.groupBy(*KEY, *PAY).agg(F.lit(1).alias("__one"))
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("pairs")))


def process_batch(store: TableStore, places_dim: DataFrame, genders: DataFrame,
                  batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of returns into the logs (idempotent per batch id)."""
    names = ("wage_resolved", "wage_rejected", "wage_conflicts")
    if all(store.has_part(n, batch_id) for n in names):
        return
    rows = batch.select(*WAGE_COLUMNS).dropDuplicates()
    keyed = W.with_city_id(W.with_gender_id(rows, genders), places_dim)
    reason = (F.when(F.col("gender_id").isNull(), F.lit("unknown_gender"))
              .when(F.col("city_id").isNull(), F.lit("unmatched_region")))
    keyed = keyed.withColumn("reason", reason).persist()
    try:
        resolved = keyed.where(F.col("reason").isNull()).select(
            *WAGE_COLUMNS, "city_id", F.col("gender_id").cast("smallint"))
        rejected = keyed.where(F.col("reason").isNotNull()).select(*WAGE_COLUMNS, "reason")
        # Only keys this batch touches can become conflicting or gain another
        # conflicting row, so earlier batches are cut to those keys before any
        # aggregation: the shuffle follows the batch, not the whole history.
        # Rows written again count once when the quarantine is read.
        touched = resolved.select(*KEY).distinct()
        earlier = (store.read_log("wage_resolved", RESOLVED_SCHEMA, before=batch_id)
                   .join(touched, KEY, "left_semi"))
        every = earlier.unionByName(resolved)
        conflicting = _pair_counts(every).where(F.col("pairs") > 1).select(*KEY)
        conflicts = (every.join(conflicting, KEY, "left_semi")
                     .select(*WAGE_COLUMNS).withColumn("reason", F.lit("conflicting_values")))
        store.append_part("wage_resolved", batch_id, resolved)
        store.append_part("wage_rejected", batch_id, rejected)
        store.append_part("wage_conflicts", batch_id, conflicts)
    finally:
        keyed.unpersist()


def current_earnings(store: TableStore, calendar: DataFrame) -> DataFrame:
    """The earnings table now: keys with one pay pair; conflicting keys retracted.

    A return for a quarter outside the calendar fails the job.
    """
    resolved = store.read_log("wage_resolved", RESOLVED_SCHEMA)
    single = _pair_counts(resolved).where(F.col("pairs") == 1).select(*KEY)
    return check_quarters(resolved.join(single, KEY, "left_semi")
                          .select(*KEY, *PAY).dropDuplicates(KEY), calendar)


def current_quarantine(store: TableStore) -> DataFrame:
    """Rejected rows found so far, each distinct row once."""
    rej = store.read_log("wage_rejected", REJECTED_SCHEMA)
    con = store.read_log("wage_conflicts", REJECTED_SCHEMA)
    return rej.unionByName(con).dropDuplicates()


def start_wages_stream(spark: SparkSession, source: str, places: DataFrame, root: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the continuous load from Parquet files of returns under ``source``."""
    store = TableStore(spark, root)
    store.create_namespace()
    dims = places_dimension_load(places)
    genders = gender_dimension(spark)
    stream = read_parquet_stream(spark, source, RETURN_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(store, dims, genders, df, bid))
              .option("checkpointLocation", f"{root}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def wages_stream_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream every delivered return through the load; return the earnings table."""
    root = root or f"{shared_dir(spark)}/wages-stream-{uuid.uuid4().hex[:12]}"
    places = spark.read.parquet(table_path(base_dir, "places"))
    q = start_wages_stream(spark, table_path(base_dir, "wage_returns"), places, root)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return current_earnings(TableStore(spark, root), calendar_dimension(spark))
