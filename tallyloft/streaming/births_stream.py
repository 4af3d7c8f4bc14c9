"""Continuous load of birth sheet lines with Structured Streaming.

Lines arrive in any order: a file's lines can be spread over many batches,
and a data line can arrive before its file's header. Each micro-batch
(``foreachBatch``) appends to append-only logs in a
:class:`~tallyloft.sources.tables.TableStore`:

* ``sheet_lines``: every line as it arrived, to check compactions against;
* ``sheet_headers``: header lines seen for the first time;
* ``sheet_pending``: data lines whose header has not arrived yet (held);
* ``birth_candidates``: keyed cells with their precedence (received_at,
  file, header position), from lines whose header is known; held lines are
  released in the batch where their header arrives.

A batch's parts depend only on its input and the parts of earlier batches,
so a replay after a crash writes the same rows, and parts already committed
are skipped: nothing is lost or repeated. The births table is the latest
candidate per (time_id, city_id): an aggregate that combines map-side, so
arrival order and batch sizes cannot change it. A line that arrives again is
left out; a different line for a quarter that its file has already given fails
the batch, as it fails the batch load. Appends cost O(batch); the table itself is computed on read (or materialized with :func:`compact`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tallyloft.operators.dimensions import calendar_dimension
from tallyloft.operators.lookup import lookup
from tallyloft.operators.quality import assert_no_rows
from tallyloft.plans import births as B
from tallyloft.plans.places import places_dimension_load
from tallyloft.session import shared_dir
from tallyloft.sources.raw import table_path
from tallyloft.sources.tables import TableStore
from tallyloft.streaming.source import read_parquet_stream

SHEET_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("country", StringType()),
    StructField("received_at", TimestampNTZType()), StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])
HEADER_SCHEMA = StructType([StructField("source_file", StringType()), StructField("line", StringType())])
CANDIDATE_SCHEMA = StructType([
    StructField("time_id", StringType()), StructField("city_id", LongType()),
    StructField("births_count", IntegerType()), StructField("received_at", TimestampNTZType()),
    StructField("source_file", StringType()), StructField("position", IntegerType()),
])
QUARANTINE_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("country", StringType()),
    StructField("area", StringType()), StructField("cells", LongType()),
    StructField("observed", LongType()),
])


def _new_lines(store: TableStore, data: DataFrame, batch_id: int) -> DataFrame:
    """Data lines that no earlier batch brought; fails if one repeats a quarter that its file gave before."""
    quarter = ["source_file", "first_field"]
    earlier = (store.read_log("sheet_lines", SHEET_SCHEMA, before=batch_id).where(F.col("line_no") > 1)
               .withColumn("first_field", F.substring_index(F.col("line"), ",", 1))
               .join(data.select(*quarter).distinct(), quarter, "left_semi"))
    new = data.join(earlier, data.columns, "left_anti")
    assert_no_rows(new.join(earlier, quarter, "left_semi").select("source_file", "line_no", "line"),
                   "quarter repeated in a later batch")
    return new


def process_batch(store: TableStore, places_dim: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of raw sheet lines into the logs (idempotent per batch id)."""
    names = ("sheet_lines", "sheet_headers", "sheet_pending", "birth_candidates", "births_quarantine")
    if all(store.has_part(n, batch_id) for n in names):
        return
    spark = batch.sparkSession
    lines = batch.select(*[f.name for f in SHEET_SCHEMA.fields]).dropDuplicates()
    lines = lines.withColumn("first_field", F.substring_index(F.col("line"), ",", 1))
    lines = lines.persist()
    cached = [lines]
    try:
        known = store.read_log("sheet_headers", HEADER_SCHEMA, before=batch_id)
        batch_headers = lines.where(F.col("line_no") == 1).select("source_file", "line").dropDuplicates(["source_file"])
        new_headers = batch_headers.join(known.select("source_file"), "source_file", "left_anti")
        all_headers = known.unionByName(new_headers)
        data = _new_lines(store, lines.where(F.col("line_no") > 1), batch_id)
        held_before = store.read_log("sheet_pending", SHEET_SCHEMA, before=batch_id)
        released = (held_before.join(new_headers.select("source_file"), "source_file", "left_semi")
                    .withColumn("first_field", F.substring_index(F.col("line"), ",", 1)))
        ready = data.join(all_headers.select("source_file"), "source_file", "left_semi").unionByName(released)
        ready = ready.dropDuplicates()  # a held line may be delivered again with the header
        held = data.join(all_headers.select("source_file"), "source_file", "left_anti").drop("first_field")

        header_lines = all_headers.join(ready.select("source_file").distinct(), "source_file", "left_semi")
        parsed = B.parse_data_lines(ready, B.header_rows(header_lines.withColumn("line_no", F.lit(1))))
        spliced = B.spliced_cells(None, parsed)
        # The batch's cells are parsed and keyed once, then feed both the
        # candidates and the unmatched areas (the batch is bounded by the
        # trigger, so caching it is bounded too).
        keyed = lookup(spliced, B.area_index(places_dim),
                       {"country": F.col("country"), "area": F.col("area")}).persist()
        cached.append(keyed)
        candidates = keyed.where(F.col("city_id").isNotNull()).select(*[f.name for f in CANDIDATE_SCHEMA.fields])
        quarantine = B.unmatched_from(keyed).select(*[f.name for f in QUARANTINE_SCHEMA.fields])

        store.append_part("sheet_lines", batch_id, lines.drop("first_field"))
        store.append_part("birth_candidates", batch_id, candidates)
        store.append_part("births_quarantine", batch_id, quarantine)
        store.append_part("sheet_pending", batch_id, held)
        # Last: a batch with this part is complete.
        store.append_part("sheet_headers", batch_id, new_headers)
    finally:
        for df in cached:
            df.unpersist()


def current_births(store: TableStore, calendar: DataFrame) -> DataFrame:
    """The births table now: the latest-received candidate per (time_id, city_id)."""
    cands = store.read_log("birth_candidates", CANDIDATE_SCHEMA)
    return B.check_quarters(B.latest_per_key(cands), calendar)


def current_quarantine(store: TableStore) -> DataFrame:
    """Unmatched areas found so far, each (file, area) once, cells summed over batches."""
    q = store.read_log("births_quarantine", QUARANTINE_SCHEMA)
    return (q.groupBy("source_file", "country", "area")
            .agg(F.sum("cells").alias("cells"), F.sum("observed").alias("observed")))


def compact(store: TableStore, places_dim: DataFrame, calendar: DataFrame) -> str:
    """Publish the births table of all complete batches, if it equals a batch load of their lines.

    The logs stay as they are, so the stream goes on and later compactions
    still rank late files by when they were received.
    """
    end = store.next_batch("sheet_headers")
    lines = store.read_log("sheet_lines", SHEET_SCHEMA, before=end)
    candidates = store.read_log("birth_candidates", CANDIDATE_SCHEMA, before=end)

    def equals_batch_load(written: DataFrame) -> None:
        both = (written.withColumn("side", F.lit(1))
                .unionByName(B.births_load(lines, places_dim, calendar).withColumn("side", F.lit(-1))))
        assert_no_rows(both.groupBy(*written.columns).agg(F.sum("side").alias("side")).where("side <> 0"),
                       "streamed births differ from a batch load")

    return store.publish("births", B.check_quarters(B.latest_per_key(candidates), calendar),
                         sort_by=["time_id", "city_id"], validate=equals_batch_load)


def start_births_stream(spark: SparkSession, source: str, places: DataFrame, root: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the continuous load from Parquet files of sheet lines under ``source``."""
    store = TableStore(spark, root)
    store.create_namespace()
    dims = places_dimension_load(places)
    stream = read_parquet_stream(spark, source, SHEET_SCHEMA, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(store, dims, df, bid))
              .option("checkpointLocation", f"{root}/_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _stream_all(spark: SparkSession, base_dir: str, root: str | None) -> TableStore:
    root = root or f"{shared_dir(spark)}/births-stream-{uuid.uuid4().hex[:12]}"
    places = spark.read.parquet(table_path(base_dir, "places"))
    q = start_births_stream(spark, table_path(base_dir, "birth_sheets"), places, root)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return TableStore(spark, root)


def births_stream_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream every delivered sheet line through the load; return the births table."""
    return current_births(_stream_all(spark, base_dir, root), calendar_dimension(spark))


def births_compaction_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream what has been delivered, then publish it as a checked version of the births table."""
    store = _stream_all(spark, base_dir, root)
    places = spark.read.parquet(table_path(base_dir, "places"))
    compact(store, places_dimension_load(places), calendar_dimension(spark))
    return store.read("births")
