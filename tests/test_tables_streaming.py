"""Published tables, restartable loads and the continuous loads."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloft.operators.dimensions import calendar_dimension
from tallyloft.operators.quality import IntegrityError
from tallyloft.plans import births as B
from tallyloft.plans.places import places_dimension_load
from tallyloft.sources.tables import TableStore
from tallyloft.streaming import births_stream, wages_stream

T0 = dt.datetime(2025, 1, 10, 8, 0)
T1 = dt.datetime(2025, 4, 1, 8, 0)
SHEETS = "source_file string, country string, received_at timestamp_ntz, line_no int, line string"
PLACES = ("id long, city string, city_ascii string, latitude decimal(18,4), longitude decimal(18,4), "
          "country string, iso2 string, iso3 string, admin_name string, capital string, population long")


def places(spark):
    # Made-up places.
    rows = [(20, "Tarrowby", "Tarrowby", None, None, "Maravia", "MV", "MRV", "North", "admin", 1000),
            (30, "Ostmi", "Ostmi", None, None, "Maravia", "MV", "MRV", "South", "", None)]
    return spark.createDataFrame(rows, PLACES)


def test_publish_is_versioned_and_validation_blocks_visibility(spark, scratch):
    store = TableStore(spark, scratch + "/wh")
    store.publish("t", spark.createDataFrame([(1,)], "a int"))
    store.publish("t", spark.createDataFrame([(2,), (3,)], "a int"))
    assert sorted(r.a for r in store.read("t").collect()) == [2, 3]

    def refuse(df):
        raise ValueError("bad rows")
    with pytest.raises(ValueError):
        store.publish("t", spark.createDataFrame([(9,)], "a int"), validate=refuse)
    assert sorted(r.a for r in store.read("t").collect()) == [2, 3]


def test_staged_rows_read_back_and_scratch_is_removed(spark, scratch):
    store = TableStore(spark, scratch + "/wh")
    staged = store.stage("rows", spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string"))
    assert sorted((r.a, r.b or "") for r in staged.collect()) == [(1, ""), (1, ""), (2, "x")]
    assert os.listdir(scratch + "/wh/_staging")
    store.clean_scratch()
    assert not os.listdir(scratch + "/wh/_staging")


def test_log_parts_are_written_once_per_batch(spark, scratch):
    store = TableStore(spark, scratch + "/wh")
    df = spark.createDataFrame([(1,)], "a int")
    assert store.append_part("log", 0, df)
    assert not store.append_part("log", 0, df)
    assert store.append_part("log", 1, df)
    assert store.read_log("log", df.schema).count() == 2
    assert store.read_log("log", df.schema, before=1).count() == 1


def sheet_lines():
    return [
        ("a.csv", "Maravia", T0, 1, "Time_id,Tarrowby,Ostmi"),
        ("a.csv", "Maravia", T0, 2, "2020Q1,10,1"),
        ("a.csv", "Maravia", T0, 3, "2020Q2,11,"),
        ("a.csv", "Maravia", T0, 3, "2020Q2,11,"),
        ("a.csv", "Maravia", T0, 4, "2020Q3,12,3"),
        ("a_r2.csv", "Maravia", T1, 1, "TIME_ID,Ostmi,Nowhere"),
        ("a_r2.csv", "Maravia", T1, 2, "2020Q2,2,5"),
        ("a_r2.csv", "Maravia", T1, 3, "2020Q3,4,5"),
    ]


def write_file(path, rows, schema):
    """Write rows as one Parquet file, as a delivery lands in the watched folder."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    cols = list(zip(*rows))
    pq.write_table(pa.table({f.name: list(c) for f, c in zip(schema, cols)}, schema=schema), path)


SHEET_NAMES = pa.schema([("source_file", pa.string()), ("country", pa.string()), ("received_at", pa.timestamp("us")),
                         ("line_no", pa.int32()), ("line", pa.string())])
WAGE_NAMES = pa.schema([("time_id", pa.string()), ("region", pa.string()), ("gender", pa.string()),
                        ("ordinary_time_weekly", pa.decimal128(18, 2)), ("overtime_weekly", pa.decimal128(18, 2)),
                        ("country", pa.string())])


def write_batches(folder, rows, order, start=0):
    """Write the rows as one Parquet file per group, in the given arrival order."""
    for i, idx in enumerate(order, start=start):
        write_file(f"{folder}/f{i:03d}.parquet", [rows[j] for j in idx], SHEET_NAMES)


def run_stream(spark, source, root):
    q = births_stream.start_births_stream(spark, source, places(spark), root, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


def test_births_stream_equals_batch_load_whatever_the_arrival_order(spark, scratch):
    rows = sheet_lines()
    expected = sorted(tuple(r) for r in B.births_load(
        spark.createDataFrame(rows, SHEETS), places_dimension_load(places(spark)), calendar_dimension(spark)).collect())
    # Data lines first, headers last; the revision before the original; a repeat in its own batch.
    order = [[6, 7], [1, 2], [3], [5], [4, 0]]
    src = scratch + "/src"
    root = scratch + "/state"
    write_batches(src, rows, order[:2])
    run_stream(spark, src, root)
    dims, calendar = places_dimension_load(places(spark)), calendar_dimension(spark)
    births_stream.compact(TableStore(spark, root), dims, calendar)
    # A restart with the same checkpoint picks up only the files that arrived since.
    write_batches(src, rows, order[2:], start=2)
    run_stream(spark, src, root)
    store = TableStore(spark, root)
    got = sorted(tuple(r) for r in births_stream.current_births(store, calendar_dimension(spark)).collect())
    assert got == expected
    assert [(r.area, r.cells) for r in births_stream.current_quarantine(store).collect()] == [("Nowhere", 2)]
    assert store.read("births").count() == 0  # no header had arrived
    for _ in range(2):
        births_stream.compact(store, dims, calendar)
        assert sorted(tuple(r) for r in store.read("births").collect()) == expected
    # A count that no line explains keeps the next version from being published.
    published = store.current_path("births")
    stray = spark.createDataFrame([("2020Q1", 20, 999, T1, "z.csv", 1)], births_stream.CANDIDATE_SCHEMA)
    stray.write.mode("append").parquet(store._parts("birth_candidates")[0])
    with pytest.raises(IntegrityError):
        births_stream.compact(store, dims, calendar)
    assert store.current_path("births") == published


WAGES = ("time_id string, region string, gender string, ordinary_time_weekly decimal(18,2), "
         "overtime_weekly decimal(18,2), country string")


def test_wages_stream_retracts_conflicting_keys(spark, scratch):
    batches = [
        [("2020Q1", "Tarrowby", "Male", D("10.00"), D("1.00"), "Maravia"),
         ("2020Q1", "Ostmi", "Female", D("9.00"), None, "Maravia")],
        [("2020Q1", "Tarrowby", "Male", D("10.00"), D("1.00"), "Maravia"),
         ("2020Q1", "Nowhere", "Male", D("1.00"), D("1.00"), "Maravia")],
        [("2020Q1", "Tarrowby", "MALE", D("12.00"), D("1.00"), "Maravia")],
    ]
    src = scratch + "/wsrc"
    root = scratch + "/wstate"
    for i, b in enumerate(batches):
        write_file(f"{src}/f{i:03d}.parquet", b, WAGE_NAMES)
        q = wages_stream.start_wages_stream(spark, src, places(spark), root, max_files_per_trigger=1)
        q.awaitTermination()
        store = TableStore(spark, root)
        keys = {(r.city_id, r.gender_id) for r in wages_stream.current_earnings(store, calendar_dimension(spark)).collect()}
        if i < 2:
            assert (20, 1) in keys
    assert keys == {(30, 2)}
    reasons = sorted((r.region, r.reason) for r in wages_stream.current_quarantine(store).collect())
    assert reasons == [("Nowhere", "unmatched_region"), ("Tarrowby", "conflicting_values"),
                       ("Tarrowby", "conflicting_values")]
    # A return beyond the calendar fails the table, as it fails the batch load.
    with pytest.raises(Exception, match="time_id not in calendar: 2020Q1"):
        wages_stream.current_earnings(store, calendar_dimension(spark, 2021, 2024)).collect()


def test_births_stream_refuses_a_quarter_that_a_file_gave_before(spark, scratch):
    rows = sheet_lines() + [("a.csv", "Maravia", T0, 9, "2020Q1,11,1")]
    write_batches(f"{scratch}/src", rows, [[0, 1, 2], [1, 3, 5, 6], [6, 7]])
    run_stream(spark, f"{scratch}/src", f"{scratch}/state")
    # A line that arrives again is not counted again.
    found = births_stream.current_quarantine(TableStore(spark, f"{scratch}/state")).collect()
    assert [(r.area, r.cells) for r in found] == [("Nowhere", 2)]
    write_batches(f"{scratch}/src", rows, [[8]], start=3)
    query = births_stream.start_births_stream(spark, f"{scratch}/src", places(spark), f"{scratch}/state")
    with pytest.raises(Exception, match="quarter repeated in a later batch"):
        query.awaitTermination()
