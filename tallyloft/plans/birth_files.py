"""Load births from delivered text files, each with a header of its own.

Files differ in their areas, the order of their columns and the spelling of
the quarter column, so none of them can lend its schema to the others. All are
read as lines in one scan; a line's file and place in it come from the scan.
From there on the load is that of any other delivery. What the text lacks,
a file's country and time of arrival, comes from a delivery list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloft.operators.quality import assert_all, primary_key_check
from tallyloft.plans.warehouse import load_tables
from tallyloft.sources.csv import read_csv_columns
from tallyloft.sources.raw import SHEET_COLUMNS, RawInputs, table_path
from tallyloft.sources.tables import TableStore


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files in ``folder`` with its file, its part of the file, and its place in the scan.

    Places are only good within one scan: keep the result before using them.
    """
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))  # the scan gives it as in an address
    return spark.read.text(folder).select(
        name.alias("source_file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def numbered_lines(scanned: DataFrame) -> DataFrame:
    """``source_file``, 1-based ``line_no`` and ``line`` from :func:`scan_lines`.

    A large file is scanned in parts by several tasks. Places rise by one from line to line within a part, so a
    count for each part gives every line its number.
    """
    parts = scanned.groupBy("source_file", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("source_file").orderBy("part")) - F.col("lines")
    parts = parts.select("source_file", "part", (earlier - F.col("first") + 1).alias("shift"))
    return scanned.join(parts, ["source_file", "part"]).select(
        "source_file", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The delivery list: a comma-delimited file with a header, and file name, country and time of arrival in each row."""
    rows = read_csv_columns(spark, path, [("source_file", "string"), ("country", "string"), ("received_at", "string")])
    return rows.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


def announced_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Numbered lines with their file's country and time of arrival.

    Fails if a file is not listed, listed more than once, or listed but absent.
    """
    files = lines.select("source_file").distinct()
    assert_all([
        primary_key_check(deliveries, ["source_file"], "deliveries"),
        (files.join(deliveries, "source_file", "left_anti"), "files that the delivery list lacks"),
        (deliveries.select("source_file").join(files, "source_file", "left_anti"), "listed files that are absent or empty"),
    ])
    return lines.join(deliveries, "source_file").select(*SHEET_COLUMNS)


class FiledSheets(RawInputs):
    """A delivery whose birth sheets are files; its other tables lie in ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, sheets: DataFrame, files: list[str]):
        super().__init__(spark, base_dir, files=files)
        self.sheets = sheets

    @property
    def birth_sheets(self) -> DataFrame:
        return self.sheets


def load_birth_files(spark: SparkSession, folder: str, deliveries: str, base_dir: str, root: str) -> DataFrame:
    """Publish births, with the name of the file behind each count, and what had to be left out with its file.

    ``folder`` holds the sheets and nothing else, ``deliveries`` is the path of the delivery list, and ``base_dir``
    holds the raw table of places. A line whose number of fields differs from its file's header fails the job.
    """
    store = TableStore(spark, root)
    store.create_namespace()
    try:
        lines = numbered_lines(store.stage("scanned-lines", scan_lines(spark, folder)))
        sheets = store.stage("sheets", announced_lines(lines, read_deliveries(spark, deliveries)))
        raw = FiledSheets(spark, base_dir, sheets, [folder, deliveries, table_path(base_dir, "places")])
        load_tables(spark, raw, root, ["births"], births_source=True)
    finally:
        store.clean_scratch()
    return store.read("births")
