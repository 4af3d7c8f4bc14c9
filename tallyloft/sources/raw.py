"""Readers of the raw input tables, by folder.

Each raw input is a Parquet table named after its source. Readers only name
the columns a job needs, so Parquet column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("places", "birth_sheets", "wage_returns", "ece_directory")

#: The directory of early-childhood services, as delivered: all 26 columns text.
ECE_COLUMNS = [
    "ece_id", "service_name", "service_type", "authority", "add1_line1", "add1_suburb",
    "add1_city", "management_telephone", "management_fax", "roll_date", "total", "european",
    "maori", "pacific", "asian", "other", "all_children", "under_2s", "age_0", "age_1",
    "age_2", "age_3", "age_4", "age_5", "latitude", "longitude",
]

PLACES_COLUMNS = ["id", "city", "city_ascii", "latitude", "longitude", "country", "iso2",
                  "iso3", "admin_name", "capital", "population"]

WAGE_COLUMNS = ["time_id", "region", "gender", "ordinary_time_weekly", "overtime_weekly", "country"]

SHEET_COLUMNS = ["source_file", "country", "received_at", "line_no", "line"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "places").select(*PLACES_COLUMNS)


def read_birth_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "birth_sheets").select(*SHEET_COLUMNS)


def read_wage_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wage_returns").select(*WAGE_COLUMNS)


def read_ece_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column as text, as delivered."""
    df = read_table(spark, base_dir, "ece_directory").select(*ECE_COLUMNS)
    return df.select(*[df[c].cast("string").alias(c) for c in ECE_COLUMNS])


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``."""
    jvm = spark.sparkContext._jvm
    found = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


class RawInputs:
    """The four raw inputs of one delivery folder.

    With ``years``, a first and a last year, births and earnings of quarters
    outside them are left out; the other two inputs have no quarters. ``files``
    are those that the folder's tables were read from, if it is only a copy.
    """

    def __init__(self, spark: SparkSession, base_dir: str, years: tuple[int, int] | None = None,
                 files: list[str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.years = years
        self.files = files or [table_path(base_dir, t) for t in RAW_TABLES]

    def between(self, first: int, last: int) -> "RawInputs":
        return type(self)(self.spark, self.base_dir, (first, last), self.files)

    def delivery_id(self) -> str:
        """Tells this delivery from any other, also one written later to the same folder."""
        return files_digest(self.spark, self.files)

    def _in_years(self, quarter):
        first, last = self.years
        return F.substring(quarter, 1, 4).between(f"{first:04d}", f"{last:04d}")

    @property
    def places(self) -> DataFrame:
        return read_places(self.spark, self.base_dir)

    @property
    def birth_sheets(self) -> DataFrame:
        sheets = read_birth_sheets(self.spark, self.base_dir)
        return sheets if self.years is None else sheets.where(
            (F.col("line_no") == 1) | self._in_years(F.col("line")))

    @property
    def wage_returns(self) -> DataFrame:
        returns = read_wage_returns(self.spark, self.base_dir)
        return returns if self.years is None else returns.where(self._in_years(F.col("time_id")))

    @property
    def ece_directory(self) -> DataFrame:
        return read_ece_directory(self.spark, self.base_dir)
