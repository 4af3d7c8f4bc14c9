"""Loading places, earnings and services from delimited text files.

Sources are delivered as text: places and earnings returns with semicolons,
the directory of services with commas, each with a header line. The files are
read once, strictly and whole, and staged as raw tables; from there on the load
is the same as that of any other delivery. A missing, extra or untypable field
fails the job before any table is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft.plans.warehouse import load_tables
from tallyloft.sources.csv import read_csv_columns, read_csv_strings
from tallyloft.sources.raw import ECE_COLUMNS, PLACES_COLUMNS, WAGE_COLUMNS, RawInputs, table_path
from tallyloft.sources.tables import TableStore

#: Columns of places and returns that are not text.
TYPES = {"id": "bigint", "population": "bigint", "latitude": "decimal(18,4)", "longitude": "decimal(18,4)",
         "ordinary_time_weekly": "decimal(18,2)", "overtime_weekly": "decimal(18,2)"}

#: The tables filled from the files, each with the raw input it comes from.
SOURCE_OF = {"dim_cities": "places", "population": "places", "earnings": "wage_returns",
             "kindergartens": "ece_directory"}


def _by_position(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return read_csv_columns(spark, path, [(c, TYPES.get(c, "string")) for c in columns], ";", line_breaks=True)


def load_delimited(spark: SparkSession, places: str, wage_returns: str, ece_directory: str, root: str,
                   period: str = "2020Q4") -> DataFrame:
    """Publish cities, population, earnings and services from three files (or folders of files).

    Fields of ``places`` and ``wage_returns`` belong to columns by position,
    those of ``ece_directory`` by the header's names. An unquoted empty field
    is NULL, a quoted one is ``''``. Rejected rows go to the quarantine tables.
    Returns a row for each table: ``records`` in its file, ``row_count`` loaded
    and ``null_cells`` among them.
    """
    store = TableStore(spark, root)
    store.create_namespace()
    staged = store.scratch("delivered")
    try:
        for name, read in {
            "places": _by_position(spark, places, PLACES_COLUMNS),
            "wage_returns": _by_position(spark, wage_returns, WAGE_COLUMNS),
            "ece_directory": read_csv_strings(spark, ece_directory, line_breaks=True, keep_null=True),
        }.items():
            read.write.parquet(table_path(staged, name))
        raw = RawInputs(spark, staged, files=[places, wage_returns, ece_directory])
        load_tables(spark, raw, root, list(SOURCE_OF), period=period)
        records = {name: spark.read.parquet(table_path(staged, name)).count() for name in set(SOURCE_OF.values())}
    finally:
        store.clean_scratch()
    return _summary(store, records)


def _summary(store: TableStore, records: dict[str, int]) -> DataFrame:
    out = None
    for name, source in SOURCE_OF.items():
        table = store.read(name)
        nulls = sum((F.count_if(F.col(c).isNull()) for c in table.columns), F.lit(0).cast("bigint"))
        row = table.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("null_cells")).select(
            F.lit(name).alias("table_name"), F.lit(records[source]).cast("bigint").alias("records"),
            "row_count", "null_cells")
        out = row if out is None else out.unionByName(row)
    return out
