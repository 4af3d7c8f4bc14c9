"""Strict delimited-file readers.

The raw files of the warehouse arrive as comma- or semicolon-delimited text.
These readers never infer types: a declared schema is applied, an unquoted
empty field is NULL, a quoted ``""`` stays an empty string, and a malformed
row fails the read (``FAILFAST``). Note that ``count()`` alone does not parse
columns, so validation must read every column.

Where quoted fields may hold line breaks (``line_breaks``), rows end with
``\\n`` and a file cannot be split: one task reads it, in bounded memory. Large
deliveries should then come as a folder of several files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

#: What the parser puts in place of an unquoted empty field, to tell it from a quoted one.
UNQUOTED_EMPTY = "\x00empty\x00"


def _strict(spark: SparkSession, sep: str, header: bool, line_breaks: bool) -> DataFrameReader:
    # Without pruning, a row with a missing or extra field fails whatever columns are asked for.
    reader = (spark.read.option("header", header).option("sep", sep).option("mode", "FAILFAST")
              .option("nullValue", UNQUOTED_EMPTY).option("emptyValue", "").option("escape", '"')
              .option("columnPruning", False))
    return reader.option("multiLine", True).option("lineSep", "\n") if line_breaks else reader


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = True, line_breaks: bool = False) -> DataFrame:
    """Load delimited text into declared types; fields bind by position.

    Header names are ignored (``enforceSchema``), so a header ``region`` can
    load into a declared column ``city``.
    """
    return _strict(spark, sep, header, line_breaks).option("enforceSchema", True).schema(schema).csv(path)


def read_csv_columns(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]],
                     sep: str = ",", line_breaks: bool = False) -> DataFrame:
    """Bind fields to a column list by position (``COPY t(cols)``)."""
    schema = StructType([StructField(n, _type(t), True) for n, t in columns])
    return read_csv_typed(spark, path, schema, sep, line_breaks=line_breaks)


def read_csv_strings(spark: SparkSession, path: str, sep: str = ",", line_breaks: bool = False,
                     keep_null: bool = False) -> DataFrame:
    """Load a delimited file with a header as text columns, keeping leading zeros.

    A blank cell is ``''``, quoted or not, so that a later blank-to-NULL pass
    sees the data as delivered; with ``keep_null`` an unquoted one is NULL.
    """
    df = _strict(spark, sep, True, line_breaks).option("inferSchema", False).csv(path)
    return df if keep_null else df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line, header included, as one text column ``value``."""
    return spark.read.text(path)


def header_columns(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from the first line of a delimited file (schema only)."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"{path} is empty")
    return first[0][0].split(sep)


def read_wide_csv(spark: SparkSession, path: str, key: str = "time_id", sep: str = ",",
                  value_type=IntegerType()) -> DataFrame:
    """Load a wide file whose measure columns are discovered from its header.

    The first header field is the key (any letter case, loaded as ``key``);
    every other field names an integer column, spaces and brackets kept.
    """
    names = header_columns(spark, path, sep)
    fields = [StructField(key, StringType(), False)]
    fields += [StructField(n, value_type, True) for n in names[1:]]
    return read_csv_typed(spark, path, StructType(fields), sep)


def _type(name: str):
    return DataType.fromDDL(name)


def validate_all_columns(df: DataFrame) -> int:
    """Parse every column of every row and return the row count.

    A plain ``count()`` (or a count of a struct, which is never NULL) lets the
    reader skip parsing; counting each column's values forces every field
    through its declared type, so ``FAILFAST`` sees every bad value.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")) for c in df.columns]).first()
    return counts[0]
