"""Generated dimensions: the quarter calendar and the ISO/IEC 5218 sex codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StringType, StructField, StructType

#: English month names, January to December, used for quarter start/end labels.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

#: ISO/IEC 5218 codes for the representation of human sexes.
ISO_5218 = [(0, "Not known"), (1, "Male"), (2, "Female"), (9, "Not applicable")]

#: Default calendar span of the warehouse.
CALENDAR_START = 1995
CALENDAR_END = 2024

CALENDAR_COLUMNS = ["time_id", "start_month_name", "start_month_id", "end_month_name",
                    "end_month_id", "calendar_quarter_number", "calendar_year"]


def calendar_dimension(spark: SparkSession, start_year: int = CALENDAR_START,
                       end_year: int = CALENDAR_END) -> DataFrame:
    """Four rows per year, both ends inclusive.

    Quarter q of year Y has id ``YYYYQq``, starts in month 3q-2 and ends in
    month 3q. The result has ``4 * (end - start + 1)`` rows, a bound known
    before it runs, so joins may broadcast it.
    """
    if start_year > end_year:
        raise ValueError(f"calendar start {start_year} is after end {end_year}")
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    q = F.col("calendar_quarter_number")
    return (spark.range(start_year, end_year + 1, numPartitions=1)
            .select(F.col("id").cast("int").alias("calendar_year"))
            .select("calendar_year", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("calendar_quarter_number"))
            .select(
                F.concat(F.col("calendar_year").cast("string"), F.lit("Q"), q.cast("string")).alias("time_id"),
                F.element_at(months, q * 3 - 2).alias("start_month_name"),
                (q * 3 - 2).cast("int").alias("start_month_id"),
                F.element_at(months, q * 3).alias("end_month_name"),
                (q * 3).cast("int").alias("end_month_id"),
                q.cast("int").alias("calendar_quarter_number"),
                F.col("calendar_year"),
            ))


def extend_calendar(existing: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Rows to append to an existing calendar for ``start_year..end_year``.

    Refuses a reversed range and any overlap with years already present (not
    only the endpoints), so the calendar key can never repeat.
    """
    if start_year > end_year:
        raise ValueError(f"calendar start {start_year} is after end {end_year}")
    overlap = (existing.where(F.col("calendar_year").between(start_year, end_year))
               .select("calendar_year").limit(1).collect())
    if overlap:
        raise ValueError(f"calendar year {overlap[0][0]} already exists")
    return calendar_dimension(existing.sparkSession, start_year, end_year)


def gender_dimension(spark: SparkSession) -> DataFrame:
    """The four ISO/IEC 5218 codes and their labels."""
    schema = StructType([StructField("gender_id", ShortType(), False),
                         StructField("sex", StringType(), False)])
    return spark.createDataFrame(ISO_5218, schema)
