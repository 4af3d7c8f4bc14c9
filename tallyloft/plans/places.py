"""The places source: city dimension, population snapshot and place-name checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.text import concat_strict
from tallyloft.operators.dimensions import CALENDAR_END, CALENDAR_START

DIM_CITIES_COLUMNS = ["id", "city", "city_ascii", "city_country", "latitude", "longitude",
                      "country", "iso2", "iso3", "admin_name", "capital"]

#: Declared text lengths of the city dimension, in characters.
TEXT_LIMITS = {"city": 255, "city_ascii": 255, "city_country": 255, "country": 255,
               "iso2": 2, "iso3": 3, "admin_name": 255, "capital": 255}

#: Column order of the length report.
BOUNDS_ORDER = ["city", "city_ascii", "country", "iso2", "iso3", "admin_name", "capital", "city_country"]


def city_label(df: DataFrame) -> Column:
    """The generated ``'city, country'`` label; NULL when either part is NULL."""
    return concat_strict(F.col("city_ascii"), F.lit(", "), F.col("country"))


def classify_places(places: DataFrame) -> DataFrame:
    """Every places row with ``city_country`` and the first rule it breaks (or NULL)."""
    id_counts = (places.where(F.col("id").isNotNull())
                 .groupBy("id").agg(F.count(F.lit(1)).alias("__id_rows")))
    df = places.withColumn("city_country", city_label(places)).join(id_counts, "id", "left")
    too_long = F.lit(False)
    for c, limit in TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False))
    rule = (F.when(F.col("id").isNull(), F.lit("null_id"))
            .when(F.col("__id_rows") > 1, F.lit("duplicate_id"))
            .when(F.col("city_country").isNull(), F.lit("null_city_country"))
            .when(too_long, F.lit("too_long")))
    return df.withColumn("rule", rule).drop("__id_rows")


def places_dimension_load(places: DataFrame) -> DataFrame:
    """The city dimension: every valid places row plus its generated label.

    Invalid rows (NULL or shared id, NULL label, over-long text) are left out;
    :func:`places_quarantine` lists them with the rule they broke.
    """
    return cities_from(classify_places(places))


def cities_from(classified: DataFrame) -> DataFrame:
    """The city dimension from rows of :func:`classify_places`."""
    return classified.where(F.col("rule").isNull()).select(*DIM_CITIES_COLUMNS)


def places_quarantine(places: DataFrame) -> DataFrame:
    """Places rows the dimension load rejects, with the first rule broken."""
    return places_quarantine_from(classify_places(places), places.columns)


def places_quarantine_from(classified: DataFrame, raw_columns) -> DataFrame:
    """The rejected rows of :func:`classify_places`, with the raw columns."""
    return classified.where(F.col("rule").isNotNull()).select(*raw_columns, "rule")


def population_snapshot_load(places: DataFrame, calendar: DataFrame, period: str = "2020Q4") -> DataFrame:
    """Population split out of the places source, stamped with one quarter.

    Fails if ``period`` is not a quarter of the calendar. Rows the city
    dimension rejects are left out, so every ``city_id`` has a parent.
    """
    return population_from(classify_places(places), calendar, period)


def population_from(classified: DataFrame, calendar: DataFrame, period: str = "2020Q4") -> DataFrame:
    """The population snapshot from rows of :func:`classify_places`."""
    if not calendar.where(F.col("time_id") == period).limit(1).collect():
        raise ValueError(f"period {period} is not a quarter of the calendar "
                         f"{CALENDAR_START}-{CALENDAR_END}")
    kept = classified.where(F.col("rule").isNull())
    return kept.select(F.lit(period).alias("time_id"), F.col("id").alias("city_id"),
                       F.col("population").cast("bigint").alias("population"))


def places_ambiguous_names(places: DataFrame) -> DataFrame:
    """Upper-cased place names carried by more than one place.

    Two-level aggregate: first per (name, country), then per name, so no
    distinct aggregate is needed and both levels combine map-side.
    """
    per_country = (places.groupBy(F.upper("city_ascii").alias("city_name"), "country")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lowest_id")))
    return (per_country.groupBy("city_name")
            .agg(F.sum("n").alias("places"),
                 F.count("country").alias("countries"),
                 F.count_if((F.col("n") > 1) & F.col("country").isNotNull()).alias("repeated_in_country"),
                 F.min("lowest_id").alias("lowest_id"))
            .where(F.col("places") > 1)
            .select("city_name", F.col("places").cast("bigint"), F.col("countries").cast("bigint"),
                    F.col("repeated_in_country").cast("bigint"), "lowest_id"))


def places_type_bounds_check(places: DataFrame) -> DataFrame:
    """One row per (id, column) whose text exceeds the declared length."""
    checks = []
    for c in BOUNDS_ORDER:
        value = city_label(places) if c == "city_country" else F.col(c)
        n = F.char_length(value)
        checks.append(F.when(n > TEXT_LIMITS[c], F.struct(F.lit(c).alias("column_name"),
                                                          n.cast("int").alias("length"))))
    found = F.filter(F.array(*checks), lambda s: s.isNotNull())
    return (places.select("id", F.explode(found).alias("v"))
            .select("id", "v.column_name", "v.length"))
