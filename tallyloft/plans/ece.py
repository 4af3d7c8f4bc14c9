"""The early-childhood services directory: cleaning, typing, city keys, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.functions.numbers import is_int32_text, to_int32
from tallyloft.functions.text import blank_to_null, blank_to_null_all, strip_chars
from tallyloft.operators.lookup import broadcast_if_few, key_index, lookup
from tallyloft.sources.raw import ECE_COLUMNS

#: Columns the load types as 32-bit integers.
INT_COLUMNS = ["ece_id", "all_children", "under_2s", "age_0", "age_1", "age_2", "age_3", "age_4", "age_5"]
#: Roll counts the load drops: mutually inconsistent and not used by any report.
DROPPED_COLUMNS = ["roll_date", "total", "european", "maori", "pacific", "asian", "other"]
PHONE_COLUMNS = ["management_telephone", "management_fax"]

KINDERGARTEN_COLUMNS = ["ece_id", "service_name", "service_type", "authority", "add1_line1",
                        "add1_suburb", "city_id", "management_telephone", "management_fax",
                        "all_children", "under_2s", "age_0", "age_1", "age_2", "age_3", "age_4",
                        "age_5", "latitude", "longitude"]


def ece_blank_to_null(directory: DataFrame) -> DataFrame:
    """Every ``''`` cell becomes NULL; rows and all other values are untouched."""
    return blank_to_null_all(directory.select(*ECE_COLUMNS))


def ece_phone_cleanup(directory: DataFrame) -> DataFrame:
    """Phone and fax without hyphens and spaces, still text; ``'-'`` becomes ``''``."""
    return directory.select("ece_id", *[strip_chars(blank_to_null(c), "- ").alias(c) for c in PHONE_COLUMNS])


def ece_retype_strict(directory: DataFrame) -> DataFrame:
    """Every value that cannot become a 32-bit integer in the integer columns."""
    d = directory.select(*ECE_COLUMNS).dropDuplicates()
    bad = F.array(*[
        F.when(blank_to_null(c).isNotNull() & ~is_int32_text(c),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in INT_COLUMNS])
    return (d.select("ece_id", F.explode(F.filter(bad, lambda s: s.isNotNull())).alias("b"))
            .select("ece_id", "b.column_name", "b.value").dropDuplicates())


def city_index(places: DataFrame) -> DataFrame:
    """Places by upper-cased ``city_ascii`` in any country."""
    return key_index(places, {"city_name": F.upper(F.col("city_ascii"))})


def ece_city_lookup_ambiguous(directory: DataFrame, places: DataFrame) -> DataFrame:
    """Each upper-cased directory city with its candidates and the chosen (lowest) id.

    Directory rows are counted per name first (a combinable aggregate), so a
    city owning a large share of services costs one row per map task.
    """
    names = (directory.select(*ECE_COLUMNS).dropDuplicates()
             .where(F.col("add1_city") != "")
             .groupBy(F.upper("add1_city").alias("city_name"))
             .agg(F.count(F.lit(1)).alias("services")))
    return (lookup(names, city_index(places), {"city_name": F.col("city_name")})
            .select("city_name", "city_id", "matches", "services"))


def ece_duplicate_services(directory: DataFrame) -> DataFrame:
    """Integer service ids on more than one row: all rows, and different rows."""
    d = directory.select(*ECE_COLUMNS).where(is_int32_text("ece_id"))
    per_row = d.groupBy(to_int32("ece_id").alias("id"), *ECE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(F.col("id").alias("ece_id"))
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def _distinct_services(directory: DataFrame) -> DataFrame:
    """Distinct directory rows with their integer id ``__id`` and the number of distinct rows that have it.

    Only rows whose id is missing or on several rows can repeat, so only these are compared as a whole. All
    others stay where they are read: the directory's rows are wide and ids on several rows are few.
    """
    services = directory.select(*ECE_COLUMNS, to_int32(blank_to_null("ece_id")).alias("__id"))
    shared = broadcast_if_few(services.where(F.col("__id").isNotNull()).groupBy("__id").agg(F.count(F.lit(1)).alias("n"))
                              .where(F.col("n") > 1).select("__id"))
    alone = services.where(F.col("__id").isNotNull()).join(shared, "__id", "left_anti")
    several = services.join(shared, "__id", "left_semi").dropDuplicates()
    ids = several.groupBy("__id").agg(F.count(F.lit(1)).alias("__rows_with_id"))
    without = services.where(F.col("__id").isNull()).dropDuplicates()
    one = F.lit(1).cast("bigint").alias("__rows_with_id")
    return (alone.select(*services.columns, one).unionByName(several.join(ids, "__id"))
            .unionByName(without.select(*services.columns, one)))


def classify_services(directory: DataFrame, places_dim: DataFrame) -> DataFrame:
    """Distinct directory rows, cleaned and typed, with the first rule each breaks.

    Rules in order: ``bad_integer``, ``unmatched_city``, ``clashing_id``
    (another different row with the same integer id), ``missing_id``.
    """
    clean = _distinct_services(directory).select(
        *[F.col(c).alias(f"raw_{c}") for c in ("ece_id", "add1_city")],
        *[blank_to_null(c).alias(c) for c in ECE_COLUMNS if c not in DROPPED_COLUMNS], "__id", "__rows_with_id")
    bad_int = F.lit(False)
    for c in INT_COLUMNS:
        bad_int = bad_int | (F.col(c).isNotNull() & ~is_int32_text(c))
    cities = broadcast_if_few(city_index(places_dim).select("city_name", "city_id"))
    keyed = lookup(clean, cities, {"city_name": F.upper(F.col("add1_city"))}, count_name=None)
    reason = (F.when(bad_int, F.lit("bad_integer"))
              .when(F.col("add1_city").isNotNull() & F.col("city_id").isNull(), F.lit("unmatched_city"))
              .when(F.col("__rows_with_id") > 1, F.lit("clashing_id"))
              .when(F.col("__id").isNull(), F.lit("missing_id")))
    return keyed.withColumn("reason", reason).drop("__id", "__rows_with_id")


def ece_directory_load(directory: DataFrame, places_dim: DataFrame) -> DataFrame:
    """The kindergartens table: one cleaned, typed row per service id."""
    return kindergartens_from(classify_services(directory, places_dim))


def kindergartens_from(classified: DataFrame) -> DataFrame:
    """The kindergartens table from rows of :func:`classify_services`."""
    c = classified.where(F.col("reason").isNull())
    cols = []
    for name in KINDERGARTEN_COLUMNS:
        if name in INT_COLUMNS:
            cols.append(to_int32(name).alias(name))
        elif name in PHONE_COLUMNS:
            cols.append(strip_chars(F.col(name), "- ").alias(name))
        else:
            cols.append(F.col(name))
    return c.select(*cols)


def ece_directory_quarantine(directory: DataFrame, places_dim: DataFrame) -> DataFrame:
    """Distinct directory rows the load rejects: id and city as written, and why."""
    return services_quarantine_from(classify_services(directory, places_dim))


def services_quarantine_from(classified: DataFrame) -> DataFrame:
    """The rejected rows of :func:`classify_services`."""
    return (classified.where(F.col("reason").isNotNull())
            .select(F.col("raw_ece_id").alias("ece_id"), F.col("raw_add1_city").alias("add1_city"), "reason"))


def facilities_per_city(kindergartens: DataFrame) -> DataFrame:
    """Services and licensed places per resolved city id."""
    return (kindergartens.where(F.col("city_id").isNotNull())
            .groupBy("city_id")
            .agg(F.count(F.lit(1)).alias("facilities"),
                 F.sum("all_children").cast("bigint").alias("licensed_places")))
