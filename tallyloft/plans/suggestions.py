"""Suggest places for names that no load can match, by the fewest letters to change.

Two names are at most two edits apart only if deleting up to two letters from
each can leave the same text. So both sides are looked up by what is left of
them, and only names that meet there are compared: no name is compared with
all places. A name leaves many such texts, far more than its own size tells, so
both sides are always dealt over the tasks and never sent whole to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloft.plans import births as B
from tallyloft.plans import ece as E
from tallyloft.plans import wages as W

MOST_EDITS = 2


def _one_less(text: Column) -> Column:
    """The text itself and every text with one of its characters deleted."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(
        F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.when(F.length(text) > 0, F.concat(F.array(text), shorter)).otherwise(F.array(text))


def _leftovers(names: DataFrame, name: str) -> DataFrame:
    """Every name once for each text left when up to two characters are deleted; the texts as numbers."""
    left = F.array_distinct(F.flatten(F.transform(_one_less(F.col(name)), _one_less)))
    return names.select(name, F.explode(F.transform(left, lambda text: F.xxhash64(text))).alias("leftover"))


def close_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs of distinct ``wanted`` and ``known`` names at most two edits apart, with their ``edits``."""
    # An explicit partition count: short names leave many texts, which adaptive execution would not foresee.
    n = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = lambda names, name: _leftovers(names.select(name).repartition(n, name).distinct(), name)
    met = (left(wanted, "wanted").join(left(known, "known").hint("merge"), "leftover")
           .select("wanted", "known").distinct())
    edits = F.levenshtein("wanted", "known", MOST_EDITS)
    return met.withColumn("edits", edits).where(F.col("edits") >= 0)


def unmatched_names(sheets: DataFrame, returns: DataFrame, directory: DataFrame, places: DataFrame) -> DataFrame:
    """Area, region and city names without a place: ``source``, ``name``, and the ``country`` to search (NULL: all)."""
    def part(source: str, df: DataFrame, name: str, country: Column) -> DataFrame:
        return df.where(F.col("matches") == 0).select(
            F.lit(source).alias("source"), F.col(name).alias("name"), country.alias("country"))

    births = part("births", B.births_area_key_lookup(sheets, places), "area", F.col("country"))
    earnings = part("earnings", W.wage_region_lookup_scoped(returns, places), "region", F.upper("country"))
    services = part("services", E.ece_city_lookup_ambiguous(directory, places), "city_name", F.lit(None).cast("string"))
    return births.unionByName(earnings).unionByName(services).distinct()


def place_name_suggestions(names: DataFrame, places: DataFrame) -> DataFrame:
    """The closest places for each of :func:`unmatched_names`, all of them on a tie.

    Letter case makes no difference; names of births are searched in exactly their country, those of earnings
    in their country ignoring case. Names without a place within two edits have no row.
    """
    wanted = names.withColumn("wanted", F.upper("name"))
    known = places.where(F.col("city_ascii").isNotNull()).select(
        F.col("id").alias("city_id"), "city_ascii", F.col("country").alias("place_country"), F.upper("city_ascii").alias("known"))
    place_country = F.when(F.col("source") == "births", F.col("place_country")).otherwise(F.upper("place_country"))
    found = (wanted.join(close_names(wanted, known), "wanted").join(known, "known")
             .where(F.col("country").isNull() | (F.col("country") == place_country)))
    fewest = F.min("edits").over(Window.partitionBy("source", "name", "country"))
    return (found.withColumn("fewest", fewest).where(F.col("edits") == F.col("fewest"))
            .select("source", "name", "city_id", "city_ascii", F.col("place_country").alias("country"), "edits").distinct())
