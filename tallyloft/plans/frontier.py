"""The cities of each country that no other city beats on all goals at once.

A city beats another if it is at least as good in every measure and better in
one. Cities are first compared in small groups, then what is left of each group
within its country; every city is at last held against the few that remain. So
no country's cities are all compared with each other.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_CITIES = 500
SITE_COLUMNS = ["city_id", "city_ascii", "admin_name", "country", "coverage_percent", "births_growth", "avg_weekly_pay",
                "residents_per_facility"]


def _beats(a: Column, b: Column) -> Column:
    return reduce(and_, [a[k] >= b[k] for k in range(4)]) & (a != b)


def _unbeaten(goals: Column) -> Column:
    return F.filter(goals, lambda own: ~F.exists(goals, lambda other: _beats(other, own)))


def unbeaten_sites(sites: DataFrame, cities: int | None = None) -> DataFrame:
    """Cities that none of their country beats, with the number of cities that they beat.

    Low coverage, and high growth of births, pay and residents per service are good. Cities that lack one of the
    first three or their population take no part; one without services counts as having the most residents for each.
    ``cities`` is about how many there are; without it they are counted, which works out all their measures once more.
    """
    residents = F.when(F.col("facilities") == 0, F.lit(float("inf"))).otherwise(F.col("residents_per_facility").cast("double"))
    goals = F.array(-F.col("coverage_percent").cast("double"), F.col("births_growth").cast("double"), "avg_weekly_pay", residents)
    known = reduce(and_, [F.col(c).isNotNull() for c in ("coverage_percent", "births_growth", "avg_weekly_pay", "population")])
    rated = sites.where(known).withColumn("goals", goals)

    groups = F.pmod(F.xxhash64("goals"), F.lit((rated.count() if cities is None else cities) // GROUP_CITIES + 1))
    first = (rated.groupBy("country", groups.alias("part")).agg(F.collect_set("goals").alias("all"))
             .select("country", F.explode(_unbeaten(F.col("all"))).alias("goals")))
    best = first.groupBy("country").agg(F.collect_set("goals").alias("all")).select("country", _unbeaten(F.col("all")).alias("best"))
    beaten = (rated.join(best, "country")
              .select("country", F.explode(F.filter("best", lambda b: _beats(b, F.col("goals")))).alias("goals"))
              .groupBy("country", "goals").agg(F.count(F.lit(1)).alias("beaten")))
    return (rated.join(best.select("country", F.explode("best").alias("goals")), ["country", "goals"])
            .join(beaten, ["country", "goals"], "left").select(*SITE_COLUMNS, F.coalesce("beaten", F.lit(0)).alias("beaten")))
