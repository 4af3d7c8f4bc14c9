"""Births beyond what was reported: years with missing quarters filled in, and forecasts of the next year.

Every city's history is one row or one window of at most a row for each
quarter of the calendar, so no city is too large for a task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloft.functions.numbers import exact_percent, exact_round_div

QUARTERS = range(1, 5)

#: How much a new count moves a city's level, its trend and its season.
LEVEL_WEIGHT, TREND_WEIGHT, SEASON_WEIGHT = 0.2, 0.02, 0.05
#: Counts that the seasons start from: those of five years.
FIRST_COUNTS = 20
#: Quarters with less than this share of an average one say too little about the level.
LEAST_SEASON = 0.05
STATE = "struct<level: double, trend: double, seasons: array<double>, at: int>"


def _observed(births: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = F.broadcast(calendar.select("time_id", "calendar_year", F.col("calendar_quarter_number").alias("quarter")))
    return births.where(F.col("births_count").isNotNull()).join(cal, "time_id")


def births_filled_years(births: DataFrame, calendar: DataFrame) -> DataFrame:
    """Annual births per city with missing quarters estimated, and the growth between such estimates.

    What a city's reported quarters usually make of a year (in its complete years) says how much is missing. Where
    there is no complete year with births, all quarters count alike. An estimate is NULL if the reported quarters
    never had births in complete years, growth if either year has no estimate or the earlier one is 0.
    """
    own = Window.partitionBy("city_id")
    counts = (_observed(births, calendar).groupBy("city_id", "calendar_year")
              .agg(F.sum("births_count").cast("bigint").alias("observed_births"),
                   F.count(F.lit(1)).cast("int").alias("observed_quarters"),
                   *[F.sum(F.when(F.col("quarter") == q, F.col("births_count"))).alias(f"q{q}") for q in QUARTERS]))
    complete = F.col("observed_quarters") == 4
    usual = counts.withColumns({f"usual{q}": F.coalesce(F.sum(F.when(complete, F.col(f"q{q}"))).over(own), F.lit(0)) for q in QUARTERS})
    whole = reduce(add, [F.col(f"usual{q}") for q in QUARTERS])
    seen = reduce(add, [F.when(F.col(f"q{q}").isNotNull(), F.col(f"usual{q}")).otherwise(0) for q in QUARTERS])
    # The estimate is observed_births * whole / part; whole is the same in all years of a city.
    parts = usual.withColumn("whole", F.when(whole == 0, 4).otherwise(whole)).withColumn(
        "part", F.nullif(F.when(whole == 0, F.col("observed_quarters")).otherwise(seen), F.lit(0)))

    by_year = own.orderBy("calendar_year")
    follows = F.lag("calendar_year").over(by_year) == F.col("calendar_year") - 1
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    rows = parts.withColumns({"before": F.when(follows, F.lag(exact("observed_births")).over(by_year)),
                              "before_part": F.when(follows, F.lag(exact("part")).over(by_year))})
    now, then = exact("observed_births") * F.col("before_part"), F.nullif(F.col("before") * exact("part"), F.lit(0))
    return rows.select("city_id", "calendar_year", "observed_births", "observed_quarters",
                       exact_round_div(exact("observed_births") * exact("whole"), F.col("part")).alias("estimated_births"),
                       exact_percent(now - then, then).alias("growth_percent"))


def smoothed(counts: Column) -> Column:
    """Level, trend and season of a series after its last count.

    ``counts`` holds structs ``at`` (a running number of the quarter) and ``count`` in order, gaps left out. Each
    count moves the state a little; over a gap the level follows its trend. Seasons are shares of the level; they
    start from the first counts, to which one average count is added for each quarter.
    """
    total = lambda part: F.aggregate(part, F.lit(0.0), lambda so_far, c: so_far + c["count"])
    mean = lambda part: total(part) / F.size(part)
    first = F.slice(counts, 1, FIRST_COUNTS)

    def share(quarter: Column) -> Column:
        own = F.filter(first, lambda c: c["at"] % 4 == quarter)
        return F.when(mean(first) > 0, (total(own) + mean(first)) / ((F.size(own) + 1) * mean(first))).otherwise(1.0)

    start = F.struct(mean(F.slice(counts, 1, 4)).alias("level"), F.lit(0.0).alias("trend"),
                     F.transform(F.sequence(F.lit(0), F.lit(3)), share).alias("seasons"),
                     F.get(counts, F.lit(0))["at"].alias("at")).cast(STATE)

    def moved(state: Column, c: Column) -> Column:
        expected = state["level"] + (c["at"] - state["at"]) * state["trend"]
        season = F.get(state["seasons"], c["at"] % 4)
        level = F.when(season > LEAST_SEASON, LEVEL_WEIGHT * c["count"] / season + (1 - LEVEL_WEIGHT) * expected).otherwise(expected)
        seasons = F.transform(state["seasons"], lambda share, k: F.when(
            (k == c["at"] % 4) & (level > 0), SEASON_WEIGHT * c["count"] / level + (1 - SEASON_WEIGHT) * share).otherwise(share))
        return F.struct(level.alias("level"), (state["trend"] + TREND_WEIGHT * (level - expected)).alias("trend"),
                        seasons.alias("seasons"), c["at"].alias("at")).cast(STATE)

    return F.aggregate(counts, start, moved)


def _expected(state: Column, at: Column) -> Column:
    return F.greatest(F.lit(0.0), (state["level"] + (at - state["at"]) * state["trend"]) * F.get(state["seasons"], at % 4))


def births_forecast(births: DataFrame, calendar: DataFrame, year: int) -> DataFrame:
    """Births expected in each quarter of ``year``, for every city with a count in the year before.

    The same method also forecasts the year before from what came earlier. ``forecast_error`` is its mean distance
    from the counts of that year, ``repeat_error`` that of taking the same quarter of the year before it; both
    cover the quarters counted in both years.
    """
    history = (_observed(births, calendar).where(F.col("calendar_year") < year)
               .groupBy("city_id").agg(F.sort_array(F.collect_list(F.struct(
                   (F.col("calendar_year") * 4 + F.col("quarter") - 1).alias("at"),
                   F.col("births_count").cast("double").alias("count")))).alias("counts"))
               .where(F.element_at("counts", -1)["at"] >= 4 * (year - 1)))
    earlier = F.filter("counts", lambda c: c["at"] < 4 * (year - 1))
    states = history.withColumn("state", smoothed(F.col("counts"))).withColumn(
        "earlier_state", F.when(F.size(earlier) > 0, smoothed(earlier)))

    last = F.filter("counts", lambda c: c["at"] >= 4 * (year - 1))
    same_quarter = lambda c: F.get(F.filter("counts", lambda other: other["at"] == c["at"] - 4), F.lit(0))["count"]
    tested = F.filter(F.transform(last, lambda c: F.struct(
        F.abs(_expected(F.col("earlier_state"), c["at"]) - c["count"]).alias("forecast"),
        F.abs(same_quarter(c) - c["count"]).alias("repeat"))), lambda e: e["repeat"].isNotNull())
    mean = lambda name: F.when(F.size("tested") > 0, F.aggregate(
        "tested", F.lit(0.0), lambda total, e: total + e[name]) / F.size("tested"))
    quarter = F.explode(F.sequence(F.lit(0), F.lit(3)))
    return (states.withColumn("tested", tested)
            .select("city_id", "state", mean("forecast").alias("forecast_error"), mean("repeat").alias("repeat_error"), quarter.alias("k"))
            .select("city_id", F.concat(F.lit(f"{year}Q"), (F.col("k") + 1).cast("string")).alias("time_id"),
                    _expected(F.col("state"), F.lit(4 * year) + F.col("k")).alias("forecast"), "forecast_error", "repeat_error"))
