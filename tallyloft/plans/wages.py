"""Weekly earnings returns: sex codes, region keys, the earnings fact and wage means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.operators.growth import mean_change_percent
from tallyloft.operators.lookup import key_index, lookup

EARNINGS_COLUMNS = ["time_id", "city_id", "gender_id", "ordinary_time_weekly", "overtime_weekly"]
QUARANTINE_COLUMNS = ["time_id", "region", "gender", "country", "ordinary_time_weekly", "reason"]


def with_gender_id(df: DataFrame, genders: DataFrame, label_col: str = "gender") -> DataFrame:
    """Attach the ISO/IEC 5218 code whose label equals ``label_col`` ignoring case.

    The code list has four rows, so it is broadcast.
    """
    g = F.broadcast(genders.select(F.upper("sex").alias("__g"), F.col("gender_id")))
    return df.join(g, F.upper(F.col(label_col)) == F.col("__g"), "left").drop("__g")


def region_index(places: DataFrame) -> DataFrame:
    """Places by exact ``city_ascii`` within a country compared ignoring case."""
    return key_index(places, {"region": F.col("city_ascii"), "country_uc": F.upper(F.col("country"))})


def with_city_id(df: DataFrame, places: DataFrame) -> DataFrame:
    return lookup(df, region_index(places), {"region": F.col("region"), "country_uc": F.upper(F.col("country"))})


def wage_gender_lookup(returns: DataFrame, genders: DataFrame) -> DataFrame:
    """Each distinct sex label as written, its code and how many rows carry it."""
    counts = returns.groupBy("gender").agg(F.count(F.lit(1)).alias("rows"))
    return with_gender_id(counts, genders).select("gender", F.col("gender_id").cast("smallint"), "rows")


def wage_region_lookup_scoped(returns: DataFrame, places: DataFrame) -> DataFrame:
    """Each distinct (region, country) with its place id, searched within the country."""
    pairs = returns.select("region", "country").distinct()
    return with_city_id(pairs, places).select("region", "country", "city_id", "matches")


def classify_returns(returns: DataFrame, places_dim: DataFrame, genders: DataFrame) -> DataFrame:
    """Distinct returns with their keys and the first rule each breaks (or NULL).

    A key whose rows carry more than one different pay pair is conflicting;
    NULL pay compares as a value. Conflicts are found with a two-level
    aggregate (per key and pay pair, then per key), joined back on the key.
    """
    distinct = returns.dropDuplicates()
    keyed = with_city_id(with_gender_id(distinct, genders), places_dim)
    resolved = keyed.where(F.col("gender_id").isNotNull() & F.col("city_id").isNotNull())
    pairs = (resolved.groupBy("time_id", "city_id", "gender_id", "ordinary_time_weekly", "overtime_weekly")
             .agg(F.count(F.lit(1)).alias("__n"))
             .groupBy("time_id", "city_id", "gender_id").agg(F.count(F.lit(1)).alias("__pairs")))
    j = keyed.join(pairs, ["time_id", "city_id", "gender_id"], "left")
    reason = (F.when(F.col("gender_id").isNull(), F.lit("unknown_gender"))
              .when(F.col("city_id").isNull(), F.lit("unmatched_region"))
              .when(F.col("__pairs") > 1, F.lit("conflicting_values")))
    return j.withColumn("reason", reason)


def wage_returns_load(returns: DataFrame, places_dim: DataFrame, genders: DataFrame) -> DataFrame:
    """The earnings fact: one row per (time_id, city_id, gender_id), pay as given."""
    return earnings_from(classify_returns(returns, places_dim, genders))


def earnings_from(classified: DataFrame) -> DataFrame:
    """The earnings fact from rows of :func:`classify_returns`."""
    c = classified.where(F.col("reason").isNull())
    return (c.select("time_id", "city_id", F.col("gender_id").cast("smallint"),
                     "ordinary_time_weekly", "overtime_weekly")
            .dropDuplicates(["time_id", "city_id", "gender_id"]))


def wage_returns_quarantine(returns: DataFrame, places_dim: DataFrame, genders: DataFrame) -> DataFrame:
    """Distinct returns the earnings load rejects, with the first rule broken."""
    return returns_quarantine_from(classify_returns(returns, places_dim, genders))


def returns_quarantine_from(classified: DataFrame) -> DataFrame:
    """The rejected rows of :func:`classify_returns`."""
    return (classified.where(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS))


def _per_city_quarter(earnings: DataFrame, places_dim: DataFrame) -> DataFrame:
    """Exact pay totals per (time_id, city_ascii, country).

    The mean is ``total / n`` over rows whose two parts are both present;
    ``rows`` counts every earnings row of the group.
    """
    cities = places_dim.select(F.col("id").alias("city_id"), "city_ascii", "country")
    pay = F.col("ordinary_time_weekly") + F.col("overtime_weekly")
    return (earnings.join(cities, "city_id")
            .groupBy("time_id", "city_ascii", "country")
            .agg(F.sum(pay).alias("pay_total"), F.count(pay).alias("pay_n"),
                 F.count(F.lit(1)).alias("rows")))


def wage_quarterly_mean(earnings: DataFrame, places_dim: DataFrame) -> DataFrame:
    """Mean weekly pay per city and quarter, unweighted across sexes."""
    g = _per_city_quarter(earnings, places_dim)
    mean = F.when(F.col("pay_n") > 0, F.col("pay_total").cast("double") / F.col("pay_n"))
    return g.select("time_id", "city_ascii", "country", mean.alias("avg_salary"), "rows")


def wage_period_growth(earnings: DataFrame, places_dim: DataFrame) -> DataFrame:
    """Quarter-on-quarter change of the mean, per city, over the whole history."""
    g = _per_city_quarter(earnings, places_dim)
    out = mean_change_percent(g, ["city_ascii", "country"], "time_id", "pay_total", "pay_n",
                              "percent_avg_salary")
    return out.select("time_id", "city_ascii", "country", "percent_avg_salary")
