"""The four warehouse reports, their variants, and publishing them as views.

Reports read the warehouse tables (as DataFrames), so they run the same over
freshly computed loads or over published tables. The rewrites below keep the
reports' numbers while avoiding their costliest shapes:

* wage growth aggregates per (quarter, city) instead of evaluating a window
  over every earnings row and de-duplicating it;
* capacity coverage aggregates each fact per place id before joining
  (eager aggregation), instead of joining births to services row by row,
  which multiplies the rows per city by (quarters x services);
* the facilities report counts services per place before joining.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloft.functions.numbers import exact_percent, exact_round_div
from tallyloft.operators.growth import mean_change_percent, year_on_year_labels
from tallyloft.plans.ece import facilities_per_city

GROWTH_LABELS = [f"prev_year{k}" for k in range(1, 6)]
COVERAGE_COLUMNS = ["city_ascii", "admin_name", "country", "childs_born", "max_studying",
                    "child_perc_can_go_to_kindergarten"]


def default_year() -> int:
    return datetime.date.today().year


def _cal(calendar: DataFrame) -> DataFrame:
    return F.broadcast(calendar.select("time_id", "calendar_year"))


def births_growth_history(births: DataFrame, places_dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """Annual births per (city, country, year) with five year-on-year change labels.

    The window is per city name (country is an ordering tie-breaker, not a
    partition), over rows rather than years, after dropping all-NULL years.
    """
    cities = places_dim.select(F.col("id").alias("city_id"), "city", "country")
    yearly = (births.join(_cal(calendar), "time_id").join(cities, "city_id")
              .groupBy("calendar_year", "city", "country")
              .agg(F.sum("births_count").cast("bigint").alias("current_births"))
              .where(F.col("current_births").isNotNull()))
    out = year_on_year_labels(yearly, ["city"], ["calendar_year", "country"], "current_births")
    return out.select("city", "country", "calendar_year", "current_births", *GROWTH_LABELS)


def report_annual_growth(births: DataFrame, places_dim: DataFrame, calendar: DataFrame,
                         as_of_year: int | None = None, top: int = 10) -> DataFrame:
    """Top cities by births in the last full year, with five growth labels.

    The year filter stays above the window, so the labels see the whole
    history. Ties: city, then country, ascending.
    """
    y = default_year() if as_of_year is None else as_of_year
    h = births_growth_history(births, places_dim, calendar).where(F.col("calendar_year") == y - 1)
    return (h.orderBy(F.desc("current_births"), F.asc("city"), F.asc("country")).limit(top)
            .select("city", "country", "current_births", *GROWTH_LABELS))


def report_wage_growth(earnings: DataFrame, places_dim: DataFrame, calendar: DataFrame,
                       as_of_year: int | None = None) -> DataFrame:
    """Quarter-on-quarter change in mean weekly pay per city, years Y-5 to Y-1.

    The previous quarter is taken before the year filter, so the first
    quarter shown has a value when history exists.
    """
    y = default_year() if as_of_year is None else as_of_year
    cities = places_dim.select(F.col("id").alias("city_id"), "city_ascii", "country")
    pay = F.col("ordinary_time_weekly") + F.col("overtime_weekly")
    g = (earnings.join(_cal(calendar), "time_id").join(cities, "city_id")
         .groupBy("time_id", "calendar_year", "city_ascii", "country")
         .agg(F.sum(pay).alias("pay_total"), F.count(pay).alias("pay_n")))
    out = mean_change_percent(g, ["city_ascii", "country"], "time_id", "pay_total", "pay_n",
                              "percent_avg_salary")
    return (out.where(F.col("calendar_year").between(y - 5, y - 1))
            .select("time_id", "city_ascii", "percent_avg_salary"))


def report_facilities_population(population: DataFrame, places_dim: DataFrame,
                                 kindergartens: DataFrame, country: str = "Maravia") -> DataFrame:
    """Population and number of services per city of one country.

    Services are counted per place first; each population row then carries
    its place's count, which equals counting the joined rows.
    """
    cities = (places_dim.where(F.col("country") == country)
              .select(F.col("id").alias("city_id"), "city_ascii", "admin_name", "country"))
    services = (kindergartens.where(F.col("city_id").isNotNull())
                .groupBy("city_id").agg(F.count(F.lit(1)).alias("k")))
    return (population.join(cities, "city_id").join(services, "city_id")
            .groupBy("city_ascii", "admin_name", "country", "population")
            .agg(F.sum("k").cast("bigint").alias("count")))


def residents_per_facility(population: DataFrame, places_dim: DataFrame, kindergartens: DataFrame,
                           country: str = "Maravia") -> DataFrame:
    """The facilities report with residents per service, exact to two decimals."""
    r = report_facilities_population(population, places_dim, kindergartens, country)
    return r.withColumn("residents_per_facility", exact_round_div(F.col("population"), F.col("count")))


def _coverage_inputs(births: DataFrame, kindergartens: DataFrame, places_dim: DataFrame,
                     calendar: DataFrame, as_of_year: int | None) -> DataFrame:
    """Per place id: Q birth rows and B births in Y-5..Y-1, K services and C places.

    Only ids with both births rows and services take part.
    """
    y = default_year() if as_of_year is None else as_of_year
    cal = _cal(calendar.where(F.col("calendar_year").between(y - 5, y - 1)))
    b = (births.join(cal, "time_id").groupBy("city_id")
         .agg(F.count(F.lit(1)).alias("q"), F.sum("births_count").cast("bigint").alias("b")))
    k = (kindergartens.where(F.col("city_id").isNotNull()).groupBy("city_id")
         .agg(F.count(F.lit(1)).alias("k"), F.sum("all_children").cast("bigint").alias("c")))
    cities = places_dim.select(F.col("id").alias("city_id"), "city_ascii", "admin_name", "country")
    return b.join(k, "city_id").join(cities, "city_id")


def _coverage(per_id: DataFrame, born, studying) -> DataFrame:
    g = (per_id.groupBy("city_ascii", "admin_name", "country")
         .agg(F.sum(born).cast("bigint").alias("childs_born"),
              F.sum(studying).cast("bigint").alias("max_studying"))
         .where(F.col("childs_born").isNotNull()))
    return g.withColumn("child_perc_can_go_to_kindergarten",
                        exact_percent(F.col("max_studying"), F.col("childs_born")))


def report_capacity_coverage(births: DataFrame, kindergartens: DataFrame, places_dim: DataFrame,
                             calendar: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Licensed places against five years of births, with the join fan-out as written.

    Joining births rows to services row by row counts each birth once per
    service (K x B) and each place once per births row (Q x C). Those
    weighted sums are computed from per-id aggregates, without the fan-out.
    """
    per_id = _coverage_inputs(births, kindergartens, places_dim, calendar, as_of_year)
    return _coverage(per_id, F.col("k") * F.col("b"), F.col("q") * F.col("c")).select(*COVERAGE_COLUMNS)


def report_capacity_coverage_corrected(births: DataFrame, kindergartens: DataFrame,
                                       places_dim: DataFrame, calendar: DataFrame,
                                       as_of_year: int | None = None) -> DataFrame:
    """Licensed places against five years of births, each counted once."""
    per_id = _coverage_inputs(births, kindergartens, places_dim, calendar, as_of_year)
    return _coverage(per_id, F.col("b"), F.col("c")).select(*COVERAGE_COLUMNS)


def promising_cities_top_k(coverage: DataFrame, country: str = "Maravia", k: int = 10) -> DataFrame:
    """The k cities of one country whose recent births are least covered by places."""
    order = [F.asc("child_perc_can_go_to_kindergarten"), F.desc("childs_born"),
             F.asc("city_ascii"), F.asc_nulls_last("admin_name")]
    top = (coverage.where((F.col("country") == country)
                          & F.col("child_perc_can_go_to_kindergarten").isNotNull())
           .orderBy(*order).limit(k))
    # At most k rows reach this window, in one partition by construction.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *COVERAGE_COLUMNS)


def pay_beside_coverage(coverage: DataFrame, earnings: DataFrame, places_dim: DataFrame, calendar: DataFrame,
                        as_of_year: int) -> DataFrame:
    """Mean weekly pay of years Y-5 to Y-1 beside the rows of a coverage report.

    A city with only one of the two still has a row. Both sides hold one row
    per city name, so a grouped union joins them, NULL names included.
    """
    cal = _cal(calendar.where(F.col("calendar_year").between(as_of_year - 5, as_of_year - 1)))
    cities = places_dim.select(F.col("id").alias("city_id"), *COVERAGE_COLUMNS[:3])
    pay = (earnings.join(cal, "time_id").join(cities, "city_id")
           .groupBy(*COVERAGE_COLUMNS[:3]).agg(_mean_pay().alias("avg_weekly_pay")))
    measures = ["avg_weekly_pay", *COVERAGE_COLUMNS[3:]]
    return (coverage.unionByName(pay, allowMissingColumns=True)
            .groupBy(*COVERAGE_COLUMNS[:3]).agg(*[F.max(c).alias(c) for c in measures]))


def _mean_pay():
    """Mean of ordinary plus overtime pay over rows that have both; NULL without any."""
    pay = F.col("ordinary_time_weekly") + F.col("overtime_weekly")
    return F.when(F.count(pay) > 0, F.sum(pay).cast("double") / F.count(pay))


def enrolment_by_cohort(births: DataFrame, kindergartens: DataFrame, calendar: DataFrame,
                        as_of_year: int) -> DataFrame:
    """Children enrolled at each age from 0 to 5 against their birth year's births, per city with services."""
    ages = range(6)
    enrolled = (kindergartens.where(F.col("city_id").isNotNull())
                .groupBy("city_id").agg(*[F.sum(f"age_{a}").cast("bigint").alias(f"age_{a}") for a in ages])
                .select("city_id", F.posexplode(F.array(*[f"age_{a}" for a in ages])).alias("age", "enrolled"))
                .withColumn("birth_year", (F.lit(as_of_year - 1) - F.col("age")).cast("int")))
    cal = _cal(calendar.where(F.col("calendar_year").between(as_of_year - 6, as_of_year - 1)))
    born = (births.join(cal, "time_id").groupBy("city_id", F.col("calendar_year").alias("birth_year"))
            .agg(F.sum("births_count").cast("bigint").alias("births")))
    return (enrolled.join(born, ["city_id", "birth_year"], "left")
            .select("city_id", "age", "birth_year", "enrolled", "births",
                    exact_percent(F.col("enrolled"), _nonzero("births")).alias("enrolled_percent")))


def _nonzero(column: str):
    return F.nullif(F.col(column), F.lit(0))


def preschool_sites(wh, as_of_year: int, country: str = "Maravia") -> DataFrame:
    """All that speaks for or against a preschool in each city of one country."""
    return site_measures(wh, as_of_year, wh.dim_cities.where(F.col("country") == country)).drop("country")


def site_measures(wh, as_of_year: int, cities: DataFrame) -> DataFrame:
    """Births, coverage, residents and pay of every given city.

    Every fact is reduced to one row per place before it is joined, and every
    city stays, also one without services, births or earnings.
    """
    y = as_of_year
    cal = _cal(wh.dim_times.where(F.col("calendar_year").between(y - 5, y - 1)))

    def born(year: int):
        return F.sum(F.when(F.col("calendar_year") == year, F.col("births_count"))).cast("bigint")

    births = (wh.births.join(cal, "time_id").groupBy("city_id")
              .agg(born(y - 1).alias("births_last_year"), born(y - 2).alias("births_year_before"),
                   F.sum("births_count").cast("bigint").alias("births_five_years")))
    pay = wh.earnings.join(cal, "time_id").groupBy("city_id").agg(_mean_pay().alias("avg_weekly_pay"))
    j = (cities.select(F.col("id").alias("city_id"), "city_ascii", "admin_name", "country")
         .join(wh.population.select("city_id", "population"), "city_id", "left")
         .join(facilities_per_city(wh.kindergartens), "city_id", "left")
         .join(births, "city_id", "left").join(pay, "city_id", "left")
         .withColumn("facilities", F.coalesce("facilities", F.lit(0)))
         .withColumn("licensed_places", F.coalesce("licensed_places", F.lit(0))))
    growth = exact_percent(F.col("births_last_year") - F.col("births_year_before"), _nonzero("births_year_before"))
    return j.select(
        "city_id", "city_ascii", "admin_name", "country", "population", "facilities", "licensed_places",
        "births_last_year", "births_five_years", growth.alias("births_growth"),
        exact_percent(F.col("licensed_places"), _nonzero("births_five_years")).alias("coverage_percent"),
        exact_round_div(F.col("population"), _nonzero("facilities")).alias("residents_per_facility"),
        "avg_weekly_pay")


def publish_views(spark: SparkSession, reports: dict[str, DataFrame]) -> DataFrame:
    """Create or replace one temporary view per report; count what each returns.

    ``reports`` maps view names to report DataFrames. The counts are one
    aggregate per view, unioned into a lazily evaluated result.
    """
    parts = []
    for view, df in reports.items():
        df.createOrReplaceTempView(view)
        parts.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(view).alias("view_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_warehouse_views(spark: SparkSession, wh, as_of_year: int, country: str = "Maravia") -> DataFrame:
    """Create or replace the four report views over the tables of a warehouse."""
    return publish_views(spark, {
        "births_analyse": report_annual_growth(wh.births, wh.dim_cities, wh.dim_times, as_of_year),
        "salary_analyse": report_wage_growth(wh.earnings, wh.dim_cities, wh.dim_times, as_of_year),
        "population_kindergarten_analyse": report_facilities_population(
            wh.population, wh.dim_cities, wh.kindergartens, country),
        "analysis_of_free_places": report_capacity_coverage(
            wh.births, wh.kindergartens, wh.dim_cities, wh.dim_times, as_of_year),
    })
