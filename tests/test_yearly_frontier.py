"""Tables of which only changed years are written again, and cities that no other beats."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyloft.plans import frontier, jobs
from tallyloft.plans.yearly import read_years, refresh_years, year_folders
from tallyloft.sources.tables import TableStore

from .conftest import data_root


def test_only_changed_years_are_written_again(spark, scratch):
    store = TableStore(spark, f"{scratch}/wh")
    keys = ["time_id", "city_id"]

    def refresh(*rows):
        new = spark.createDataFrame(rows, "time_id string, city_id long, births_count int")
        before = year_folders(store, "births")
        summary = {r.calendar_year: tuple(r)[2:] for r in refresh_years(store, "births", new, keys)}
        assert sorted(map(tuple, read_years(store, "births").collect()), key=str) == sorted(rows, key=str)
        after = year_folders(store, "births")
        assert {y for y in after if after[y] != before.get(y)} == {y for y, (*_, rewritten) in summary.items() if rewritten}
        return summary

    first = [("2020Q1", 1, 5), ("2020Q2", 1, None), ("2021Q1", 1, 7), ("2022Q1", 1, 8)]
    assert refresh(*first) == {2020: (2, 2, True), 2021: (1, 1, True), 2022: (1, 1, True)}
    assert refresh(*first) == {2020: (2, 0, False), 2021: (1, 0, False), 2022: (1, 0, False)}
    # A missing count becomes known, a row comes, and a year goes.
    second = [("2020Q1", 1, 5), ("2020Q2", 1, 6), ("2021Q1", 1, 7), ("2023Q1", 1, 1), ("2023Q1", 2, None)]
    assert refresh(*second) == {2020: (2, 1, True), 2021: (1, 0, False), 2023: (2, 2, True)}
    assert read_years(store, "births", range(2021, 2022)).count() == 1


def beats(a, b):
    return all(x >= y for x, y in zip(a, b)) and a != b


def test_frontier_equals_comparing_all_cities(spark, monkeypatch):
    monkeypatch.setattr(frontier, "GROUP_CITIES", 7)
    random = F.rand(3)
    pick = lambda seed, n: F.floor(F.rand(seed) * n)
    sites = spark.range(120).select(
        F.col("id").alias("city_id"), F.lit("x").alias("city_ascii"), F.lit(None).cast("string").alias("admin_name"),
        F.concat(F.lit("C"), F.col("id") % 3).alias("country"),
        F.when(random > 0.05, pick(4, 8)).cast("decimal(38,2)").alias("coverage_percent"), pick(5, 8).cast("decimal(38,2)").alias("births_growth"),
        pick(6, 8).cast("double").alias("avg_weekly_pay"), pick(7, 3).alias("facilities"), F.lit(10).alias("population")).withColumn(
        "residents_per_facility", F.when(F.col("facilities") > 0, 10 / F.col("facilities")).cast("decimal(38,2)")).collect()
    rated = {r.city_id: (r.country, (-r.coverage_percent, r.births_growth, r.avg_weekly_pay, r.residents_per_facility or float("inf")))
             for r in sites if r.coverage_percent is not None}
    want = {}
    for city, (country, goals) in rated.items():
        others = [other for where, other in rated.values() if where == country]
        if not any(beats(other, goals) for other in others):
            want[city] = sum(beats(goals, other) for other in others)
    got = frontier.unbeaten_sites(spark.createDataFrame(sites, "city_id long, city_ascii string, admin_name string, country string, "
                                  "coverage_percent decimal(38,2), births_growth decimal(38,2), avg_weekly_pay double, facilities long, "
                                  "population int, residents_per_facility decimal(38,2)")).collect()
    assert {r.city_id: r.beaten for r in got} == want and len(got) == len(want)


def test_measures_are_not_worked_out_only_to_count_cities(spark, monkeypatch):
    monkeypatch.setattr(frontier, "GROUP_CITIES", 2)
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def pay(city_id):
        worked_out.add(1)
        return float(city_id)

    number = F.lit(1).cast("decimal(38,2)")
    sites = spark.range(6).select(
        F.col("id").alias("city_id"), F.lit("x").alias("city_ascii"), F.lit("y").alias("admin_name"), F.lit("C").alias("country"),
        number.alias("coverage_percent"), number.alias("births_growth"), pay("id").alias("avg_weekly_pay"),
        F.lit(1).alias("facilities"), F.lit(10).alias("population"), number.alias("residents_per_facility"))
    found = frontier.unbeaten_sites(sites, cities=6)
    assert worked_out.value == 0
    assert [(r.city_id, r.beaten) for r in found.collect()] == [(5, 5)]


def test_every_country_with_rated_cities_has_an_unbeaten_one(spark):
    base = str(data_root() / "sf0.001")
    rows = jobs.best_preschool_sites(spark, base).collect()
    profile = jobs.preschool_sites(spark, base).where(
        "coverage_percent is not null and births_growth is not null and avg_weekly_pay is not null and population is not null").collect()
    own = [r for r in rows if r.country == "Maravia"]
    assert own and len(profile) >= len(own) + max(r.beaten for r in own)
