"""Reports on small made-up warehouse tables with hand-derived expected values."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tallyloft.operators.dimensions import calendar_dimension
from tallyloft.plans import reports as R

CITIES = "id long, city string, city_ascii string, country string, admin_name string"
BIRTHS = "time_id string, city_id long, births_count int"


def dims(spark):
    # Made-up cities; one name in two countries.
    return spark.createDataFrame([(1, "Auckland", "Auckland", "Maravia", "North"),
                                  (2, "Ostmi", "Ostmi", "Maravia", None),
                                  (3, "Auckland", "Auckland", "Elsewhere", "West")], CITIES)


def yearly_births(spark, city_id, by_year):
    rows = []
    for year, total in by_year.items():
        rows.append((f"{year}Q1", city_id, total))
    return rows


def test_annual_growth_labels_compare_successive_years(spark):
    series = {2015: 22437, 2016: 21813, 2017: 21393, 2018: 20712, 2019: 21405, 2020: 20385}
    births = spark.createDataFrame(yearly_births(spark, 1, series), BIRTHS)
    out = R.report_annual_growth(births, dims(spark), calendar_dimension(spark), as_of_year=2021).collect()
    assert [tuple(r) for r in out] == [("Auckland", "Maravia", 20385, "-4.77%", "3.35%", "-3.18%", "-1.93%", "-2.78%")]


def test_growth_skips_all_null_years_and_subtracts_before_rounding(spark):
    rows = [("2010Q1", 2, 20000), ("2011Q1", 2, None), ("2012Q1", 2, 19999)]
    births = spark.createDataFrame(rows, BIRTHS)
    hist = R.births_growth_history(births, dims(spark), calendar_dimension(spark))
    got = {r.calendar_year: (r.current_births, r.prev_year1) for r in hist.collect()}
    assert got == {2010: (20000, None), 2012: (19999, "-0.01%")}


def test_growth_with_zero_previous_value_fails(spark):
    births = spark.createDataFrame([("2010Q1", 2, 0), ("2011Q1", 2, 5)], BIRTHS)
    with pytest.raises(Exception, match="division by zero"):
        R.births_growth_history(births, dims(spark), calendar_dimension(spark)).collect()


def test_growth_window_is_per_city_name_across_countries(spark):
    rows = [("2019Q1", 1, 100), ("2019Q1", 3, 50), ("2020Q1", 1, 110)]
    births = spark.createDataFrame(rows, BIRTHS)
    hist = R.births_growth_history(births, dims(spark), calendar_dimension(spark))
    got = {(r.calendar_year, r.country): r.prev_year1 for r in hist.collect()}
    # Rows of one name are ordered by (year, country): 2019 Elsewhere, 2019 Maravia, 2020 Maravia.
    assert got == {(2019, "Elsewhere"): None, (2019, "Maravia"): "100.00%", (2020, "Maravia"): "10.00%"}


def test_wage_growth_rounds_before_subtracting(spark):
    earnings = spark.createDataFrame([
        ("2019Q4", 2, 1, D("200.00"), D("0.00")), ("2020Q1", 2, 1, D("199.99"), D("0.00")),
        ("2020Q2", 2, 1, D("1301.82"), D("0.00")), ("2020Q2", 2, 2, D("998.80"), D("0.00")),
        ("2020Q3", 2, 1, D("1339.39"), D("0.00")), ("2020Q3", 2, 2, D("1017.88"), None),
    ], "time_id string, city_id long, gender_id smallint, ordinary_time_weekly decimal(18,2), overtime_weekly decimal(18,2)")
    out = R.report_wage_growth(earnings, dims(spark), calendar_dimension(spark), as_of_year=2021)
    got = {r.time_id: r.percent_avg_salary for r in out.collect()}
    # 199.99 / 200 is 99.995%, which rounds to 100.00 before 100 is subtracted; the
    # 2020Q3 row with a missing overtime part is left out of that mean.
    assert got == {"2019Q4": None, "2020Q1": D("0.00"), "2020Q2": D("475.18"), "2020Q3": D("16.44")}


def coverage_inputs(spark):
    births = spark.createDataFrame([("2018Q1", 1, 100), ("2018Q2", 1, 200), ("2018Q3", 1, None)], BIRTHS)
    services = spark.createDataFrame([(1, 1, 30), (2, 1, 60), (3, 2, 10)], "ece_id int, city_id long, all_children int")
    return births, services


def test_capacity_coverage_as_written_and_corrected(spark):
    births, services = coverage_inputs(spark)
    cal = calendar_dimension(spark)
    written = R.report_capacity_coverage(births, services, dims(spark), cal, as_of_year=2021).collect()
    assert [tuple(r) for r in written] == [("Auckland", "North", "Maravia", 600, 270, D("45.00"))]
    fixed = R.report_capacity_coverage_corrected(births, services, dims(spark), cal, as_of_year=2021).collect()
    assert [tuple(r) for r in fixed] == [("Auckland", "North", "Maravia", 300, 90, D("30.00"))]


def test_capacity_coverage_drops_ids_without_births_in_range(spark):
    births, services = coverage_inputs(spark)
    out = R.report_capacity_coverage(births, services, dims(spark), calendar_dimension(spark), as_of_year=2030)
    assert out.count() == 0


def test_promising_cities_orders_and_ranks(spark):
    cov = spark.createDataFrame([
        ("A", "r1", "Maravia", 100, 10, D("10.00")), ("B", None, "Maravia", 200, 20, D("10.00")),
        ("C", "r2", "Maravia", 50, None, None), ("D", "r3", "Elsewhere", 10, 0, D("0.00")),
        ("E", "r4", "Maravia", 10, 1, D("10.00")),
    ], "city_ascii string, admin_name string, country string, childs_born long, max_studying long, "
       "child_perc_can_go_to_kindergarten decimal(38,2)")
    out = [(r.rank, r.city_ascii) for r in R.promising_cities_top_k(cov, "Maravia", 2).collect()]
    assert out == [(1, "B"), (2, "A")]


def test_facilities_population_counts_joined_rows(spark):
    population = spark.createDataFrame([("2020Q4", 1, 500), ("2021Q1", 1, 500), ("2020Q4", 2, None)],
                                       "time_id string, city_id long, population long")
    services = spark.createDataFrame([(1, 1, 30), (2, 1, 60), (3, 2, 10), (4, None, 5)],
                                     "ece_id int, city_id long, all_children int")
    out = sorted(tuple(r) for r in R.residents_per_facility(population, dims(spark), services).collect()
                 if r.population is not None)
    assert out == [("Auckland", "North", "Maravia", 500, 4, D("125.00"))]
    nulls = [r for r in R.report_facilities_population(population, dims(spark), services).collect() if r.population is None]
    assert [(r.city_ascii, r["count"]) for r in nulls] == [("Ostmi", 1)]


def test_publish_views_replaces_and_counts(spark):
    births, services = coverage_inputs(spark)
    df = R.report_capacity_coverage(births, services, dims(spark), calendar_dimension(spark), as_of_year=2021)
    first = R.publish_views(spark, {"analysis_of_free_places": df}).collect()
    again = R.publish_views(spark, {"analysis_of_free_places": df}).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again] == [("analysis_of_free_places", 1)]
    assert spark.table("analysis_of_free_places").count() == 1
