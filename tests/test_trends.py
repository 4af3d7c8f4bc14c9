"""Filled years and forecasts of births, by worked cases and whole tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import mean

import pytest

from tallyloft.operators.dimensions import calendar_dimension
from tallyloft.plans import jobs
from tallyloft.plans.trends import births_filled_years, births_forecast

from .conftest import data_root


def births_of(spark, series):
    rows = [(f"{year}Q{q}", city, n) for city, years in series.items() for year, counts in years.items()
            for q, n in enumerate(counts, 1) if n != "absent"]
    return spark.createDataFrame(rows, "time_id string, city_id long, births_count int")


def rounded(x):
    return None if x is None else (Decimal(x.numerator) / x.denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_a_partly_reported_year_is_filled_by_the_usual_shares(spark):
    births = births_of(spark, {
        1: {2000: (10, 20, 30, 40), 2001: (20, 20, 20, 40), 2002: (15, None, "absent", None), 2004: (10, 20, 30, 41)},
        2: {2000: (5, None, None, None), 2001: (4, 4, None, None)},
        3: {2000: (0, 0, 0, 8), 2001: (2, None, None, None), 2002: (0, 0, 0, 4)},
        4: {2000: (None, None, None, None)}, 5: {2000: (0, 0, 0, 0), 2001: (3, 0, 0, None)}})
    got = {(r.city_id, r.calendar_year): tuple(map(lambda x: x if x is None else str(x), r[4:])) for r in births_filled_years(
        births, calendar_dimension(spark, 2000, 2004)).collect()}
    assert got == {
        # Its first quarters made 40 of 301 births.
        (1, 2000): ("100.00", None), (1, 2001): ("100.00", "0.00"), (1, 2002): ("112.88", "12.88"), (1, 2004): ("101.00", None),
        (2, 2000): ("20.00", None), (2, 2001): ("16.00", "-20.00"),
        (3, 2000): ("8.00", None), (3, 2001): (None, None), (3, 2002): ("4.00", None),
        (5, 2000): ("0.00", None), (5, 2001): ("4.00", None)}


def test_filled_years_of_whole_tables_are_exact(spark):
    base = str(data_root() / "sf0.001")
    counts = defaultdict(dict)
    for r in jobs.births_fact(spark, base).collect():
        if r.births_count is not None:
            counts[r.city_id, int(r.time_id[:4])][int(r.time_id[5])] = r.births_count
    usual = defaultdict(lambda: [0] * 5)
    for (city, _), year in counts.items():
        for q, n in year.items() if len(year) == 4 else ():
            usual[city][q] += n
    estimate = {}
    for (city, year), quarters in counts.items():
        whole, part = sum(usual[city]), sum(usual[city][q] for q in quarters)
        share = Fraction(4, len(quarters)) if not whole else Fraction(whole, part) if part else None
        estimate[city, year] = None if share is None else sum(quarters.values()) * share
    got = jobs.filled_birth_years(spark, base).collect()
    assert len(got) == len(estimate)
    for r in got:
        now, then = estimate[r.city_id, r.calendar_year], estimate.get((r.city_id, r.calendar_year - 1))
        growth = 100 * now / then - 100 if now is not None and then else None
        assert (r.estimated_births, r.growth_percent) == (rounded(now), rounded(growth))


def test_forecasts_follow_level_trend_and_season(spark):
    flat = {year: (10, 20, 30, 40) for year in range(1990, 2020)}
    growing = {year: tuple(100 + 4 * (4 * (year - 1990) + q) for q in range(4)) for year in range(1990, 2020)}
    births = births_of(spark, {1: flat, 2: growing, 3: {2019: (None, 7, None, None)}, 4: {2018: (5, 5, 5, 5)}, 5: {2018: (0,), 2019: (0, 0)},
                               6: {year: (max(0, 60 - 4 * (year - 1990)),) * 4 for year in range(1990, 2020)}})
    got = defaultdict(list)
    for r in births_forecast(births, calendar_dimension(spark, 1990, 2020), 2020).orderBy("city_id", "time_id").collect():
        got[r.city_id].append(r)
    assert got.keys() == {1, 2, 3, 5, 6}
    assert [r.time_id for r in got[1]] == ["2020Q1", "2020Q2", "2020Q3", "2020Q4"]
    assert [r.forecast for r in got[1]] == pytest.approx([10, 20, 30, 40], rel=0.1) and got[1][0].repeat_error == 0
    assert [r.forecast for r in got[2]] == pytest.approx([580, 584, 588, 592], rel=0.05)
    assert got[2][0].forecast_error < got[2][0].repeat_error == 16
    assert got[3][0].forecast == pytest.approx(7) and got[3][0].forecast_error is None
    assert [(r.forecast, r.repeat_error) for r in got[5]] == [(0, 0)] * 4
    assert all(r.forecast >= 0 for r in got[6])


def test_forecasts_beat_repeating_the_last_year(spark):
    base = str(data_root() / "sf0.01")
    births = jobs.births_fact(spark, base).cache()
    rows = births_forecast(births, calendar_dimension(spark), 2025).collect()
    assert rows and len({(r.city_id, r.time_id) for r in rows}) == len(rows)
    tested = [r for r in rows if r.forecast_error is not None]
    assert mean(r.forecast_error for r in tested) < 0.9 * mean(r.repeat_error for r in tested)
