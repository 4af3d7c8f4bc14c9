"""Runnable jobs: each takes a session and the folder of raw tables.

These are the entry points a scheduler calls. Nothing is collected. Load jobs
publish their table and its quarantine under ``root`` (else in a new folder
under the session's shared checkpoint folder) and return the published rows.

Reports read the raw tables in ``base_dir``, or the tables published under
``warehouse`` where one is given. They look back from ``as_of_year``, by default the
year after the last one of the default calendar, the latest with full data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyloft.operators.dimensions import CALENDAR_END, calendar_dimension, gender_dimension
from tallyloft.plans import births as B
from tallyloft.plans import checks as C
from tallyloft.plans import ece as E
from tallyloft.plans import places as P
from tallyloft.plans import positions as N
from tallyloft.plans import reports as R
from tallyloft.plans import suggestions as S
from tallyloft.plans import trends as T
from tallyloft.plans import wages as W
from tallyloft.plans.frontier import unbeaten_sites
from tallyloft.plans.merge import merge_births_after
from tallyloft.plans.refresh import refresh_reports_after
from tallyloft.plans.warehouse import (
    PublishedWarehouse, Warehouse, load_tables, warehouse_load, warehouse_load_restart,
)
from tallyloft.session import shared_dir
from tallyloft.sources.raw import RawInputs
from tallyloft.sources.tables import TableStore

REPORT_YEAR = CALENDAR_END + 1


def _wh(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> Warehouse | PublishedWarehouse:
    if warehouse:
        return PublishedWarehouse(TableStore(spark, warehouse))
    return Warehouse.from_folder(spark, base_dir)


def _load(spark: SparkSession, base_dir: str, root: str | None, name: str, **settings) -> DataFrame:
    root = _root(spark, root, name)
    return load_tables(spark, RawInputs(spark, base_dir), root, [name], **settings).read(name)


def _root(spark: SparkSession, root: str | None, label: str) -> str:
    return root if root else f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# -- places ---------------------------------------------------------------------

def city_dimension(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _load(spark, base_dir, root, "dim_cities")


def population_snapshot(spark: SparkSession, base_dir: str, period: str = "2020Q4",
                        root: str | None = None) -> DataFrame:
    return _load(spark, base_dir, root, "population", period=period)


def ambiguous_place_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.places_ambiguous_names(RawInputs(spark, base_dir).places)


def place_text_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.places_type_bounds_check(RawInputs(spark, base_dir).places)


# -- births ---------------------------------------------------------------------

def sheet_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.birth_sheet_headers(RawInputs(spark, base_dir).birth_sheets)


def sheet_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.birth_sheet_cells(RawInputs(spark, base_dir).birth_sheets)


def sheet_shape_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.birth_sheet_shape_check(RawInputs(spark, base_dir).birth_sheets)


def spliced_births(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.birth_series_splice(RawInputs(spark, base_dir).birth_sheets)


def birth_area_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawInputs(spark, base_dir)
    return B.births_area_key_lookup(raw.birth_sheets, raw.places)


def unmatched_birth_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawInputs(spark, base_dir)
    return B.births_unmatched_areas(raw.birth_sheets, raw.places)


def births_fact(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _load(spark, base_dir, root, "births")


def annual_births(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return B.births_annual_totals(wh.births, wh.dim_times)


def filled_birth_years(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    return T.births_filled_years(wh.births, wh.dim_times)


def forecast_births(spark: SparkSession, base_dir: str, year: int = REPORT_YEAR, warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    return T.births_forecast(wh.births, wh.dim_times, year)


def wide_birth_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.births_wide_staging(RawInputs(spark, base_dir).birth_sheets)


def births_revision_merge(spark: SparkSession, base_dir: str,
                          cutoff: str = "2025-03-01 00:00:00", root: str | None = None) -> DataFrame:
    return merge_births_after(spark, RawInputs(spark, base_dir), _root(spark, root, "births-merge"), cutoff)


# -- earnings -------------------------------------------------------------------

def gender_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.wage_gender_lookup(RawInputs(spark, base_dir).wage_returns, gender_dimension(spark))


def wage_region_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawInputs(spark, base_dir)
    return W.wage_region_lookup_scoped(raw.wage_returns, raw.places)


def earnings_fact(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _load(spark, base_dir, root, "earnings")


def earnings_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return W.wage_returns_quarantine(wh.raw.wage_returns, wh.dim_cities, wh.dim_gender)


def quarterly_mean_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return W.wage_quarterly_mean(wh.earnings, wh.dim_cities)


def pay_growth_history(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return W.wage_period_growth(wh.earnings, wh.dim_cities)


# -- services -------------------------------------------------------------------

def services_blank_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.ece_blank_to_null(RawInputs(spark, base_dir).ece_directory)


def services_phone_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.ece_phone_cleanup(RawInputs(spark, base_dir).ece_directory)


def services_bad_integers(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.ece_retype_strict(RawInputs(spark, base_dir).ece_directory)


def services_city_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawInputs(spark, base_dir)
    return E.ece_city_lookup_ambiguous(raw.ece_directory, raw.places)


def services_repeated_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.ece_duplicate_services(RawInputs(spark, base_dir).ece_directory)


def kindergartens_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _load(spark, base_dir, root, "kindergartens")


def services_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _wh(spark, base_dir)
    return E.ece_directory_quarantine(wh.raw.ece_directory, wh.dim_cities)


def services_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.facilities_per_city(_wh(spark, base_dir).kindergartens)


def services_by_position(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return N.load_services_by_position(spark, RawInputs(spark, base_dir), _root(spark, root, "positions"))


def suggested_places(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawInputs(spark, base_dir)
    names = S.unmatched_names(raw.birth_sheets, raw.wage_returns, raw.ece_directory, raw.places)
    return S.place_name_suggestions(names, raw.places)


# -- reports --------------------------------------------------------------------

def annual_growth_report(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR,
                         warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    df = R.report_annual_growth(wh.births, wh.dim_cities, wh.dim_times, as_of_year)
    df.createOrReplaceTempView("births_analyse")
    return df


def births_growth_table(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    return R.births_growth_history(wh.births, wh.dim_cities, wh.dim_times)


def wage_growth_report(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR,
                       warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    df = R.report_wage_growth(wh.earnings, wh.dim_cities, wh.dim_times, as_of_year)
    df.createOrReplaceTempView("salary_analyse")
    return df


def facilities_population_report(spark: SparkSession, base_dir: str, country: str = "Maravia",
                                 warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    df = R.report_facilities_population(wh.population, wh.dim_cities, wh.kindergartens, country)
    df.createOrReplaceTempView("population_kindergarten_analyse")
    return df


def residents_per_service(spark: SparkSession, base_dir: str, country: str = "Maravia",
                          warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    return R.residents_per_facility(wh.population, wh.dim_cities, wh.kindergartens, country)


def capacity_coverage_report(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR,
                             warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    df = R.report_capacity_coverage(wh.births, wh.kindergartens, wh.dim_cities, wh.dim_times,
                                    as_of_year)
    df.createOrReplaceTempView("analysis_of_free_places")
    return df


def capacity_coverage_corrected(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR,
                                warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    return R.report_capacity_coverage_corrected(wh.births, wh.kindergartens, wh.dim_cities, wh.dim_times,
                                                as_of_year)


def promising_cities(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR,
                     country: str = "Maravia", k: int = 10, warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    cov = R.report_capacity_coverage_corrected(wh.births, wh.kindergartens, wh.dim_cities, wh.dim_times,
                                               as_of_year)
    return R.promising_cities_top_k(cov, country, k)


def pay_beside_coverage(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR,
                        warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    coverage = R.report_capacity_coverage_corrected(wh.births, wh.kindergartens, wh.dim_cities, wh.dim_times,
                                                    as_of_year)
    return R.pay_beside_coverage(coverage, wh.earnings, wh.dim_cities, wh.dim_times, as_of_year)


def enrolment_by_cohort(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR,
                        warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    return R.enrolment_by_cohort(wh.births, wh.kindergartens, wh.dim_times, as_of_year)


def preschool_sites(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR, country: str = "Maravia",
                    warehouse: str | None = None) -> DataFrame:
    return R.preschool_sites(_wh(spark, base_dir, warehouse), as_of_year, country)


def best_preschool_sites(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR,
                         warehouse: str | None = None) -> DataFrame:
    wh = _wh(spark, base_dir, warehouse)
    return unbeaten_sites(R.site_measures(wh, as_of_year, wh.dim_cities), wh.dim_cities.count())


def reachable_places(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR, radius_km: float = 50.0,
                     warehouse: str | None = None) -> DataFrame:
    return N.coverage_within_reach(_wh(spark, base_dir, warehouse), as_of_year, radius_km)


def publish_report_views(spark: SparkSession, base_dir: str, as_of_year: int = REPORT_YEAR,
                         warehouse: str | None = None) -> DataFrame:
    """The four reports as views over published tables, loading these first where no warehouse is given."""
    if warehouse is None:
        store = load_tables(spark, RawInputs(spark, base_dir), _root(spark, None, "warehouse"))
    else:
        store = TableStore(spark, warehouse)
    return R.publish_warehouse_views(spark, PublishedWarehouse(store), as_of_year)


def refresh_births_reports(spark: SparkSession, base_dir: str, cutoff: str = "2025-03-01 00:00:00",
                           as_of_year: int = REPORT_YEAR, root: str | None = None) -> DataFrame:
    return refresh_reports_after(spark, RawInputs(spark, base_dir), _root(spark, root, "reports"), cutoff, as_of_year)


# -- checks ---------------------------------------------------------------------

def raw_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.raw_key_violations(RawInputs(spark, base_dir))


def required_values_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.required_value_check(RawInputs(spark, base_dir))


def foreign_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.warehouse_foreign_key_check(RawInputs(spark, base_dir), calendar_dimension(spark),
                                         gender_dimension(spark))


# -- full load ------------------------------------------------------------------

def load_warehouse(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return warehouse_load(spark, RawInputs(spark, base_dir), _root(spark, root, "warehouse"))


def load_warehouse_with_restarts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return warehouse_load_restart(spark, RawInputs(spark, base_dir), _root(spark, root, "warehouse"))
