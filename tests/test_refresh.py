"""Reports refreshed after late sheets equal full runs, and the listed changes are the differences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloft.plans import births as B
from tallyloft.plans import jobs
from tallyloft.plans import reports as R
from tallyloft.plans.warehouse import Warehouse
from tallyloft.sources.raw import RawInputs
from tallyloft.sources.tables import TableStore

from .conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_reports_equal_full_runs(spark, scratch, folder):
    base = data_root() / folder
    if not base.exists():
        pytest.skip(f"no {folder} tables")
    raw = RawInputs(spark, str(base))
    wh = Warehouse(spark, raw)
    early = raw.birth_sheets.where(F.col("received_at") < F.lit("2025-03-01 00:00:00").cast("timestamp_ntz"))
    versions = []
    for births in (B.births_load(early, wh.dim_cities, wh.dim_times), wh.births):
        births = births.cache()
        growth = R.births_growth_history(births, wh.dim_cities, wh.dim_times).collect()
        coverage = R.report_capacity_coverage_corrected(births, wh.kindergartens, wh.dim_cities, wh.dim_times, 2025).collect()
        versions.append({("growth", r.city, None, r.country, r.calendar_year): tuple(r) for r in growth}
                        | {("coverage", r.city_ascii, r.admin_name, r.country, None): tuple(r) for r in coverage})
    before, after = versions

    def shown(row, key):
        if row is None:
            return None, None
        return (row[3], row[4]) if key[0] == "growth" else (row[3], None if row[5] is None else f"{row[5]}%")

    want = set()
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old != new:
            change = "insert" if old is None else "delete" if new is None else "update"
            (a, p), (b, q) = shown(old, key), shown(new, key)
            want.add((*key, change, a, b, p, q))

    root = f"{scratch}/reports"
    for _ in range(2):
        rows = list(map(tuple, jobs.refresh_births_reports(spark, str(base), root=root).collect()))
        assert set(rows) == want and len(rows) == len(want) > 0
        store = TableStore(spark, root)
        published = [*store.read("report_growth").collect(), *store.read("report_coverage").collect()]
        assert sorted(map(tuple, published), key=str) == sorted(after.values(), key=str)
