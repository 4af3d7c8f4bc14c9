"""Jobs that use coordinates or names that are nearly right, against plain Python over whole tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from tallyloft.plans import jobs
from tallyloft.plans.suggestions import close_names, place_name_suggestions

from .compare import shuffled_rows
from .conftest import data_root


def km(a, b):
    """Great-circle distance by the angle between two directions."""
    (p, l), (q, m) = (tuple(map(math.radians, x)) for x in (a, b))
    across = math.hypot(math.cos(q) * math.sin(m - l), math.cos(p) * math.sin(q) - math.sin(p) * math.cos(q) * math.cos(m - l))
    return 6371 * math.atan2(across, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(m - l))


def position(row):
    try:
        at = float(row.latitude), float(row.longitude)
    except ValueError:
        return None
    return at if abs(at[0]) <= 90 and abs(at[1]) <= 180 else None


def folder(name):
    path = data_root() / name
    if not path.exists():
        pytest.skip(f"no {name} tables")
    return str(path)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_service_is_in_the_nearest_city_of_its_name(spark, scratch, name):
    base = folder(name)
    loaded = {r.ece_id: r for r in jobs.kindergartens_table(spark, base).collect()}
    names = {int(r.ece_id): r.add1_city.upper() for r in spark.read.parquet(f"{base}/ece_directory.parquet").collect()
             if r.ece_id.isdigit() and int(r.ece_id) in loaded}
    places = defaultdict(list)
    for r in jobs.city_dimension(spark, base).collect():
        places[r.city_ascii.upper()].append((r.id, (float(r.latitude), float(r.longitude))))
    got = {r.ece_id: r for r in jobs.services_by_position(spark, base, f"{scratch}/wh").collect()}
    assert got.keys() == loaded.keys()
    for key, row in loaded.items():
        found, here = places[names[key]], row.latitude and row.longitude and position(row)
        assert got[key].candidates == len(found)
        if here and found:
            distance, city = min((km(here, at), city) for city, at in found)
            assert got[key].city_id == city and got[key].distance_km == pytest.approx(distance, abs=1e-6)
        else:
            assert (got[key].city_id, got[key].distance_km) == (row.city_id, None)
    published = jobs.PublishedWarehouse(jobs.TableStore(spark, f"{scratch}/wh")).kindergartens.collect()
    assert {r.ece_id: r.city_id for r in published} == {k: r.city_id for k, r in got.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_coverage_within_reach_equals_a_search_over_all_pairs(spark, name):
    base = folder(name)
    at = {r.id: (float(r.latitude), float(r.longitude)) for r in jobs.city_dimension(spark, base).collect()}
    children = defaultdict(int)
    for r in jobs.births_fact(spark, base).collect():
        if r.births_count is not None and "2020" <= r.time_id[:4] <= "2024":
            children[r.city_id] += r.births_count
    want, placed = {city: [0, 0.0] for city in children}, 0
    for r in jobs.kindergartens_table(spark, base).collect():
        here = r.all_children is not None and r.latitude and r.longitude and position(r)
        near = [city for city in children if km(here, at[city]) <= 50] if here else []
        total = sum(children[city] for city in near)
        placed += r.all_children if total else 0
        for city in near if total else []:
            want[city][0] += 1
            want[city][1] += 100 * r.all_children / total
    got = jobs.reachable_places(spark, base).collect()
    assert {r.city_id: r.children for r in got} == children
    assert {r.city_id: r.services_in_reach for r in got} == {city: n for city, (n, _) in want.items()}
    assert [r.coverage_percent for r in got] == pytest.approx([want[r.city_id][1] for r in got])
    assert sum(r.children * r.coverage_percent / 100 for r in got) == pytest.approx(placed)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_search_over_all_places(spark):
    # Names made up for the test.
    places = [(k, city, country) for k, (city, country) in enumerate([
        ("Tarrowby", "Maravia"), ("Tarrowby", "Zefiria"), ("Tarowby", "Maravia"), ("Ob", "Maravia"), ("O", "Zefiria"), ("Éllen Bay", "Maravia"),
        ("Ellen Bay", "maravia"), ("A very long name of a place that is longer than most others are", "Maravia"), (None, "Maravia")])]
    wanted = [(source, name, country) for source, country in [("births", "Maravia"), ("earnings", "MARAVIA"), ("services", None)]
              for name in ["TARROWBY", "Tarroby", "tarrowby x", "Nowhere", "Ob", "", "ellen bay", "Elen-Bay",
                           "A very long name of a place that is longer than most other are"]]
    got = place_name_suggestions(spark.createDataFrame(wanted, "source string, name string, country string"),
                                 spark.createDataFrame(places, "id long, city_ascii string, country string"))
    want = set()
    for source, name, country in wanted:
        near = [(edits(name.upper(), city.upper()), k, city, where) for k, city, where in places if city and (
            country is None or (where if source == "births" else where.upper()) == country)]
        least = min(n for n, *_ in near)
        want |= {(source, name, k, city, where, n) for n, k, city, where in near if n == least <= 2}
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_texts_left_of_names_are_never_sent_whole_to_each_task(spark):
    names = spark.createDataFrame([(f"PLACE {k}",) for k in range(20)], "known string")
    found = close_names(names.withColumnRenamed("known", "wanted"), names)
    assert found.where("edits = 0").count() == 20
    assert shuffled_rows(found, "leftover") > 2 * 20 * 20
