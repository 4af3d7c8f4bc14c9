"""Reshaping, dimensions, lookups, integrity checks and referential actions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloft.operators.dimensions import calendar_dimension, extend_calendar, gender_dimension
from tallyloft.operators.keys import cascade_key_update, restrict_delete
from tallyloft.operators.lookup import key_index, lookup
from tallyloft.operators.quality import (
    IntegrityError, assert_all, assert_primary_key, foreign_key_check, foreign_key_violations,
    length_violations, not_null_check, null_counts, primary_key_check, primary_key_violations,
    unique_violations,
)
from tallyloft.operators.reshape import (
    add_missing_columns, drop_columns_strict, splice_columns, unpivot_wide,
)


def test_calendar_one_year(spark):
    rows = calendar_dimension(spark, 2020, 2020).orderBy("time_id").collect()
    assert len(rows) == 4
    assert tuple(rows[1]) == ("2020Q2", "April", 4, "June", 6, 2, 2020)


def test_calendar_guards(spark):
    with pytest.raises(ValueError):
        calendar_dimension(spark, 2021, 2020)
    existing = calendar_dimension(spark, 2000, 2002)
    with pytest.raises(ValueError):
        extend_calendar(existing, 2002, 2005)
    with pytest.raises(ValueError):
        extend_calendar(existing, 1990, 2010)
    assert extend_calendar(existing, 2003, 2004).count() == 8


def test_gender_codes(spark):
    assert sorted(tuple(r) for r in gender_dimension(spark).collect()) == [
        (0, "Not known"), (1, "Male"), (2, "Female"), (9, "Not applicable")]


def test_unpivot_keeps_null_cells(spark):
    wide = spark.createDataFrame([("2020Q1", 1, None), ("2020Q2", 3, 4)], "time_id string, `A b` int, `C (to 2010)` int")
    long = unpivot_wide(wide, ["time_id"], "city", "births_count")
    assert long.count() == 4
    assert long.where(F.col("births_count").isNull()).count() == 1


def test_splice_columns(spark):
    df = spark.createDataFrame([(1, 2), (None, 3), (None, None)], "old int, new int")
    assert [r[0] for r in splice_columns(df, "old", "new", "merged").collect()] == [1, 3, None]
    with pytest.raises(KeyError):
        splice_columns(df, "old", "nope", "x")


def test_add_missing_columns_ignores_case_and_is_idempotent(spark):
    df = spark.createDataFrame([("2020Q1",)], "time_id string")
    out, n = add_missing_columns(df, ["Time_id", "A", "a"])
    assert n == 1 and out.columns == ["time_id", "A"]
    again, n2 = add_missing_columns(out, ["Time_id", "A", "a"])
    assert n2 == 0 and again.columns == out.columns


def test_drop_unknown_column_fails(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(KeyError):
        drop_columns_strict(df, ["b"])


def test_lookup_lowest_id_and_counts_never_multiply_rows(spark):
    dim = spark.createDataFrame([(5, "Tarrowby", "Maravia"), (3, "Tarrowby", "Elsewhere"),
                                 (9, "Ostmi", "Maravia")], "id long, city_ascii string, country string")
    facts = spark.createDataFrame([("TARROWBY",), ("tarrowby",), ("Nowhere",), (None,)], "name string")
    idx = key_index(dim, {"k": F.upper("city_ascii")})
    out = lookup(facts, idx, {"k": F.upper("name")}).orderBy("name").collect()
    assert len(out) == 4
    got = {r.name: (r.city_id, r.matches) for r in out}
    assert got == {None: (None, 0), "Nowhere": (None, 0), "TARROWBY": (3, 2), "tarrowby": (3, 2)}


def test_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string")
    assert sorted(((r.k or 0), r.rows) for r in primary_key_violations(df, ["k"]).collect()) == [(0, 1), (1, 2)]
    assert [r.k for r in unique_violations(df, ["k"]).collect()] == [1]
    with pytest.raises(IntegrityError):
        assert_primary_key(df, ["k"], "t")
    counts = {r.column_name: (r.missing, r.rows) for r in null_counts(df, ["k", "v"]).collect()}
    assert counts == {"k": (1, 4), "v": (0, 4)}


def test_checks_run_together_and_name_every_broken_rule(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (3, None)], "k int, v string")
    parent = spark.createDataFrame([(1,)], "k int")
    clean = spark.createDataFrame([(1, "a")], "k int, v string")
    assert_all([primary_key_check(clean, ["k"], "t"), not_null_check(clean, ["v"], "t"),
                foreign_key_check(clean, parent, {"k": "k"}, "t", "p")])
    with pytest.raises(IntegrityError) as err:
        assert_all([primary_key_check(df, ["k"], "t"), not_null_check(df, ["v"], "t"),
                    foreign_key_check(df, parent, {"k": "k"}, "t", "p")])
    text = str(err.value)
    assert "primary key t(k)" in text and "not-null t(v)" in text and "foreign key t(k) -> p" in text


def test_foreign_key_null_is_not_a_violation(spark):
    child = spark.createDataFrame([(1,), (None,), (7,)], "city_id long")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    assert [r.city_id for r in foreign_key_violations(child, parent, {"city_id": "id"}).collect()] == [7]


def test_length_violations_count_characters(spark):
    df = spark.createDataFrame([(1, "NZ", "NZLX"), (2, "ÅÅ", "ÅÅÅ")], "id int, iso2 string, iso3 string")
    got = [tuple(r) for r in length_violations(df, {"iso2": 2, "iso3": 3}).collect()]
    assert got == [(1, "iso3", 4)]


def test_cascade_and_restrict(spark):
    fact = spark.createDataFrame([("2020Q1", 1, 10), ("2020Q1", 2, 20)], "time_id string, city_id long, n int")
    key_map = spark.createDataFrame([(1, 1001)], "old_id long, new_id long")
    out = sorted(tuple(r) for r in cascade_key_update(fact, key_map).collect())
    assert out == [("2020Q1", 2, 20), ("2020Q1", 1001, 10)]
    dim = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    request = spark.createDataFrame([(2,), (3,)], "id long")
    remaining, blockers = restrict_delete(dim, request, {"facts": fact})
    assert sorted(r.id for r in remaining.collect()) == [1, 2]
    assert [tuple(r) for r in blockers.collect()] == [(2, "facts", 1)]


def test_a_reference_shared_by_many_rows_is_looked_up_once(spark):
    child = spark.createDataFrame([(1,), (7,), (7,), (7,), (None,)], "city_id long")
    parent = spark.createDataFrame([(1,)], "id long")
    bad, _ = foreign_key_check(child, parent, {"city_id": "id"}, "t", "p")
    assert [r.city_id for r in bad.collect()] == [7]
