"""Integrity rules as data-quality jobs.

Parquet tables take no constraints, so each rule is a query that returns its
violations; :func:`assert_no_rows` turns a non-empty result into an error
before anything is published. Every check is an aggregate or an anti-join, so
it partitions by key and scales with the data; nothing but a handful of
sample rows ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """A key, nullability, length or reference rule is broken."""


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that are NULL in any part or carried by more than one row."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) | _any_null(keys)))


def unique_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL values that repeat (NULLs never clash)."""
    return (df.where(~_any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def null_counts(df: DataFrame, cols: Sequence[str], blank_is_null: bool = False) -> DataFrame:
    """One row per column: how many rows lack a value, and how many rows exist.

    A single aggregate computes every column's count in one pass.
    """
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for c in cols:
        missing = F.col(c).isNull()
        if blank_is_null and fields.get(c) == "string":
            missing = missing | (F.col(c) == "")
        aggs.append(F.count_if(missing).alias(c))
    totals = df.agg(*aggs, F.count(F.lit(1)).alias("__rows"))
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in cols]))
    return totals.select(stack.alias("s"), "__rows").select(
        "s.column_name", "s.missing", F.col("__rows").alias("rows"))


def foreign_key_violations(child: DataFrame, parent: DataFrame,
                           keys: Mapping[str, str]) -> DataFrame:
    """Child rows whose non-NULL reference finds no parent row.

    ``keys`` maps child columns to parent columns.
    """
    child_cols = list(keys)
    right = parent.select(*[F.col(p).alias(c) for c, p in keys.items()]).distinct()
    return child.where(~_any_null(child_cols)).join(right, on=child_cols, how="left_anti")


def length_violations(df: DataFrame, limits: Mapping[str, int], id_col: str = "id",
                      exprs: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per (id, column) whose text is longer than its limit, in characters."""
    exprs = dict(exprs or {})
    checks = []
    for name, limit in limits.items():
        value = exprs.get(name, F.col(name))
        n = F.char_length(value)
        checks.append(F.when(n > limit, F.struct(F.lit(name).alias("column_name"),
                                                   n.cast("int").alias("length"))))
    found = F.filter(F.array(*checks), lambda s: s.isNotNull())
    return (df.select(F.col(id_col), F.explode(found).alias("v"))
            .select(F.col(id_col), "v.column_name", "v.length"))


def assert_no_rows(violations: DataFrame, what: str, sample: int = 5) -> None:
    """Fail with a few examples if the violations query returns any row."""
    rows = violations.limit(sample).collect()
    if rows:
        raise IntegrityError(f"{what}: {[r.asDict() for r in rows]}")


def assert_all(checks: Sequence[tuple[DataFrame, str]], sample: int = 5) -> None:
    """Run several violation queries as one job; fail naming every broken rule.

    Each query contributes at most ``sample`` rows (as JSON text), so the
    driver receives a bounded handful whatever the data size.
    """
    if not checks:
        return
    parts = [v.limit(sample).select(
        F.lit(what).alias("rule"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in v.columns])).alias("row"))
        for v, what in checks]
    rows = reduce(DataFrame.unionByName, parts).collect()
    if rows:
        found: dict[str, list[str]] = {}
        for r in rows:
            found.setdefault(r.rule, []).append(r.row)
        raise IntegrityError("; ".join(f"{rule}: {examples}" for rule, examples in found.items()))


def primary_key_check(df: DataFrame, keys: Sequence[str], table: str) -> tuple[DataFrame, str]:
    return primary_key_violations(df, keys), f"primary key {table}({', '.join(keys)})"


def not_null_check(df: DataFrame, cols: Sequence[str], table: str) -> tuple[DataFrame, str]:
    return df.where(_any_null(cols)).select(*cols), f"not-null {table}({', '.join(cols)})"


def foreign_key_check(child: DataFrame, parent: DataFrame, keys: Mapping[str, str],
                      child_table: str, parent_table: str) -> tuple[DataFrame, str]:
    # Many rows share a reference, so each is looked up once.
    bad = foreign_key_violations(child.select(*keys.keys()).distinct(), parent, keys)
    return bad, f"foreign key {child_table}({', '.join(keys)}) -> {parent_table}"


def assert_primary_key(df: DataFrame, keys: Sequence[str], table: str) -> None:
    assert_all([primary_key_check(df, keys, table)])
