"""Referential actions on dimension keys: cascade an update, restrict a delete."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cascade_key_update(fact: DataFrame, key_map: DataFrame, column: str = "city_id",
                       old_col: str = "old_id", new_col: str = "new_id") -> DataFrame:
    """Replace every reference to an old key by its new key.

    ``key_map`` has one row per changed key. Rows and other values are kept as
    they are; the map is joined once (left join), so the row count is unchanged.
    """
    m = key_map.select(F.col(old_col).alias("__old"), F.col(new_col).alias("__new"))
    cols = fact.columns
    joined = fact.join(m, fact[column] == m["__old"], "left")
    return joined.select(*[
        F.coalesce(F.col("__new"), F.col(column)).cast(fact.schema[column].dataType).alias(column)
        if c == column else F.col(c)
        for c in cols
    ])


def referencing_rows(facts: Mapping[str, DataFrame], request: DataFrame,
                     column: str = "city_id", key: str = "id") -> DataFrame:
    """Per requested key and fact, how many fact rows still reference it.

    Each fact is reduced to one row per key before the semi-join, so a key
    referenced by millions of rows costs one row per partition in the shuffle.
    """
    wanted = request.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    parts = []
    for name, fact in facts.items():
        counts = (fact.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("__k")).agg(F.count(F.lit(1)).alias("rows"))
                  .join(wanted, "__k", "left_semi")
                  .select(F.col("__k").alias(key), F.lit(name).alias("fact"), "rows"))
        parts.append(counts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restrict_delete(dim: DataFrame, request: DataFrame, facts: Mapping[str, DataFrame],
                    column: str = "city_id", key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Delete requested dimension rows that no fact references.

    Returns ``(remaining_dimension, blockers)``: blockers has one row per
    (requested key, fact) still referencing it; those keys are kept.
    """
    blockers = referencing_rows(facts, request, column, key)
    deletable = request.select(key).distinct().join(blockers.select(key), key, "left_anti")
    return dim.join(deletable, key, "left_anti"), blockers
