"""Name-to-surrogate-key lookups against a dimension.

A lookup never multiplies rows: the dimension is first reduced to one row per
lookup key (lowest id wins, with the number of candidates), then joined with a
left equi-join. The reduced index is an aggregate of the dimension; whether
it is broadcast is left to adaptive execution, which measures it at run time.
Hot names on the fact side (one city can own a large share of rows) are split
by adaptive skew-join handling, since the index has one row per key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most keys that are sent whole to every task.
FEW_KEYS = 1_000_000


def are_few(keys: DataFrame, most: int = FEW_KEYS) -> bool:
    """Whether there are at most ``most`` keys; no more than these are counted."""
    return keys.limit(most + 1).count() <= most


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """``keys``, marked for broadcast if they are few, so that wide rows can be joined where they are.

    The keys are counted for this. Without it, Spark would shuffle the wide rows before it knows how few keys there are.
    """
    return F.broadcast(keys) if are_few(keys) else keys


def key_index(dim: DataFrame, keys: Mapping[str, Column], id_col: str = "id",
              id_name: str = "city_id", count_name: str = "matches") -> DataFrame:
    """One row per lookup key: the lowest id and the number of matching rows.

    ``keys`` maps output key names to expressions over ``dim``. Rows whose key
    has a NULL part can never match an equi-join and are left out.
    """
    projected = dim.select(*[expr.alias(name) for name, expr in keys.items()], F.col(id_col).alias(id_name))
    not_null = None
    for name in keys:
        cond = F.col(name).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (projected.where(not_null)
            .groupBy(*keys.keys())
            .agg(F.min(id_name).alias(id_name), F.count(F.lit(1)).alias(count_name)))


def lookup(df: DataFrame, index: DataFrame, on: Mapping[str, Column],
           id_name: str = "city_id", count_name: str | None = "matches") -> DataFrame:
    """Attach ``id_name`` (and the candidate count) to every row of ``df``.

    ``on`` maps each index key name to an expression over ``df``. Rows with no
    match keep a NULL id and a count of 0. The row count never changes.
    """
    tmp = {name: f"__lk_{i}" for i, name in enumerate(on)}
    left = df.select("*", *[expr.alias(tmp[name]) for name, expr in on.items()])
    right = index.select(*[F.col(name).alias(tmp[name]) for name in on],
                         F.col(id_name).alias("__lk_id"),
                         *([F.col(count_name).alias("__lk_n")] if count_name else []))
    joined = left.join(right, on=list(tmp.values()), how="left").drop(*tmp.values())
    joined = joined.withColumnRenamed("__lk_id", id_name)
    if count_name:
        joined = joined.withColumn(count_name, F.coalesce(F.col("__lk_n"), F.lit(0).cast("bigint"))).drop("__lk_n")
    return joined
