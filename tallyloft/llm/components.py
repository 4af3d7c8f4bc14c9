"""Connected components of a large graph, by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node it knows of. Rounds repeat until no link changes; then every node
is linked to the smallest of its component. Nothing but two numbers a round
reaches the driver, and no node's links have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_least(links: DataFrame, from_larger: bool) -> DataFrame:
    """Link neighbours ``v`` of every ``u`` to the least node among them and ``u``."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    met = links.join(least, "u")
    if from_larger:
        return met.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return met.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
        least.select("u", F.col("least").alias("v"))).where("u <> v")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable (``root``) for every ``node`` with a link.

    ``links`` has columns ``u`` and ``v`` of one ordered type. Repeated links,
    links in both directions and links of a node to itself make no difference.
    """
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = links.checkpoint()
    before = _state(links)
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_least(both, from_larger=True).where("u <> v").distinct().checkpoint()
        links = _linked_to_least(large, from_larger=False).distinct().checkpoint()
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
