"""Joins that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows up to which a narrow table (keys and numbers) is sent to every executor.
BROADCAST_ROWS = 500_000
#: The same bound for tables that hold texts, in bytes of their rows written as text.
BROADCAST_BYTES = 32_000_000


def join_checked(large: DataFrame, narrow: DataFrame, on: Column | str | list[str], how: str = "inner",
                 rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``large`` with a table of few, short columns, which is counted first.

    Up to ``rows`` rows it is broadcast. Beyond, both sides are shuffled, and
    adaptive execution splits keys that hold many rows. ``narrow`` should be
    checkpointed or cheap, as it is computed for the count and for the join.
    """
    few = narrow.limit(rows + 1).count() <= rows
    return large.join(F.broadcast(narrow) if few else narrow, on, how)


def join_measured(large: DataFrame, texts: DataFrame, on: Column | str | list[str], how: str = "inner",
                  most: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``large`` with a table that holds texts of any length, which is measured first.

    As :func:`join_checked`, but the table is broadcast only up to ``most`` bytes
    and BROADCAST_ROWS rows. Both are summed up where the rows are.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in texts.columns]).cast("string")
    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(row)), F.lit(0))).first()
    return large.join(F.broadcast(texts) if rows <= BROADCAST_ROWS and size <= most else texts, on, how)
