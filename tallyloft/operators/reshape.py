"""Schema-changing transforms: unpivot, splice, add, drop and rename columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot_wide(df: DataFrame, ids: Sequence[str], name_col: str, value_col: str,
                 value_type: str = "int") -> DataFrame:
    """Every non-id column becomes a (ids..., name, value) row; NULL cells stay rows."""
    values = [c for c in df.columns if c not in ids]
    typed = df.select(*[F.col(_q(c)) for c in ids],
                      *[F.col(_q(c)).cast(value_type).alias(c) for c in values])
    return typed.unpivot([F.col(_q(c)) for c in ids], [F.col(_q(c)) for c in values], name_col, value_col)


def splice_columns(df: DataFrame, old: str, new: str, name: str) -> DataFrame:
    """Join a series split by a boundary change: old value if present, else new.

    Both source columns disappear; the merged column takes the old column's place.
    """
    missing = [c for c in (old, new) if c not in df.columns]
    if missing:
        raise KeyError(f"no such column(s): {missing}")
    out = []
    for c in df.columns:
        if c == old:
            out.append(F.coalesce(F.col(_q(old)), F.col(_q(new))).alias(name))
        elif c != new:
            out.append(F.col(_q(c)))
    return df.select(*out)


def add_missing_columns(df: DataFrame, names: Sequence[str],
                        data_type: DataType = IntegerType()) -> tuple[DataFrame, int]:
    """Add a NULL column for each name not yet present, comparing names ignoring case.

    Repeats in ``names`` are added once. Returns the new frame and the number
    of columns added; running it again adds nothing.
    """
    present = {c.upper() for c in df.columns}
    added: dict[str, object] = {}
    for n in names:
        if n.upper() not in present:
            present.add(n.upper())
            added[n] = F.lit(None).cast(data_type)
    return (df.withColumns(added) if added else df), len(added)


def drop_columns_strict(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, failing on an unknown name (Spark's ``drop`` ignores it)."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise KeyError(f"no such column(s): {unknown}")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    unknown = [n for n in mapping if n not in df.columns]
    if unknown:
        raise KeyError(f"no such column(s): {unknown}")
    return df.withColumnsRenamed(dict(mapping))
