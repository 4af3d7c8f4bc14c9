"""Text expressions with SQL semantics that Spark's defaults do not share."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Exactly ``''`` becomes NULL; white space alone and other text stay."""
    return F.nullif(_col(c), F.lit(""))


def blank_to_null_all(df: DataFrame) -> DataFrame:
    """Turn every empty-string cell of every string column into NULL.

    One projection over all string columns; other columns pass unchanged.
    Applying it twice gives the same result as once.
    """
    return df.select(*[
        blank_to_null(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def strip_chars(c, chars: str = "- ") -> Column:
    """Remove every occurrence of each character in ``chars`` (text stays text)."""
    return F.translate(_col(c), chars, "")


def concat_strict(*parts) -> Column:
    """SQL ``a || b``: NULL if any part is NULL (unlike ``concat_ws``)."""
    return F.concat(*[_col(p) for p in parts])


def split_literal(c, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields; ``''`` gives ``[]``."""
    c = _col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.split(c, re.escape(delimiter), -1))


def replace_literal(c, old: str, new: str = "") -> Column:
    """Replace every literal occurrence of ``old`` by ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def upper_equals(a, b) -> Column:
    """Case-insensitive equality as ``UPPER(a) = UPPER(b)``."""
    return F.upper(_col(a)) == F.upper(_col(b))
