"""Array and JSON expressions with SQL-standard (1-based, NULL-on-miss) semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def element_1based(arr, index) -> Column:
    """``arr[i]`` with 1-based indexing; NULL when out of range."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.try_element_at(_col(arr), idx)


def position_1based(arr, value) -> Column:
    """1-based index of ``value`` in ``arr``; NULL when absent (Spark gives 0)."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.nullif(F.array_position(_col(arr), v), F.lit(0)).cast("int")


def row_to_json(*cols) -> Column:
    """The whole row as one JSON object, NULL fields written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def json_each_text(json_col) -> Column:
    """JSON object to a ``map<string,string>`` whose explode gives (key, text) rows."""
    return F.from_json(_col(json_col), "map<string,string>")


def current_year() -> Column:
    """``DATE_PART('year', CURRENT_DATE)``."""
    return F.year(F.current_date())
