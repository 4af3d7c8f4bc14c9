"""Quarter identifiers: text ``YYYYQn`` that sorts chronologically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A well-formed quarter id: four digits, ``Q`` and a quarter number 1-4.
QUARTER_PATTERN = r"^[0-9]{4}Q[1-4]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_quarter_id(c) -> Column:
    return _col(c).rlike(QUARTER_PATTERN)


def quarter_id_of(date_col) -> Column:
    """``YYYYQn`` of a date or timestamp column."""
    d = _col(date_col)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def year_of_quarter(c) -> Column:
    """Calendar year of a well-formed quarter id, else NULL."""
    c = _col(c)
    return F.when(is_quarter_id(c), F.substring(c, 1, 4).cast("int"))
