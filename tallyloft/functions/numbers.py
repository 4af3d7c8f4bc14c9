"""Exact numeric expressions: strict integer parsing and exact decimal rounding.

All helpers build JVM-side column expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional sign followed by ASCII digits; no spaces, line ends or decimal point.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c) -> Column:
    """True when the text is an optional sign and digits (any magnitude)."""
    return _col(c).rlike(INT_TEXT_PATTERN)


def is_int32_text(c) -> Column:
    """True when the text is a sign-and-digits integer within 32 bits.

    NULL input gives NULL, so callers decide how a missing value counts.
    """
    c = _col(c)
    # The pattern rules out spaces and decimals; the 32-bit cast rules out overflow.
    return c.rlike(INT_TEXT_PATTERN) & c.try_cast("int").isNotNull()


def to_int32(c) -> Column:
    """The 32-bit integer a strict integer text stands for, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT_PATTERN), c.try_cast("int"))


def strict_int32(c, what: str = "value") -> Column:
    """Convert text to a 32-bit integer, failing the job on any other text.

    NULL stays NULL. This is the strict retype of a text column: one bad
    value stops the whole statement, with the value in the error message.
    """
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(is_int32_text(c), c.try_cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"not an integer {what}: '"), c, F.lit("'")))))


def exact_round_div(num, den, scale: int = 2) -> Column:
    """``round(num / den, scale)`` exactly, rounding half away from zero.

    ``num`` and ``den`` are integral (long or decimal(38,0)). The quotient is
    computed with integer arithmetic, so it never goes through a binary
    double and ties are rounded correctly. A zero denominator fails the job;
    a NULL operand gives NULL. The result is ``decimal(38, scale)``.
    """
    num = _col(num).cast("decimal(38,0)")
    den = _col(den).cast("decimal(38,0)")
    factor = 10 ** scale
    neg = (num < 0) != (den < 0)
    a = F.abs(num)
    d = F.abs(den)
    x = (a * F.lit(2 * factor)).cast("decimal(38,0)") + d
    y = (d * F.lit(2)).cast("decimal(38,0)")
    # Exact integer quotient: subtract the remainder first, so the decimal
    # division below has nothing to round.
    q = ((x - x % y) / y).cast("decimal(38,0)")
    signed = F.when(neg, -q).otherwise(q)
    value = (signed / F.lit(factor)).cast(f"decimal(38,{scale})")
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast(f"decimal(38,{scale})"))
            .when(den == 0, F.raise_error(F.lit("division by zero")).cast(f"decimal(38,{scale})"))
            .otherwise(value))


def exact_percent(num, den, scale: int = 2) -> Column:
    """``round(100 * num / den, scale)`` exactly, half away from zero."""
    return exact_round_div(_col(num).cast("decimal(38,0)") * F.lit(100), den, scale)


def percent_label(c) -> Column:
    """Format a decimal as text with its scale kept and a ``%`` sign: ``-0.50%``.

    A NULL value gives NULL, as text concatenation with NULL does in SQL.
    """
    return F.concat(_col(c).cast("string"), F.lit("%"))


def half_away_round(c, scale: int = 2) -> Column:
    """Round a decimal half away from zero (SQL ``round`` on numerics)."""
    return F.round(_col(c), scale)
