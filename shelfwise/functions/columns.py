"""Small column expressions shared by the operators.

All of them are plain ``pyspark.sql.functions`` compositions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: str | Column) -> Column:
    """Store or product code with leading and trailing spaces removed; empty becomes NULL.

    ``trim`` removes the space character only, so tabs and other white space
    stay part of the code.
    """
    t = F.trim(_col(c))
    return F.when(t != "", t)


def month_text(c: str | Column) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def round_half_away(c: str | Column, scale: int) -> Column:
    """Round a double to ``scale`` places, halves away from zero.

    Spark's ``round`` rounds the decimal form of the double half up, so
    23 / 40 = 0.575 becomes 0.58.
    """
    return F.round(_col(c), scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is NULL or zero."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, treating NULL versus a value as a difference."""
    return ~_col(a).eqNullSafe(_col(b))
