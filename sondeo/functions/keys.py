"""Column expressions that normalise ids and text codes as delivered.

Ids arrive as text that may carry padding, a float-style '.0' tail or lost
leading zeros. These helpers are plain Spark expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c: str | Column) -> Column:
    """Trim; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c).cast("string")), F.lit(""))


def cut_at_dot(c: str | Column) -> Column:
    """Trim and keep the text before the first '.'; blank becomes NULL."""
    return blank_as_null(F.substring_index(F.trim(_col(c).cast("string")), ".", 1))


def pad_left(c: str | Column, width: int) -> Column:
    """Left-pad with '0' to ``width``; longer values are kept whole (never cut)."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def normalize_id(c: str | Column, width: int | None = None) -> Column:
    """Trim, cut at the first '.', blank to NULL, then pad to ``width`` if given."""
    v = cut_at_dot(c)
    return v if width is None else pad_left(v, width)


def strip_zero_decimal(c: str | Column) -> Column:
    """Trim a text code and drop one trailing '.0'; blank becomes NULL."""
    v = F.trim(_col(c).cast("string"))
    # Few codes carry a '.0'; a pattern costs far more than this test.
    return F.nullif(F.when(F.contains(v, F.lit(".0")), F.regexp_replace(v, r"\.0$", "")).otherwise(v), F.lit(""))


def parse_int_code(c: str | Column) -> Column:
    """Text code to integer: '  2' -> 2, '1.0' -> 1, blank or unparseable -> NULL."""
    return strip_zero_decimal(c).try_cast("int")


def two_digit_code(c: str | Column) -> Column:
    """Integer value of a code written as two digits ('1', '01', '1.0' -> '01').

    NULL or non-numeric input gives '00' (a missing state is grouped as
    state '00' rather than dropped).
    """
    n = cut_at_dot(c).try_cast("int")
    return F.when(n.isNull(), F.lit("00")).otherwise(pad_left(n.cast("string"), 2))
