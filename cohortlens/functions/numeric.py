"""Cleaning and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAJORS = ("scientific", "literary")


def clean_double(col: Column | str) -> Column:
    """NaN becomes null so that aggregates skip it, as they skip nulls."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def is_value(col: Column | str) -> Column:
    """True for a usable number: not null and not NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def round_half_even(col: Column | str, decimals: int) -> Column:
    """Round like NumPy: scale, round the binary value half to even, unscale.

    ``F.round`` rounds half up and ``F.bround`` works on the decimal
    representation; both differ from ``numpy.round`` on values such as 0.125.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalized_text(col: Column | str) -> Column:
    """Trimmed and lower-cased text, for codes typed with stray case or blanks."""
    return F.lower(strip_blanks(col))


def clean_major(col: Column | str = "major") -> Column:
    """``scientific`` or ``literary`` after trimming and lower-casing, else null."""
    m = normalized_text(col)
    return F.when(m.isin(*MAJORS), m)


def student_number(col: Column | str = "student_id") -> Column:
    """The integer after the leading ``E`` of a student id (E999 sorts before E1000)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 2, 1 << 30).try_cast("bigint")
