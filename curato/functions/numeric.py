"""Lenient numeric readings of rating text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted by the lenient integer reading, after trimming: an optional
# sign, then digits with an optional point and optional digits, or a point
# with optional digits.
LENIENT_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)$"

# A decimal numeral as compared numerically by change detection: optional
# sign, digits, and optionally a point followed by digits.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+([.][0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lenient_int(col: Column | str) -> Column:
    """Integer part of rating text, truncated toward zero; NULL for junk or overflow.

    '4.7' gives 4, '-4.7' gives -4, '.5' and '.' give 0; 'n/a', 'NaN', '1e2',
    '4,5' and '' give NULL, as does anything outside the 32-bit range.
    """
    t = F.regexp_replace(_c(col).cast("string"), r"^\s+|\s+$", "")
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(LENIENT_NUMBER), whole.try_cast("int"))


def rating_text(col: Column | str) -> Column:
    """A double rating as decimal text, never with an exponent: '5.0', '4.7', '0.0005', 'NaN'; NULL stays NULL."""
    text = _c(col).cast("string")
    plain = F.regexp_replace(_c(col).try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def is_decimal_numeral(col: Column | str) -> Column:
    return _c(col).rlike(DECIMAL_NUMERAL)
