"""Column expressions used to clean and type raw civic records.

Every function maps Columns to a Column built from native Spark expressions,
so they stay inside whole-stage code generation and never call Python per row.
Casts use ``try_cast`` because ANSI mode is on: a bad value becomes NULL and
the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter borough codes used by the tax-lot dataset and the names they stand for.
BOROUGH_CODES = {
    "MN": "MANHATTAN",
    "BX": "BRONX",
    "BK": "BROOKLYN",
    "QN": "QUEENS",
    "SI": "STATEN ISLAND",
}


DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_zip(c: Column | str) -> Column:
    """Strip every non-digit, keep the first five digits, NULL when none remain.

    No padding and no validation: ``10001-1234`` gives ``10001``, ``123`` stays
    ``123`` and ``N/A`` becomes NULL.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.substring(F.nullif(digits, F.lit("")), 1, 5)


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; anything else, blanks included, stays."""
    return F.nullif(_col(c), F.lit(""))


def try_timestamp(c: Column | str) -> Column:
    """Text to a timestamp without time zone, NULL when impossible or without a whole date."""
    return _with_day(_col(c)).try_cast("timestamp_ntz")


def try_date(c: Column | str) -> Column:
    """Text to a calendar date; a time part is dropped, bad text or one without a day gives NULL."""
    return _with_day(_col(c)).try_cast("date")


def _with_day(c: Column) -> Column:
    """NULL for text too short to name a day: a cast would read 2024 as 2024-01-01."""
    return F.when(F.length(F.trim(c)) >= 8, c)


def try_double(c: Column | str) -> Column:
    """Decimal-number text to double; anything else is NULL, ``NaN``, ``Infinity`` and ``1.5d`` included."""
    return F.when(_col(c).rlike(DECIMAL_NUMBER), _col(c).try_cast("double"))


def try_int(c: Column | str) -> Column:
    """Text to a 32-bit integer, NULL for fractions, overflow or junk."""
    return _col(c).try_cast("int")


def decode_borough(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Upper-case a borough and expand two-letter codes; other values stay upper-cased."""
    mapping = BOROUGH_CODES if mapping is None else mapping
    up = F.upper(_col(c))
    expr = None
    for code, name in mapping.items():
        expr = F.when(up == code, F.lit(name)) if expr is None else expr.when(up == code, F.lit(name))
    return up if expr is None else expr.otherwise(up)


def normalize_text(c: Column | str) -> Column:
    """Trim surrounding blanks and upper-case, NULL when nothing is left."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def first_present(*cols: Column | str) -> Column:
    """First non-NULL of the given columns."""
    return F.coalesce(*[_col(c) for c in cols])


def guarded_ratio(n: Column | str, d: Column | str, exact: bool = False) -> Column:
    """``n / d`` as a double, NULL when either side is NULL or ``d`` is 0.

    By default the quotient of two counts is truncated (integer division of
    the two counts): 7 over 2 gives 3.0. ``exact=True`` gives the true
    quotient rounded to two decimals, halves away from zero: 7 over 2 gives 3.5.
    """
    n, d = _col(n), _col(d)
    safe_d = F.nullif(d, F.lit(0))
    if exact:
        # Whole-number arithmetic so that halves round away from zero exactly
        # (23 over 40 gives 0.58), which a double quotient cannot promise.
        n_long, d_long = n.cast("long"), safe_d.cast("long")
        hundredths = integer_divide(n_long * 200 + d_long, d_long * 2)
        return hundredths.cast("double") / 100.0
    return integer_divide(n, safe_d).cast("double")


def integer_divide(n: Column | str, d: Column | str) -> Column:
    """``n div d`` as a bigint, truncating toward zero; NULL when either is NULL."""
    return F.call_function("div", _col(n).cast("long"), _col(d).cast("long"))


def int_avg(c: Column | str, exact: bool = False) -> Column:
    """Mean of an integer column ignoring NULLs; 0 counts as a value.

    The default truncates to a whole number (``sum div count``) as a bigint;
    ``exact=True`` gives the fractional mean as a double.
    """
    c = _col(c)
    if exact:
        return F.avg(c)
    return integer_divide(F.sum(c.cast("long")), F.nullif(F.count(c), F.lit(0)))
