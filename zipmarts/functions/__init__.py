"""Scalar column functions for cleaning and typing raw records."""

from zipmarts.functions.columns import (
    BOROUGH_CODES,
    blank_to_null,
    clean_zip,
    decode_borough,
    first_present,
    guarded_ratio,
    int_avg,
    integer_divide,
    normalize_text,
    try_date,
    try_double,
    try_int,
    try_timestamp,
)

__all__ = [
    "BOROUGH_CODES",
    "blank_to_null",
    "clean_zip",
    "decode_borough",
    "first_present",
    "guarded_ratio",
    "int_avg",
    "integer_divide",
    "normalize_text",
    "try_date",
    "try_double",
    "try_int",
    "try_timestamp",
]
