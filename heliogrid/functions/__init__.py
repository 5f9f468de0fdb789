"""Column expressions used across the library (all JVM-side built-ins)."""

from heliogrid.functions.csvline import split_fields
from heliogrid.functions.time import (
    hour_floor,
    hour_label,
    parse_instant,
    parse_naive_utc,
    utc_date,
    utc_hour_of_day,
)
from heliogrid.functions.values import bounded, clip_negative, missing_to_null, nan_to_null, null_above, to_decimal

__all__ = [
    "bounded",
    "clip_negative",
    "hour_floor",
    "hour_label",
    "missing_to_null",
    "nan_to_null",
    "null_above",
    "parse_instant",
    "parse_naive_utc",
    "split_fields",
    "to_decimal",
    "utc_date",
    "utc_hour_of_day",
]
