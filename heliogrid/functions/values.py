"""Value cleaning expressions: missing values, numbers and physical bounds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliogrid.schemas import MISSING_TOKENS

# A plain decimal number: optional sign, digits with an optional '.' fraction,
# optional exponent. A comma decimal or any other text is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is a value in Spark; the dataset treats it as missing."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def missing_to_null(field, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """A text field equal to one of the missing tokens becomes NULL."""
    field = _col(field)
    return F.when(field.isin(list(tokens)), F.lit(None).cast("string")).otherwise(field)


def to_decimal(field) -> Column:
    """Strict decimal parse of text; anything else, such as '1,5', is NULL."""
    field = _col(field)
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def clip_negative(c) -> Column:
    """Negative becomes 0; NULL stays NULL (unlike ``greatest``)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def null_above(c, maximum: float) -> Column:
    """A value strictly above ``maximum`` becomes NULL; equal stays."""
    c = _col(c)
    return F.when(c > F.lit(float(maximum)), F.lit(None).cast("double")).otherwise(c)


def bounded(c, maximum: float | None) -> Column:
    """Both cleaning rules: clip negatives, then null impossible values."""
    clipped = clip_negative(c)
    return clipped if maximum is None else null_above(clipped, maximum)
