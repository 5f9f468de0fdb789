"""UTC time expressions.

All arithmetic goes through epoch seconds, so results do not depend on the
session time zone: a UTC hour or day stays a UTC hour or day even when a
session runs in another zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of ISO text with an offset: date, 'T' or space, hours and minutes,
# optional seconds and fraction, then 'Z' or a +HH:MM offset.
OFFSET_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})$"

# Shape of naive ISO text, which is taken as UTC.
NAIVE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_seconds(text: Column) -> Column:
    """Inserts ':00' after 'yyyy-MM-ddTHH:mm' when the seconds are missing,
    since the cast needs seconds before a zone."""
    return F.when(text.substr(17, 1) == ":", text).otherwise(
        F.concat(text.substr(1, 16), F.lit(":00"), text.substr(17, 64))
    )


def _whole_seconds(text: Column) -> Column:
    """Seconds from 1970 to a time without zone and fraction, read as UTC.

    Spark looks up the zone of each text that names one, which takes longer
    than all else in its cast."""
    since = text.try_cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    return since.cast("interval second").cast("long")


def try_parse_instant(text) -> Column:
    """ISO text with an offset to a UTC instant; NULL when it does not parse.

    An anchored shape check followed by Spark's own timestamp cast: one
    linear pass per value, with no exception raised for text that fails.
    """
    text = _col(text)
    return F.when(text.rlike(OFFSET_SHAPE), _with_seconds(text).try_cast("timestamp"))


def try_parse_naive_utc(text) -> Column:
    """Naive ISO text taken as UTC; NULL when it does not parse."""
    text = _col(text)
    whole = F.timestamp_seconds(_whole_seconds(text))
    with_fraction = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(NAIVE_SHAPE), F.when(F.length(text) <= 19, whole).otherwise(with_fraction))


def strict(parsed: Column, text, what: str) -> Column:
    """Fail the job when non-NULL text did not parse; NULL text stays NULL.

    ``parsed`` stands here only once, as Spark would parse each text as often
    as it is named in different branches."""
    text = _col(text)
    failure = F.raise_error(F.concat(F.lit(f"unparseable {what}: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), failure))


def parse_instant(text, what: str = "time") -> Column:
    """Strict form of :func:`try_parse_instant`."""
    return strict(try_parse_instant(text), text, what)


def parse_naive_utc(text, what: str = "time") -> Column:
    """Strict form of :func:`try_parse_naive_utc`."""
    return strict(try_parse_naive_utc(text), text, what)


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def hour_floor(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    s = F.unix_micros(_col(ts))
    return F.timestamp_micros(s - F.pmod(s, F.lit(3_600_000_000)))


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_of_day(ts) -> Column:
    """UTC hour of day, 0 to 23."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000))
    return F.pmod(hours, F.lit(24)).cast("int")


def hour_label(ts) -> Column:
    """Two-digit UTC hour of day, '00' to '23'."""
    return F.lpad(utc_hour_of_day(ts).cast("string"), 2, "0")


def add_hours(ts, hours) -> Column:
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + h.cast("long") * F.lit(3_600_000_000))


def day_start(day) -> Column:
    """Midnight UTC at the start of a DATE."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * F.lit(86_400))
