"""Runs for a requested period: period checks and feed filters."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.time import try_parse_instant, utc_date
from heliogrid.plans import feeds

log = logging.getLogger(__name__)

DEFAULT_START = dt.date(2025, 10, 21)
DEFAULT_END = dt.date(2025, 10, 31)

# The national service is asked for whole local days with a fixed offset,
# the same in summer and in winter.
NATIONAL_OFFSET = "+02:00"


def check_period(start: dt.date, end: dt.date, today: dt.date | None = None) -> None:
    """``start`` after ``end`` is an error; a date in the future only warns."""
    if start > end:
        raise ValueError(f"period start {start} is after its end {end}")
    today = today or dt.datetime.now(dt.timezone.utc).date()
    for name, d in (("start", start), ("end", end)):
        if d > today:
            log.warning("period %s %s is in the future", name, d)


def _instant(text: str) -> Column:
    return try_parse_instant(F.lit(text))


def national_window(start: dt.date, end: dt.date, offset: str = NATIONAL_OFFSET) -> tuple[Column, Column]:
    """Instants ``start 00:00:00`` and ``end 23:59:59`` at a fixed offset."""
    return _instant(f"{start.isoformat()}T00:00:00{offset}"), _instant(f"{end.isoformat()}T23:59:59{offset}")


def national_in_period(points: DataFrame, start: dt.date, end: dt.date, offset: str = NATIONAL_OFFSET) -> DataFrame:
    lo, hi = national_window(start, end, offset)
    ts = F.col("timestamp")
    return points.where((ts >= lo) & (ts <= hi))


def irradiance_in_period(points: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    day = utc_date("timestamp")
    return points.where((day >= F.lit(start)) & (day <= F.lit(end)))


def filter_period_points(spark: SparkSession, data_dir: str,
                         start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """National points in the fixed-offset day window and irradiance points of
    whole UTC days, stacked with a feed label."""
    check_period(start, end)
    nat = national_in_period(feeds.national_points(spark, data_dir), start, end).select(
        F.lit("national").alias("feed"),
        F.col("file_id").alias("file_ref"),
        "series_index",
        F.col("point_index").alias("row_ref"),
        "timestamp",
        F.col("solar_production_mw").alias("value"),
    )
    irr = irradiance_in_period(feeds.irradiance_points(spark, data_dir), start, end).select(
        F.lit("irradiance").alias("feed"),
        F.col("payload_id").alias("file_ref"),
        F.lit(0).alias("series_index"),
        F.col("position").alias("row_ref"),
        "timestamp",
        F.col("ghi").alias("value"),
    )
    return nat.unionByName(irr)
