"""National generation payloads: nested series of points per production type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.functions.time import hour_floor, parse_instant
from heliogrid.functions.values import nan_to_null
from heliogrid.schemas import SOLAR_TYPE


def series_points(payloads: DataFrame) -> DataFrame:
    """Every point of every series: file_id, series_index, production_type,
    point_index, start_date text and value (NaN kept)."""
    series = payloads.select(
        "file_id",
        F.posexplode("actual_generations_per_production_type").alias("series_index", "series"),
    )
    return series.select(
        "file_id",
        F.col("series_index").cast("int").alias("series_index"),
        F.col("series.production_type").alias("production_type"),
        F.posexplode("series.values").alias("point_index", "point"),
    ).select(
        "file_id",
        "series_index",
        "production_type",
        F.col("point_index").cast("int").alias("point_index"),
        F.col("point.start_date").alias("start_date"),
        F.col("point.value").alias("value"),
    )


def extract_solar_generation(payloads: DataFrame, production_type: str = SOLAR_TYPE) -> DataFrame:
    """National solar points from landed payloads.

    Only series whose type equals ``production_type`` exactly are kept; the
    filter sits between the two explodes so other series are never flattened.
    Points repeated across payloads all stay. Times keep their offset
    (so the two 02:00 local hours of the autumn clock change stay distinct);
    an unparseable time fails the job. NaN values become NULL.
    """
    series = payloads.select(
        "file_id",
        F.posexplode("actual_generations_per_production_type").alias("series_index", "series"),
    ).where(F.col("series.production_type") == F.lit(production_type))
    points = series.select(
        "file_id",
        "series_index",
        F.posexplode("series.values").alias("point_index", "point"),
    )
    return points.select(
        "file_id",
        F.col("series_index").cast("int").alias("series_index"),
        F.col("point_index").cast("int").alias("point_index"),
        parse_instant("point.start_date", "generation start_date").alias("timestamp"),
        nan_to_null("point.value").alias("solar_production_mw"),
    )


def generation_by_type_hourly(payloads: DataFrame) -> DataFrame:
    """Hourly mean output of every production type (exact type text, NULL type
    ignored), with the number of points per type and hour. No bounds."""
    pts = series_points(payloads).where(F.col("production_type").isNotNull())
    ts = parse_instant("start_date", "generation start_date")
    return (
        pts.select("production_type", hour_floor(ts).alias("timestamp"), nan_to_null("value").alias("value"))
        .where(F.col("timestamp").isNotNull())
        .groupBy("production_type", "timestamp")
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_points"))
    )
