"""Next-day forecasts of every region's solar output from irradiance.

A region's output is taken as proportional to global irradiance. The factor is
the median ratio of the two over its daylight hours: a reading in a wrong unit
hardly moves it, and it needs a day of readings only, where boosted trees would
need months and a model for each of many regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.time import day_start, utc_date
from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.plans.corrections import united_readings
from heliogrid.session import materialize

# At dawn and dusk the ratio of two small numbers says little.
DAYLIGHT_GHI = 20.0
LEAST_HOURS = 24


def forecast_last_day(regional: DataFrame, irradiance: DataFrame, least_hours: int = LEAST_HOURS) -> DataFrame:
    """(region, timestamp, n_train, actual, predicted) for the last UTC day of ``irradiance``.

    ``regional`` has each region's hourly solar_production_mw. Only hours before
    the forecast day are learned from; regions with fewer than ``least_hours`` of
    them have no forecast, and those without known daylight hours are expected
    to give nothing.
    """
    day = irradiance.agg(F.max(utc_date("timestamp"))).scalar()
    complete = irradiance.dropna(subset=H.IRRADIANCE_MEASURES).select("timestamp", "ghi")
    output = regional.select("region", "timestamp", F.col("solar_production_mw").alias("actual"))
    past = output.where("actual is not null").join(complete.where(F.col("timestamp") < day_start(day)), "timestamp")
    # A group has one row per hour at most.
    ratio = F.median(F.when(F.col("ghi") > DAYLIGHT_GHI, F.col("actual") / F.col("ghi")))
    models = past.groupBy("region").agg(F.count("*").alias("n_train"), ratio.alias("ratio")).where(F.col("n_train") >= least_hours)
    # At most 24 hours, given to every region.
    hours = complete.where(utc_date("timestamp") == day).agg(F.collect_list(F.struct("timestamp", "ghi"))).scalar()
    predicted = F.greatest(F.lit(0.0), F.coalesce("ratio", F.lit(0.0)) * F.col("ghi"))
    forecasts = models.select("region", "n_train", "ratio", F.inline(hours)).withColumn("predicted", predicted)
    known = output.where(utc_date("timestamp") == day)
    return forecasts.join(known, ["region", "timestamp"], "left").select("region", "timestamp", "n_train", "actual", "predicted")


def forecast_regions_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day of irradiance for every region, spellings united."""
    regional = H.regional_series(united_readings(feeds.regional_readings(spark, data_dir)), interpolate=False)
    return forecast_last_day(materialize(regional), materialize(H.irradiance_hourly(spark, data_dir)))
