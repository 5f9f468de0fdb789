"""What changed between two stored versions of the hourly dataset."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.schemas import HOURLY_COLUMNS
from heliogrid.session import materialize, pin_utc
from heliogrid.sources.generation import extract_solar_generation
from heliogrid.sources.irradiance import extract_irradiance_points
from heliogrid.sources.landed import read_landed
from heliogrid.sources.parsed import parsed_lines
from heliogrid.sources.regional import readings_of

DEFAULT_AS_OF = dt.datetime(2025, 11, 10, tzinfo=dt.timezone.utc)
# Smaller differences come from the order in which values were added up.
TOLERANCE = 1e-6


def dataset_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """The hourly dataset as the files landed up to ``as_of`` gave it; empty
    where one feed had no file yet."""
    pin_utc(spark)
    landed = feeds.landed_files(spark, data_dir).where(F.col("landed_at") <= F.lit(as_of)).select("file_id").distinct()
    payloads, sites, lines = (
        df.join(landed, "file_id", "left_semi")
        for df in (
            read_landed(spark, data_dir, "generation_payloads"),
            read_landed(spark, data_dir, "irradiance_payloads"),
            parsed_lines(spark, data_dir),
        )
    )
    return H.build_hourly(extract_solar_generation(payloads), extract_irradiance_points(sites), readings_of(lines)).dataset


def compare_datasets(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per hour and measure that differs, with both values.

    ``change`` is ``added`` or ``removed`` where only one version has the hour;
    all its measures are then listed. It is ``changed`` where exactly one value
    is NULL or the two differ by more than ``TOLERANCE``.
    """
    measures = [c for c in HOURLY_COLUMNS if c != "timestamp"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("timestamp", F.struct(*[F.col(m).cast("double").alias(m) for m in measures]).alias(name))

    both = side(old, "old").join(side(new, "new"), "timestamp", "full_outer")
    values = [F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in measures]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = both.select("timestamp", change.alias("change"), F.inline(F.array(*values)))
    one_null = F.col("old_value").isNull() != F.col("new_value").isNull()
    apart = F.coalesce(F.abs(F.col("old_value") - F.col("new_value")) > TOLERANCE, F.lit(False))
    return rows.where((F.col("change") != "changed") | one_null | apart).select(
        "timestamp", "measure", "change", "old_value", "new_value"
    )


def hourly_dataset_diff(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What files that landed after ``as_of`` changed in the hourly dataset.
    Both versions are stored first and compared as stored."""
    old = materialize(dataset_as_of(spark, data_dir, as_of))
    return compare_datasets(old, materialize(H.build_hourly_dataset(spark, data_dir)))
