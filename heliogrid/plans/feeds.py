"""The three parsed feeds of a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliogrid.session import pin_utc
from heliogrid.sources.generation import extract_solar_generation as _extract_solar
from heliogrid.sources.irradiance import extract_irradiance_points as _extract_irradiance
from heliogrid.sources.landed import read_landed, spread
from heliogrid.sources.parsed import parsed_lines
from heliogrid.sources.regional import line_counts_of, quarantine_of, readings_of


def national_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return _extract_solar(read_landed(spark, data_dir, "generation_payloads"))


def irradiance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return _extract_irradiance(spread(read_landed(spark, data_dir, "irradiance_payloads")))


def regional_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed regional readings; files that were parsed before are not parsed again."""
    pin_utc(spark)
    return readings_of(parsed_lines(spark, data_dir))


def regional_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return spread(read_landed(spark, data_dir, "regional_export_lines"))


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_landed(spark, data_dir, "landed_files")


# ------------------------------------------------------------------ jobs


def parse_regional_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed regional readings from the raw export lines."""
    return regional_readings(spark, data_dir)


def count_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed regional file: lines, parsed rows and rejected lines."""
    pin_utc(spark)
    return line_counts_of(parsed_lines(spark, data_dir))


def quarantine_regional_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional lines that yield no usable reading, with the reason.

    They are written to their own table so bad input can be inspected and
    resent; the returned rows are that table.
    """
    from heliogrid.session import output_dir

    pin_utc(spark)
    path = output_dir(spark, "quarantined_regional_lines", data_dir)
    quarantine_of(parsed_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def extract_solar_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """National solar points from the landed generation payloads."""
    return national_points(spark, data_dir)


def extract_irradiance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site object and array position of the irradiance payloads."""
    return irradiance_points(spark, data_dir)


def generation_by_type_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean output of every production type."""
    from heliogrid.sources.generation import generation_by_type_hourly as by_type

    pin_utc(spark)
    return by_type(read_landed(spark, data_dir, "generation_payloads"))
