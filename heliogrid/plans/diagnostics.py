"""Cross-feed diagnostics: overcounting, clock shifts, spelling variants and
duplicate payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.functions.time import add_hours, hour_floor, utc_hour_of_day
from heliogrid.functions.workers import normal_names
from heliogrid.operators import stats
from heliogrid.operators.timeseries import deal_out, regularize_series
from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.plans.profiling import daily_means
from heliogrid.session import materialize
from heliogrid.sources.landed import read_landed

PEAK_COLUMNS = ["ghi", "solar_production_mw", "solar_production_mw_csv"]


def daily_feed_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional solar total over national solar output, per day of the daily means."""
    d = daily_means(spark, data_dir)
    nat, reg = F.col("solar_production_mw"), F.col("solar_production_mw_csv")
    return d.select("day", nat, reg, F.when(nat != 0, reg / nat).alias("ratio"))


def peak_hours(dataset: DataFrame, columns: list[str]) -> DataFrame:
    long = stats.unpivot(dataset.select(utc_hour_of_day("timestamp").alias("hour"), *columns), ["hour"], columns)
    means = long.groupBy("variable", "hour").agg(F.avg("value").alias("mean"))
    return stats.argmax_hour(means, ["variable"], "hour", "mean")


def peak_hour_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour of day with the highest mean of each feed's solar signal."""
    return peak_hours(H.materialized_dataset(spark, data_dir), PEAK_COLUMNS)


def lag_scan(dataset: DataFrame, lags: range = range(-3, 4)) -> DataFrame:
    """Correlation of solar output at hour h with ghi at hour h + k, per lag k.

    Each ghi row is offered to the hours it pairs with (one per lag) and
    equi-joined with the solar rows on the hour; no pairs are enumerated.
    """
    ghi = dataset.where(F.col("ghi").isNotNull()).select(
        F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag_hours"), "timestamp", "ghi"
    ).select("lag_hours", add_hours("timestamp", -F.col("lag_hours")).alias("timestamp"), "ghi")
    solar = dataset.where(F.col("solar_production_mw").isNotNull()).select("timestamp", "solar_production_mw")
    pairs = ghi.join(solar, "timestamp", "inner")
    found = pairs.groupBy("lag_hours").agg(
        stats.pair_count("solar_production_mw", "ghi").alias("n"),
        stats.pearson("solar_production_mw", "ghi").alias("correlation"),
    )
    spark = dataset.sparkSession
    all_lags = spark.range(lags.start, lags.stop).select(F.col("id").cast("int").alias("lag_hours"))
    return F.broadcast(all_lags).join(found, "lag_hours", "left").select(
        "lag_hours", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "correlation"
    )


def irradiance_lag_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_scan(H.materialized_dataset(spark, data_dir))


def regional_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the UTC hour of day of highest mean regularized solar output."""
    series = H.regional_series(feeds.regional_readings(spark, data_dir))
    means = series.groupBy("region", utc_hour_of_day("timestamp").alias("hour")).agg(
        F.avg("solar_production_mw").alias("mean")
    )
    return stats.argmax_hour(means, ["region"], "hour", "mean")


def normal_name(names) -> "F.Column":
    """Pandas UDF: the normal form of each name (see ``normal_names``)."""
    return F.pandas_udf(normal_names, T.StringType())(names)


def spelling_variants(readings: DataFrame) -> DataFrame:
    """Normal forms with at least two distinct raw spellings.

    Rows are first counted per raw spelling (a partial aggregate), so the
    Python normalization runs once per distinct name, not once per row.
    """
    per_name = readings.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    normed = per_name.withColumn("norm_name", normal_name("region"))
    return (
        normed.groupBy("norm_name")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sort_array(F.collect_list("region")).alias("spellings"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def region_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling_variants(feeds.regional_readings(spark, data_dir))


def overcount_steps(readings: DataFrame) -> DataFrame:
    """Regional solar output per hour after each step towards the total.

    Columns, for every hour of the regional series: ``raw_total`` (all
    readings), ``distinct_total`` (one value per region and time),
    ``hourly_total`` (hourly means), ``interpolated_total`` (gaps filled) and
    ``unified_total`` (the same with all spellings of a region as one).

    Readings are parsed once and summed per region and time; every step
    starts from these sums, which are written.
    """
    solar = "solar_production_mw"
    known = readings.where("region is not null and timestamp is not null")
    # Dealt out first: few readings share a region and time, so that sums before
    # the shuffle would only fill each task's memory.
    near = deal_out(known.select("region", "timestamp", solar), "region", "timestamp")
    sums = materialize(near.groupBy("region", "timestamp").agg(F.sum(solar).alias("total"), F.count(solar).alias("n")))
    exact = sums.withColumn(solar, F.try_divide("total", "n"))
    names = sums.select("region").distinct().withColumn("norm_name", normal_name("region"))
    named = sums.join(names, "region").select(F.col("norm_name").alias("region"), "timestamp", "total", "n")
    unified = deal_out(named, "region", "timestamp").groupBy("region", "timestamp").agg(
        F.try_divide(F.sum("total"), F.sum("n")).alias(solar)
    )
    steps = {
        "raw_total": sums.select("timestamp", F.col("total").alias(solar)),
        "distinct_total": exact,
        "hourly_total": regularize_series(exact, ["region"], "timestamp", [solar], interpolate=False),
        "interpolated_total": regularize_series(exact, ["region"], "timestamp", [solar]),
        "unified_total": regularize_series(unified, ["region"], "timestamp", [solar]),
    }
    stacked = None
    for name, df in steps.items():
        part = df.select(hour_floor("timestamp").alias("timestamp"), F.lit(name).alias("step"), F.col(solar).alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    totals = [F.coalesce(F.sum(F.when(F.col("step") == name, F.col("value"))), F.lit(0.0)).alias(name) for name in steps]
    hours = stacked.groupBy("timestamp").agg(*totals, F.count_if(F.col("step") == "interpolated_total").alias("in_series"))
    return hours.where("in_series > 0").drop("in_series")


def regional_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where repeated readings or misspelt regions inflate the regional total."""
    return overcount_steps(feeds.regional_readings(spark, data_dir))


def duplicate_payload_groups(payloads: DataFrame) -> DataFrame:
    """Groups of payload rows equal in every column but file_id.

    Grouping compares nested series and points in order; NULL equals NULL and
    NaN equals NaN (grouping normalizes floating-point keys).
    """
    content = [c for c in payloads.columns if c != "file_id"]
    return (
        payloads.groupBy(*content)
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.count(F.lit(1)).alias("n_copies"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        )
        .where(F.col("n_copies") >= 2)
        .select("first_file_id", "n_copies", "file_ids")
    )


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_payload_groups(read_landed(spark, data_dir, "generation_payloads"))
