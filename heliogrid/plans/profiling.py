"""Profiling of the hourly dataset and of the regional series.

Summaries, box statistics, daily means and z-scores, trend and correlations,
hour-of-day profiles, and sketch quantiles of raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.time import hour_label, utc_date, utc_hour_of_day
from heliogrid.operators import stats
from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.schemas import MEASURES

DAILY_COLUMNS = ["ghi", "solar_production_mw", "solar_production_mw_csv"]
DAILY_Z = {"ghi": "ghi_z", "solar_production_mw": "national_z", "solar_production_mw_csv": "regional_z"}
PROFILE_COLUMNS = ["dni", "solar_production_mw", "solar_production_mw_csv"]

# ------------------------------------------------------------------ on a dataset


def describe_dataset(dataset: DataFrame) -> DataFrame:
    long = stats.unpivot(dataset, ["timestamp"], MEASURES)
    return stats.describe(long, ["variable"])


def box_dataset(dataset: DataFrame) -> DataFrame:
    long = stats.unpivot(dataset, ["timestamp"], MEASURES)
    return stats.tukey_box(long, ["variable"])


def daily_means_of(dataset: DataFrame) -> DataFrame:
    """Per UTC day, means over hours complete in ghi and both solar columns."""
    complete = dataset.dropna(how="any", subset=DAILY_COLUMNS)
    return complete.groupBy(utc_date("timestamp").alias("day")).agg(
        *[F.avg(c).alias(c) for c in DAILY_COLUMNS],
        F.count(F.lit(1)).alias("n_hours"),
    )


def daily_zscores_of(daily: DataFrame) -> DataFrame:
    z = stats.zscore_columns(daily, DAILY_COLUMNS, rename=DAILY_Z)
    return z.select("day", *DAILY_Z.values())


def daily_correlations_of(daily_z: DataFrame) -> DataFrame:
    pairs = {"ghi_national": ("ghi_z", "national_z"), "national_regional": ("national_z", "regional_z")}
    wide = daily_z.agg(*[
        F.struct(
            F.lit(name).alias("pair"),
            stats.pair_count(x, y).alias("n"),
            stats.pearson(x, y).alias("correlation"),
        ).alias(name)
        for name, (x, y) in pairs.items()
    ])
    return wide.select(F.inline(F.array(*[F.col(n) for n in pairs])))


def daily_trend_of(daily_z: DataFrame) -> DataFrame:
    slope, intercept = stats.ols_line("national_z", "ghi_z")
    return daily_z.agg(
        stats.pair_count("ghi_z", "national_z").alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )


def hourly_profile_of(dataset: DataFrame) -> DataFrame:
    """Per UTC hour label and variable: linear quartiles and whiskers of the
    column z-scores of dni and both production columns."""
    z = stats.zscore_columns(dataset, PROFILE_COLUMNS, rename={c: c for c in PROFILE_COLUMNS})
    long = stats.unpivot(z.select(hour_label("timestamp").alias("hour"), *PROFILE_COLUMNS), ["hour"], PROFILE_COLUMNS)
    return stats.quartile_box(long, ["hour", "variable"])


def long_format_of(dataset: DataFrame) -> DataFrame:
    wide = dataset.select("timestamp", hour_label("timestamp").alias("hour"), *MEASURES)
    return stats.unpivot(wide, ["timestamp", "hour"], MEASURES)


def zscores_of(dataset: DataFrame) -> DataFrame:
    z = stats.zscore_columns(dataset, MEASURES)
    return z.select("timestamp", *[f"{c}_z" for c in MEASURES])


# ------------------------------------------------------------------ jobs


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, min, max, mean, exact median and sample sd of each measure."""
    return describe_dataset(H.materialized_dataset(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey hinges, median, whiskers and outlier count of each measure."""
    return box_dataset(H.materialized_dataset(spark, data_dir))


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, means of ghi and both solar columns over complete hours."""
    return daily_means_of(H.materialized_dataset(spark, data_dir))


def daily_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_zscores_of(daily_means(spark, data_dir))


def daily_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_correlations_of(daily_zscores(spark, data_dir))


def daily_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trend_of(daily_zscores(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_profile_of(H.materialized_dataset(spark, data_dir))


def hourly_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_format_of(H.materialized_dataset(spark, data_dir))


def hourly_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return zscores_of(H.materialized_dataset(spark, data_dir))


def regional_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and UTC day: means of the regularized hourly series and
    the number of grid hours."""
    series = H.regional_series(feeds.regional_readings(spark, data_dir))
    return series.groupBy("region", utc_date("timestamp").alias("day")).agg(
        *[F.avg(c).alias(c) for c in H.REGIONAL_MEASURES],
        F.count(F.lit(1)).alias("n_hours"),
    )


def regional_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    series = H.regional_series(feeds.regional_readings(spark, data_dir))
    long = stats.unpivot(series, ["region", "timestamp"], H.REGIONAL_MEASURES)
    return stats.describe(long, ["region", "variable"])


def site_daily_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather site: days where both the site's daily ghi and the national
    daily solar mean exist, and their Pearson correlation."""
    site = H.site_hourly_irradiance(spark, data_dir)
    site_daily = site.groupBy("site_id", utc_date("timestamp").alias("day")).agg(F.avg("ghi").alias("ghi"))
    nat = H.national_hourly(spark, data_dir)
    nat_daily = nat.groupBy(utc_date("timestamp").alias("day")).agg(F.avg("solar_production_mw").alias("national"))
    pairs = site_daily.join(nat_daily, "day", "inner")
    return pairs.groupBy("site_id").agg(
        stats.pair_count("ghi", "national").alias("n_days"),
        stats.pearson("ghi", "national").alias("correlation"),
    )


def approx_regional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = feeds.regional_readings(spark, data_dir).where(F.col("region").isNotNull())
    return stats.approx_quantiles(readings, ["region"], "solar_production_mw",
                                  {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def approx_site_irradiance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = feeds.irradiance_points(spark, data_dir).where(F.col("ghi") > 0)
    return stats.approx_quantiles(pts, ["site_id"], "ghi", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def approx_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = feeds.regional_readings(spark, data_dir).where(
        F.col("timestamp").isNotNull() & F.col("solar_production_mw").isNotNull()
    )
    with_hour = readings.select(utc_hour_of_day("timestamp").alias("hour"), "solar_production_mw")
    return stats.approx_quantiles(with_hour, ["hour"], "solar_production_mw",
                                  {"q1": 0.25, "median": 0.5, "q3": 0.75})


# ------------------------------------------------------------------ the full report

REPORT_SCHEMA = "section string, variable string, key string, metric string, value double"


def _long(df: DataFrame, section: str, variable, key, metrics: list[str]) -> DataFrame:
    """Rows (section, variable, key, metric, value) from a wide statistics table."""
    wide = df.select(
        F.lit(section).alias("section"),
        (variable if not isinstance(variable, str) else F.lit(variable)).cast("string").alias("variable"),
        (key if not isinstance(key, str) else F.lit(key)).cast("string").alias("key"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return wide.unpivot(["section", "variable", "key"], metrics, "metric", "value")


def profile_report_of(dataset: DataFrame) -> DataFrame:
    """Every profiling result of a dataset as one long table: summaries, box
    statistics, daily means and z-scores, trend, correlations and
    hour-of-day profiles."""
    summary = describe_dataset(dataset)
    box = box_dataset(dataset)
    daily = daily_means_of(dataset)
    daily_z = daily_zscores_of(daily)
    parts = [
        _long(summary, "summary", F.col("variable"), "", ["n", "min", "max", "mean", "median", "sd"]),
        _long(box, "box", F.col("variable"), "",
              ["n", "lower_hinge", "median", "upper_hinge", "lower_whisker", "upper_whisker", "n_outliers"]),
        _long(daily, "daily_mean", "", F.col("day"), DAILY_COLUMNS + ["n_hours"]),
        _long(daily_z, "daily_zscore", "", F.col("day"), list(DAILY_Z.values())),
        _long(daily_trend_of(daily_z), "trend", "national_z~ghi_z", "", ["n", "slope", "intercept"]),
        _long(daily_correlations_of(daily_z), "correlation", F.col("pair"), "", ["n", "correlation"]),
        _long(hourly_profile_of(dataset), "hourly_profile", F.col("variable"), F.col("hour"),
              ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dataset as written to CSV (read back with the loader's rules)."""
    from heliogrid.plans.export import read_dataset_csv
    from heliogrid.session import materialize

    return profile_report_of(materialize(read_dataset_csv(spark, data_dir)))
