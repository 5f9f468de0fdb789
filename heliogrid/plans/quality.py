"""Data-quality reports: feed checks, period coverage, bounds, NULLs, gaps, duplicates.

Each report returns a small table, with zero counts included, instead of
only logging or raising.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.functions.time import day_start, hour_floor, parse_instant, utc_date
from heliogrid.functions.values import to_decimal
from heliogrid.operators.cleaning import dedup_auto, find_duplicates
from heliogrid.operators.stats import long_counts
from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.schemas import EXPECTED_COLUMNS, HOURLY_COLUMNS, MAXIMA
from heliogrid.session import materialize
from heliogrid.sources.landed import read_landed
from heliogrid.sources.regional import REGIONAL_FIELDS, classify_lines


class FeedCheckError(RuntimeError):
    """A parsed feed is empty or lacks an expected column."""


def missing_columns(df: DataFrame, source: str) -> list[str]:
    return [c for c in EXPECTED_COLUMNS[source] if c not in df.columns]


def require_feeds(national: DataFrame, irradiance: DataFrame, regional: DataFrame) -> None:
    """Fail before the merge when a feed lacks a column or has no rows.

    The column check reads only schemas; the emptiness check is one job that
    stops at the first row of each feed.
    """
    frames = {"national": national, "irradiance": irradiance, "regional": regional}
    for source, df in frames.items():
        missing = missing_columns(df, source)
        if missing:
            raise FeedCheckError(f"{source} feed lacks columns {missing}")
    probe = None
    for source, df in frames.items():
        one = df.limit(1).select(F.lit(source).alias("source"))
        probe = one if probe is None else probe.unionByName(one)
    present = {r["source"] for r in probe.collect()}
    for source in frames:
        if source not in present:
            raise FeedCheckError(f"{source} feed has no rows")


def feed_checks(national: DataFrame, irradiance: DataFrame, regional: DataFrame) -> DataFrame:
    """One row per feed: source, n_rows, missing_columns, ok.

    n_rows counts national points, distinct irradiance times (the site-averaged
    table) and regional readings.
    """
    spark = national.sparkSession
    parts = []
    for source, df in (("national", national), ("irradiance", irradiance), ("regional", regional)):
        missing = missing_columns(df, source)
        if source == "irradiance" and "timestamp" in df.columns:
            n = df.agg(F.count_distinct("timestamp").alias("n_rows"))
        else:
            n = df.agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(
            n.select(
                F.lit(source).alias("source"),
                F.col("n_rows").cast("long").alias("n_rows"),
                F.array(*[F.lit(m) for m in missing]).cast(T.ArrayType(T.StringType())).alias("missing_columns"),
                ((F.col("n_rows") > 0) & F.lit(not missing)).alias("ok"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    del spark
    return out


def check_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and missing columns of each parsed feed."""
    return feed_checks(
        feeds.national_points(spark, data_dir),
        feeds.irradiance_points(spark, data_dir),
        feeds.regional_readings(spark, data_dir),
    )


def coverage(df: DataFrame, source: str, start: dt.date, end: dt.date) -> DataFrame:
    """ts_min, ts_max and whether the feed misses the period entirely.

    It tests overlap, not containment, against midnight UTC of both dates, so
    data starting after 00:00 on the end date counts as out of range.
    """
    lo = day_start(F.lit(start))
    hi = day_start(F.lit(end))
    agg = df.where(F.col("timestamp").isNotNull()).agg(
        F.min("timestamp").alias("ts_min"), F.max("timestamp").alias("ts_max")
    )
    return agg.select(
        F.lit(source).alias("source"),
        "ts_min",
        "ts_max",
        F.coalesce((F.col("ts_min") > hi) | (F.col("ts_max") < lo), F.lit(True)).alias("out_of_range"),
    )


def check_period_coverage(spark: SparkSession, data_dir: str,
                          start: dt.date = dt.date(2025, 10, 21),
                          end: dt.date = dt.date(2025, 10, 31)) -> DataFrame:
    """Whether each feed's time range overlaps the requested period."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    irr = feeds.irradiance_points(spark, data_dir)
    parts = [
        coverage(feeds.national_points(spark, data_dir), "national", start, end),
        coverage(irr, "irradiance", start, end),
        coverage(feeds.regional_readings(spark, data_dir), "regional", start, end),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def bounds_counts(df: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """Per column: values below 0 and above the maximum, in one aggregate."""
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c) < 0).alias(f"{c}__neg"))
        aggs.append(F.count_if(F.col(c) > F.lit(MAXIMA[c])).alias(f"{c}__above"))
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__neg").alias("n_negative"),
            F.col(f"{c}__above").alias("n_above"),
            F.lit(float(MAXIMA[c])).alias("max_allowed"),
        )
        for c in columns
    ]))
    return wide.select(rows).select(F.lit(source).alias("source"), "column", "n_negative", "n_above", "max_allowed")


def bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hourly values each branch's bounds will clip or null."""
    nat = H.national_means(feeds.national_points(spark, data_dir))
    irr = H.irradiance_means(feeds.irradiance_points(spark, data_dir))
    reg = H.regional_totals_means(H.regional_series(feeds.regional_readings(spark, data_dir)))
    return (
        bounds_counts(nat, "national", ["solar_production_mw"])
        .unionByName(bounds_counts(irr, "irradiance", H.IRRADIANCE_MEASURES))
        .unionByName(bounds_counts(reg, "regional", list(H.REGIONAL_TOTALS.values())))
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, n_null, n_rows for each column, in one aggregate."""
    wide = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    return long_counts(wide, columns, "column", "n_null").select(
        "column", "n_null", F.col("__n").alias("n_rows")
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the merged hourly dataset."""
    return null_counts(H.build_hourly_dataset(spark, data_dir), HOURLY_COLUMNS)


def gap_report(grid: DataFrame, key: str = "region", ts: str = "timestamp",
               value: str = "solar_production_mw") -> DataFrame:
    """Per key: grid span, empty hours, longest run of empty hours and the
    empty hours before the first value, from a resampled (not interpolated) grid.

    Runs are found with a running count of known values (gaps-and-islands),
    using windows over each key's hourly grid, which is bounded by its span.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(ts)
    empty = F.col(value).isNull()
    marked = grid.select(
        key, ts, empty.alias("_empty"),
        F.count(F.col(value)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_known_before"),
    )
    runs = (
        marked.where("_empty")
        .groupBy(key, "_known_before")
        .agg(F.count(F.lit(1)).alias("_run"))
    )
    longest = runs.groupBy(key).agg(
        F.max("_run").alias("longest_gap_hours"),
        F.sum(F.when(F.col("_known_before") == 0, F.col("_run"))).alias("_leading"),
    )
    totals = grid.groupBy(key).agg(
        F.min(ts).alias("first_hour"),
        F.max(ts).alias("last_hour"),
        F.count(F.lit(1)).alias("n_grid_hours"),
        F.count_if(empty).alias("n_empty_solar"),
    )
    return totals.join(longest, key, "left").select(
        key,
        "first_hour",
        "last_hour",
        "n_grid_hours",
        "n_empty_solar",
        F.coalesce("longest_gap_hours", F.lit(0)).cast("long").alias("longest_gap_hours"),
        F.coalesce("_leading", F.lit(0)).cast("long").alias("n_leading_null"),
    )


def regional_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, how much of its hourly grid had no solar reading."""
    grid = H.regional_series(feeds.regional_readings(spark, data_dir), interpolate=False)
    return gap_report(grid)


def duplicate_point_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: national points and payloads feeding it and their disagreement."""
    pts = feeds.national_points(spark, data_dir).where(F.col("timestamp").isNotNull())
    v = F.col("solar_production_mw")
    return (
        pts.groupBy(hour_floor("timestamp").alias("timestamp"))
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.count_distinct("file_id").alias("n_files"),
            F.count_if(v.isNull()).alias("n_null"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        )
        .withColumn("spread", F.col("max_value") - F.col("min_value"))
    )


def find_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional readings whose region and time already occurred earlier
    (by file_id, then line_no); NULL times repeat each other."""
    readings = feeds.regional_readings(spark, data_dir)
    dups = find_duplicates(readings, ["region", "timestamp"], ["file_id", "line_no"])
    return dups.select("file_id", "line_no", "region", "timestamp", "solar_production_mw", "consumption_mw")


FEED_TABLES = {
    "generation": "generation_payloads",
    "irradiance": "irradiance_payloads",
    "regional": "regional_export_lines",
}


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each landed file arrived after its period closed, and how many
    rows it has in its feed table (0 for failed files)."""
    from heliogrid.sources.landed import read_landed

    landed = feeds.landed_files(spark, data_dir)
    counts = None
    for feed, table in FEED_TABLES.items():
        c = (
            read_landed(spark, data_dir, table)
            .groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("n_feed_rows"))
            .withColumn("feed", F.lit(feed))
        )
        counts = c if counts is None else counts.unionByName(c)
    close = day_start(F.date_add("period_end", 1))
    lateness = (F.unix_micros("landed_at") - F.unix_micros(close)) / F.lit(3_600_000_000.0)
    return landed.join(counts, ["file_id", "feed"], "left").select(
        "file_id",
        "feed",
        close.alias("period_close"),
        "landed_at",
        lateness.alias("lateness_hours"),
        F.coalesce("n_feed_rows", F.lit(0)).cast("long").alias("n_feed_rows"),
    )


def merge_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full record per region and time: readings that were sent again are
    averaged, and the kind of value is taken from the first line that has one."""
    fields = {**REGIONAL_FIELDS, "wind_text": "Eolien (MW)", "nature": "Nature"}
    lines = classify_lines(feeds.regional_lines(spark, data_dir), fields).where("is_row and not is_repeated_header")
    readings = lines.select(
        F.col("region_text").alias("region"),
        parse_instant("time_text", "regional time").alias("timestamp"),
        to_decimal("solar_text").alias("solar_production_mw"),
        to_decimal("consumption_text").alias("consumption_mw"),
        to_decimal("wind_text").alias("wind_production_mw"),
        "nature",
        F.struct("file_id", "line_no").alias("line_order"),
    )
    return dedup_auto(readings, ["region", "timestamp"], order_by="line_order")


def regional_feeder_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and UTC day: the lines with a measure and their distinct
    minutes. Days without any have zeros, up to the last day of all regions, so
    a region that stopped sending stands out."""
    measured = F.col("solar_production_mw").isNotNull() | F.col("consumption_mw").isNotNull()
    readings = feeds.regional_readings(spark, data_dir).where("region is not null and timestamp is not null").where(measured)
    minute = F.floor(F.unix_micros("timestamp") / 60_000_000)
    daily = readings.groupBy("region", utc_date("timestamp").alias("day")).agg(
        F.count_distinct(minute).alias("n_minutes"), F.count(F.lit(1)).alias("n_lines")
    )
    daily = materialize(daily)
    last = daily.agg(F.max("day")).scalar()
    days = daily.groupBy("region").agg(F.min("day").alias("first")).select("region", F.explode(F.sequence("first", last)).alias("day"))
    return days.join(daily, ["region", "day"], "left").na.fill(0, ["n_minutes", "n_lines"])


def site_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather site: number, mean and sample deviation of the hourly
    differences between its ghi and the average over all sites."""
    average = H.irradiance_hourly(spark, data_dir).select("timestamp", F.col("ghi").alias("average"))
    hours = H.site_hourly_irradiance(spark, data_dir).join(average, "timestamp")
    difference = F.col("ghi") - F.col("average")
    found = hours.groupBy("site_id").agg(
        F.count(difference).alias("n_hours"), F.avg(difference).alias("mean_diff"), F.stddev_samp(difference).alias("sd_diff")
    )
    sites = read_landed(spark, data_dir, "irradiance_payloads").select("site_id").distinct()
    return sites.join(found, "site_id", "left").na.fill(0, ["n_hours"])
