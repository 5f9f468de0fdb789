"""Report, profiling, diagnostic and export jobs against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from heliogrid.plans import diagnostics, export, period, profiling, quality, reports_sql

CASES = {
    "filter_period_points": (period.filter_period_points, reports_sql.FILTER_PERIOD_POINTS_SQL),
    "late_file_report": (quality.late_file_report, reports_sql.LATE_FILE_REPORT_SQL),
    "check_feed_frames": (quality.check_feed_frames, reports_sql.CHECK_FEED_FRAMES_SQL),
    "check_period_coverage": (quality.check_period_coverage, reports_sql.CHECK_PERIOD_COVERAGE_SQL),
    "bounds_report": (quality.bounds_report, reports_sql.BOUNDS_REPORT_SQL),
    "null_report": (quality.null_report, reports_sql.NULL_REPORT_SQL),
    "regional_gap_report": (quality.regional_gap_report, reports_sql.REGIONAL_GAP_REPORT_SQL),
    "duplicate_point_report": (quality.duplicate_point_report, reports_sql.DUPLICATE_POINT_REPORT_SQL),
    "describe_measures": (profiling.describe_measures, reports_sql.DESCRIBE_MEASURES_SQL),
    "box_stats": (profiling.box_stats, reports_sql.BOX_STATS_SQL),
    "daily_zscores": (profiling.daily_zscores, reports_sql.DAILY_ZSCORES_SQL),
    "daily_correlations": (profiling.daily_correlations, reports_sql.DAILY_CORRELATIONS_SQL),
    "daily_trend_fit": (profiling.daily_trend_fit, reports_sql.DAILY_TREND_FIT_SQL),
    "daily_feed_ratio": (diagnostics.daily_feed_ratio, reports_sql.DAILY_FEED_RATIO_SQL),
    "hourly_long_format": (profiling.hourly_long_format, reports_sql.HOURLY_LONG_FORMAT_SQL),
    "hourly_zscores": (profiling.hourly_zscores, reports_sql.HOURLY_ZSCORES_SQL),
    "hourly_profile": (profiling.hourly_profile, reports_sql.HOURLY_PROFILE_SQL),
    "regional_daily_means": (profiling.regional_daily_means, reports_sql.REGIONAL_DAILY_MEANS_SQL),
    "regional_describe": (profiling.regional_describe, reports_sql.REGIONAL_DESCRIBE_SQL),
    "regional_peak_hour": (diagnostics.regional_peak_hour, reports_sql.REGIONAL_PEAK_HOUR_SQL),
    "peak_hour_by_feed": (diagnostics.peak_hour_by_feed, reports_sql.PEAK_HOUR_BY_FEED_SQL),
    "irradiance_lag_scan": (diagnostics.irradiance_lag_scan, reports_sql.IRRADIANCE_LAG_SCAN_SQL),
    "site_daily_correlation": (profiling.site_daily_correlation, reports_sql.SITE_DAILY_CORRELATION_SQL),
    "duplicate_payloads": (diagnostics.duplicate_payloads, reports_sql.DUPLICATE_PAYLOADS_SQL),
    "region_spelling_variants": (diagnostics.region_spelling_variants, reports_sql.REGION_SPELLING_VARIANTS_SQL),
    "store_regional_readings": (export.store_regional_readings, reports_sql.STORE_REGIONAL_READINGS_SQL),
    "write_dataset_csv": (export.write_dataset_csv, reports_sql.DATASET_SQL),
    "write_dataset_json": (export.write_dataset_json, reports_sql.DATASET_SQL),
    "export_period_dataset": (export.export_period_dataset, reports_sql.EXPORT_PERIOD_DATASET_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(name, spark, sf001, duck001):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck001, sql)


def test_store_is_idempotent(spark, sf001):
    first = export.store_regional_readings(spark, sf001).count()
    again = export.store_regional_readings(spark, sf001)
    assert again.count() == first
    assert again.groupBy("file_id", "line_no").count().where("count > 1").count() == 0


def test_store_adds_new_files_and_keeps_others(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from compare import diff_rows, rows_of_spark
    from heliogrid.plans import feeds

    readings = feeds.regional_readings(spark, sf001)
    ids = sorted(r[0] for r in readings.select("file_id").distinct().collect())
    first, second = ids[: len(ids) // 2], ids[len(ids) // 2:]
    table = str(tmp_path / "stored")
    export.store_readings(readings.where(F.col("file_id").isin(first)), table)
    before = rows_of_spark(export.stored_table(spark, table))
    export.store_readings(readings.where(F.col("file_id").isin(second)), table)
    after = export.stored_table(spark, table)
    assert not diff_rows(rows_of_spark(after.where(F.col("file_id").isin(first))), before)
    expected = readings.withColumn("day", F.to_date("timestamp")).select(*export.STORED_COLUMNS)
    assert not diff_rows(rows_of_spark(after), rows_of_spark(expected))
