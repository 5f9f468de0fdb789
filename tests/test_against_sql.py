"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from heliogrid.plans import feeds, hourly, hourly_sql, quality

CASES = {
    "extract_solar_generation": (feeds.extract_solar_generation, hourly_sql.EXTRACT_SOLAR_GENERATION_SQL),
    "extract_irradiance_points": (feeds.extract_irradiance_points, hourly_sql.EXTRACT_IRRADIANCE_POINTS_SQL),
    "parse_regional_lines": (feeds.parse_regional_lines, hourly_sql.PARSE_REGIONAL_LINES_SQL),
    "count_rejected_lines": (feeds.count_rejected_lines, hourly_sql.COUNT_REJECTED_LINES_SQL),
    "quarantine_regional_lines": (feeds.quarantine_regional_lines, hourly_sql.QUARANTINE_REGIONAL_LINES_SQL),
    "generation_by_type_hourly": (feeds.generation_by_type_hourly, hourly_sql.GENERATION_BY_TYPE_HOURLY_SQL),
    "national_hourly": (hourly.national_hourly, hourly_sql.NATIONAL_HOURLY_SQL),
    "irradiance_hourly": (hourly.irradiance_hourly, hourly_sql.IRRADIANCE_HOURLY_SQL),
    "site_hourly_irradiance": (hourly.site_hourly_irradiance, hourly_sql.SITE_HOURLY_IRRADIANCE_SQL),
    "dedup_regional_mean": (hourly.dedup_regional_mean, hourly_sql.DEDUP_REGIONAL_MEAN_SQL),
    "find_duplicate_readings": (quality.find_duplicate_readings, hourly_sql.FIND_DUPLICATE_READINGS_SQL),
    "resample_regional_hourly": (hourly.resample_regional_hourly, hourly_sql.RESAMPLE_REGIONAL_HOURLY_SQL),
    "regional_hourly_series": (hourly.regional_hourly_series, hourly_sql.REGIONAL_HOURLY_SERIES_SQL),
    "regional_hourly_totals": (hourly.regional_hourly_totals, hourly_sql.REGIONAL_HOURLY_TOTALS_SQL),
    "build_hourly_dataset": (hourly.build_hourly_dataset, hourly_sql.BUILD_HOURLY_DATASET_SQL),
    "complete_hourly_rows": (hourly.complete_hourly_rows, hourly_sql.COMPLETE_HOURLY_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(name, spark, sf001, duck001):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck001, sql)


def test_dataset_is_sorted(spark, sf0001):
    times = [r[0] for r in hourly.build_hourly_dataset(spark, sf0001).select("timestamp").collect()]
    assert times == sorted(times) and len(times) == len(set(times))
