"""Reference SQL (DuckDB dialect) for the reports built on the feeds and the
hourly dataset: quality, profiling, diagnostics and export.

Each statement uses the building blocks of :mod:`heliogrid.plans.hourly_sql`
over the landed tables registered as views under their own names.
"""

from __future__ import annotations

from heliogrid.plans.hourly_sql import with_ctes
from heliogrid.schemas import MAXIMA

MEASURES = ["solar_production_mw", "ghi", "dni", "dhi", "solar_production_mw_csv", "consumption_mw"]
_M = ", ".join(MEASURES)


def _z(col: str, frame: str = "OVER ()") -> str:
    return (f"CASE WHEN stddev_samp({col}) {frame} > 0 THEN ({col} - avg({col}) {frame}) / "
            f"stddev_samp({col}) {frame} END")


def _pearson(x: str, y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


FILTER_PERIOD_POINTS_SQL = with_ctes(
    """SELECT 'national' AS feed, file_id AS file_ref, series_index, point_index AS row_ref, timestamp,
              solar_production_mw AS value
       FROM solar_points
       WHERE timestamp >= TIMESTAMP '2025-10-20 22:00:00' AND timestamp <= TIMESTAMP '2025-10-31 21:59:59'
       UNION ALL
       SELECT 'irradiance', payload_id, 0, position, timestamp, ghi
       FROM irr_points WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-10-21' AND DATE '2025-10-31'""",
    "solar_points", "irr_points",
)

LATE_FILE_REPORT_SQL = """
SELECT f.file_id, f.feed, CAST(f.period_end + INTERVAL 1 DAY AS TIMESTAMP) AS period_close,
       timezone('UTC', f.landed_at) AS landed_at,
       (epoch_us(timezone('UTC', f.landed_at)) - epoch_us(CAST(f.period_end + INTERVAL 1 DAY AS TIMESTAMP)))
         / 3600000000.0 AS lateness_hours,
       coalesce(c.n, 0) AS n_feed_rows
FROM landed_files f
LEFT JOIN (
  SELECT file_id, 'generation' AS feed, count(*) AS n FROM generation_payloads GROUP BY 1
  UNION ALL SELECT file_id, 'irradiance', count(*) FROM irradiance_payloads GROUP BY 1
  UNION ALL SELECT file_id, 'regional', count(*) FROM regional_export_lines GROUP BY 1
) c USING (file_id, feed)
"""

CHECK_FEED_FRAMES_SQL = with_ctes(
    """SELECT source, n_rows, CAST([] AS VARCHAR[]) AS missing_columns, n_rows > 0 AS ok FROM (
         SELECT 'national' AS source, (SELECT count(*) FROM solar_points) AS n_rows
         UNION ALL SELECT 'irradiance', (SELECT count(DISTINCT timestamp) FROM irr_points)
         UNION ALL SELECT 'regional', (SELECT count(*) FROM parsed))""",
    "solar_points", "irr_points", "parsed",
)

CHECK_PERIOD_COVERAGE_SQL = with_ctes(
    """SELECT source, ts_min, ts_max,
              coalesce(ts_min > TIMESTAMP '2025-10-31 00:00:00' OR ts_max < TIMESTAMP '2025-10-21 00:00:00', true)
                AS out_of_range
       FROM (
         SELECT 'national' AS source, min(timestamp) AS ts_min, max(timestamp) AS ts_max FROM solar_points
         UNION ALL SELECT 'irradiance', min(timestamp), max(timestamp) FROM irr_points
         UNION ALL SELECT 'regional', min(timestamp), max(timestamp) FROM parsed)""",
    "solar_points", "irr_points", "parsed",
)


def _bounds_rows(source: str, table: str, cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{source}' AS source, '{c}' AS \"column\", count(*) FILTER (WHERE {c} < 0) AS n_negative, "
        f"count(*) FILTER (WHERE {c} > {MAXIMA[c]}) AS n_above, {MAXIMA[c]} AS max_allowed FROM {table}"
        for c in cols
    )


BOUNDS_REPORT_SQL = with_ctes(
    "\nUNION ALL ".join([
        _bounds_rows("national", "nat_means", ["solar_production_mw"]),
        _bounds_rows("irradiance", "irr_means", ["ghi", "dni", "dhi"]),
        _bounds_rows("regional", "reg_means", ["solar_production_mw_csv", "consumption_mw"]),
    ]),
    "nat_means", "irr_means", "reg_means",
)

NULL_REPORT_SQL = with_ctes(
    "\nUNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS n_null, count(*) AS n_rows FROM dataset"
        for c in ["timestamp"] + MEASURES
    ),
    "dataset",
)

REGIONAL_GAP_REPORT_SQL = with_ctes(
    """SELECT t.region, first_hour, last_hour, n_grid_hours, n_empty_solar,
              coalesce(longest, 0) AS longest_gap_hours, coalesce(lead_n, 0) AS n_leading_null
       FROM (SELECT region, min(timestamp) AS first_hour, max(timestamp) AS last_hour, count(*) AS n_grid_hours,
                    count(*) FILTER (WHERE solar_production_mw IS NULL) AS n_empty_solar
             FROM reg_grid GROUP BY region) t
       LEFT JOIN (
         SELECT region, max(run) AS longest, sum(run) FILTER (WHERE known = 0) AS lead_n
         FROM (SELECT region, known, count(*) AS run
               FROM (SELECT region, solar_production_mw,
                            count(solar_production_mw) OVER (PARTITION BY region ORDER BY timestamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS known
                     FROM reg_grid)
               WHERE solar_production_mw IS NULL GROUP BY region, known)
         GROUP BY region) g ON t.region = g.region""",
    "reg_grid",
)

DUPLICATE_POINT_REPORT_SQL = with_ctes(
    """SELECT date_trunc('hour', timestamp) AS timestamp, count(*) AS n_points, count(DISTINCT file_id) AS n_files,
              count(*) - count(solar_production_mw) AS n_null, min(solar_production_mw) AS min_value,
              max(solar_production_mw) AS max_value, max(solar_production_mw) - min(solar_production_mw) AS spread
       FROM solar_points WHERE timestamp IS NOT NULL GROUP BY 1""",
    "solar_points",
)

_LONG = f"(UNPIVOT (SELECT timestamp, {_M} FROM dataset) ON {_M} INTO NAME variable VALUE value)"
_LONG_NULLS = f"(SELECT * FROM (SELECT timestamp, {_M} FROM dataset) UNPIVOT INCLUDE NULLS (value FOR variable IN ({_M})))"

DESCRIBE_MEASURES_SQL = with_ctes(
    f"""SELECT variable, count(value) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
               quantile_cont(value, 0.5) AS median, stddev_samp(value) AS sd
        FROM {_LONG_NULLS} GROUP BY variable""",
    "dataset",
)

BOX_STATS_SQL = with_ctes(
    f"""SELECT h.variable, h.n, h.lower_hinge, h.median, h.upper_hinge,
               min(v.value) FILTER (WHERE v.value >= h.lower_hinge - 1.5 * (h.upper_hinge - h.lower_hinge))
                 AS lower_whisker,
               max(v.value) FILTER (WHERE v.value <= h.upper_hinge + 1.5 * (h.upper_hinge - h.lower_hinge))
                 AS upper_whisker,
               count(*) FILTER (WHERE v.value < h.lower_hinge - 1.5 * (h.upper_hinge - h.lower_hinge)
                                   OR v.value > h.upper_hinge + 1.5 * (h.upper_hinge - h.lower_hinge)) AS n_outliers
        FROM (
          SELECT variable, any_value(n) AS n,
                 avg(value) FILTER (WHERE rn = floor(d) OR rn = ceil(d)) AS lower_hinge,
                 quantile_cont(value, 0.5) AS median,
                 avg(value) FILTER (WHERE rn = n + 1 - floor(d) OR rn = n + 1 - ceil(d)) AS upper_hinge
          FROM (SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY value) AS rn,
                       count(*) OVER (PARTITION BY variable) AS n,
                       floor((count(*) OVER (PARTITION BY variable) + 3) / 2) / 2 AS d
                FROM {_LONG})
          GROUP BY variable) h
        JOIN {_LONG} v ON v.variable = h.variable
        GROUP BY ALL""",
    "dataset",
)

_DAILY = """daily AS (
  SELECT CAST(timestamp AS DATE) AS day, avg(ghi) AS ghi, avg(solar_production_mw) AS solar_production_mw,
         avg(solar_production_mw_csv) AS solar_production_mw_csv, count(*) AS n_hours
  FROM dataset WHERE ghi IS NOT NULL AND solar_production_mw IS NOT NULL AND solar_production_mw_csv IS NOT NULL
  GROUP BY 1
)"""

_DAILY_Z = f"""daily_z AS (
  SELECT day, {_z('ghi')} AS ghi_z, {_z('solar_production_mw')} AS national_z,
         {_z('solar_production_mw_csv')} AS regional_z
  FROM daily
)"""


def _with_daily(final: str, z: bool = False) -> str:
    base = with_ctes("SELECT 1", "dataset")
    head = base[: base.rindex("\nSELECT 1")]
    extra = [_DAILY] + ([_DAILY_Z] if z else [])
    return head + ",\n" + ",\n".join(extra) + "\n" + final


DAILY_MEANS_SQL = _with_daily("SELECT * FROM daily")
DAILY_ZSCORES_SQL = _with_daily("SELECT * FROM daily_z", z=True)
DAILY_CORRELATIONS_SQL = _with_daily(
    f"""SELECT 'ghi_national' AS pair, regr_count(national_z, ghi_z) AS n,
               {_pearson('ghi_z', 'national_z')} AS correlation FROM daily_z
        UNION ALL
        SELECT 'national_regional', regr_count(regional_z, national_z),
               {_pearson('national_z', 'regional_z')} FROM daily_z""",
    z=True,
)
DAILY_TREND_FIT_SQL = _with_daily(
    """SELECT regr_count(national_z, ghi_z) AS n,
              CASE WHEN regr_sxx(national_z, ghi_z) > 0
                   THEN regr_sxy(national_z, ghi_z) / regr_sxx(national_z, ghi_z) END AS slope,
              regr_avgy(national_z, ghi_z) - CASE WHEN regr_sxx(national_z, ghi_z) > 0
                   THEN regr_sxy(national_z, ghi_z) / regr_sxx(national_z, ghi_z) END * regr_avgx(national_z, ghi_z)
                AS intercept
       FROM daily_z""",
    z=True,
)
DAILY_FEED_RATIO_SQL = _with_daily(
    """SELECT day, solar_production_mw, solar_production_mw_csv,
              CASE WHEN solar_production_mw <> 0 THEN solar_production_mw_csv / solar_production_mw END AS ratio
       FROM daily"""
)

HOURLY_LONG_FORMAT_SQL = with_ctes(
    f"""SELECT timestamp, strftime(timestamp, '%H') AS hour, variable, value FROM {_LONG_NULLS}""",
    "dataset",
)

HOURLY_ZSCORES_SQL = with_ctes(
    "SELECT timestamp, " + ", ".join(f"{_z(c)} AS {c}_z" for c in MEASURES) + " FROM dataset",
    "dataset",
)

HOURLY_PROFILE_SQL = with_ctes(
    """SELECT b.hour, b.variable, b.n, b.q1, b.median, b.q3,
              min(v.value) FILTER (WHERE v.value >= b.q1 - 1.5 * (b.q3 - b.q1)) AS lower_whisker,
              max(v.value) FILTER (WHERE v.value <= b.q3 + 1.5 * (b.q3 - b.q1)) AS upper_whisker,
              count(*) FILTER (WHERE v.value < b.q1 - 1.5 * (b.q3 - b.q1) OR v.value > b.q3 + 1.5 * (b.q3 - b.q1))
                AS n_outliers
       FROM (SELECT hour, variable, count(value) AS n, quantile_cont(value, 0.25) AS q1,
                    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
             FROM zlong GROUP BY ALL) b
       JOIN zlong v ON v.hour = b.hour AND v.variable = b.variable
       GROUP BY ALL""",
    "dataset",
).replace(
    "\nSELECT b.hour",
    f""",
zlong AS (
  UNPIVOT (SELECT strftime(timestamp, '%H') AS hour, {_z('dni')} AS dni,
                  {_z('solar_production_mw')} AS solar_production_mw,
                  {_z('solar_production_mw_csv')} AS solar_production_mw_csv FROM dataset)
  ON dni, solar_production_mw, solar_production_mw_csv INTO NAME variable VALUE value
)
SELECT b.hour""",
    1,
)

REGIONAL_DAILY_MEANS_SQL = with_ctes(
    """SELECT region, CAST(timestamp AS DATE) AS day, avg(solar_production_mw) AS solar_production_mw,
              avg(consumption_mw) AS consumption_mw, count(*) AS n_hours
       FROM reg_series GROUP BY 1, 2""",
    "reg_series",
)

REGIONAL_DESCRIBE_SQL = with_ctes(
    """SELECT region, variable, count(value) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean,
              quantile_cont(value, 0.5) AS median, stddev_samp(value) AS sd
       FROM (SELECT * FROM (SELECT region, timestamp, solar_production_mw, consumption_mw FROM reg_series)
             UNPIVOT INCLUDE NULLS (value FOR variable IN (solar_production_mw, consumption_mw)))
       GROUP BY region, variable""",
    "reg_series",
)

REGIONAL_PEAK_HOUR_SQL = with_ctes(
    """SELECT region, hour AS peak_hour, mean AS peak_mean FROM (
         SELECT region, hour, mean, row_number() OVER (PARTITION BY region ORDER BY mean DESC, hour) AS rk
         FROM (SELECT region, hour(timestamp) AS hour, avg(solar_production_mw) AS mean FROM reg_series GROUP BY 1, 2)
         WHERE mean IS NOT NULL)
       WHERE rk = 1""",
    "reg_series",
)

PEAK_HOUR_BY_FEED_SQL = with_ctes(
    """SELECT variable, hour AS peak_hour, mean AS peak_mean FROM (
         SELECT variable, hour, mean, row_number() OVER (PARTITION BY variable ORDER BY mean DESC, hour) AS rk
         FROM (SELECT variable, hour(timestamp) AS hour, avg(value) AS mean
               FROM (UNPIVOT (SELECT timestamp, ghi, solar_production_mw, solar_production_mw_csv FROM dataset)
                     ON ghi, solar_production_mw, solar_production_mw_csv INTO NAME variable VALUE value)
               GROUP BY 1, 2)
         WHERE mean IS NOT NULL)
       WHERE rk = 1""",
    "dataset",
)

IRRADIANCE_LAG_SCAN_SQL = with_ctes(
    f"""SELECT l.k AS lag_hours, coalesce(p.n, 0) AS n, p.correlation
        FROM (SELECT range AS k FROM range(-3, 4)) l
        LEFT JOIN (
          SELECT k, regr_count(g.ghi, s.solar_production_mw) AS n,
                 {_pearson('s.solar_production_mw', 'g.ghi')} AS correlation
          FROM dataset s, (SELECT range AS k FROM range(-3, 4)) lags, dataset g
          WHERE g.timestamp = s.timestamp + k * INTERVAL 1 HOUR
            AND s.solar_production_mw IS NOT NULL AND g.ghi IS NOT NULL
          GROUP BY k) p ON p.k = l.k""",
    "dataset",
)

SITE_DAILY_CORRELATION_SQL = with_ctes(
    f"""SELECT s.site_id, regr_count(n.national, s.ghi) AS n_days, {_pearson('s.ghi', 'n.national')} AS correlation
        FROM (SELECT site_id, CAST(timestamp AS DATE) AS day, avg(ghi) AS ghi FROM (
                SELECT site_id, date_trunc('hour', timestamp) AS timestamp,
                       CASE WHEN avg(ghi) < 0 THEN 0.0 WHEN avg(ghi) > {MAXIMA['ghi']} THEN NULL ELSE avg(ghi) END
                         AS ghi
                FROM irr_points WHERE timestamp IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2)
              GROUP BY 1, 2) s
        JOIN (SELECT CAST(timestamp AS DATE) AS day, avg(solar_production_mw) AS national
              FROM nat_hourly GROUP BY 1) n ON s.day = n.day
        GROUP BY s.site_id""",
    "irr_points", "nat_hourly",
)

DUPLICATE_PAYLOADS_SQL = """
SELECT min(file_id) AS first_file_id, count(*) AS n_copies, list(file_id ORDER BY file_id) AS file_ids
FROM generation_payloads
GROUP BY start_date, end_date, actual_generations_per_production_type
HAVING count(*) >= 2
"""

REGION_SPELLING_VARIANTS_SQL = with_ctes(
    """SELECT norm_name, count(*) AS n_spellings, list(region ORDER BY region) AS spellings, sum(n) AS n_rows
       FROM (SELECT region, lower(trim(nfc_normalize(region))) AS norm_name, count(*) AS n
             FROM parsed WHERE region IS NOT NULL GROUP BY region)
       GROUP BY norm_name HAVING count(*) >= 2""",
    "parsed",
)

STORE_REGIONAL_READINGS_SQL = with_ctes(
    """SELECT file_id, line_no, CAST(timestamp AS DATE) AS day, timestamp, region, solar_production_mw,
              consumption_mw FROM parsed""",
    "parsed",
)

DATASET_SQL = with_ctes("SELECT * FROM dataset ORDER BY timestamp", "dataset")

EXPORT_PERIOD_DATASET_SQL = DATASET_SQL.replace(
    "FROM solar_points WHERE timestamp IS NOT NULL GROUP BY 1",
    "FROM solar_points WHERE timestamp IS NOT NULL AND timestamp >= TIMESTAMP '2025-10-20 22:00:00' "
    "AND timestamp <= TIMESTAMP '2025-10-31 21:59:59' GROUP BY 1",
).replace(
    "FROM irr_points WHERE timestamp IS NOT NULL GROUP BY 1",
    "FROM irr_points WHERE timestamp IS NOT NULL "
    "AND CAST(timestamp AS DATE) BETWEEN DATE '2025-10-21' AND DATE '2025-10-31' GROUP BY 1",
)
