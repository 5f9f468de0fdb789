"""Reference SQL (DuckDB dialect) for the feeds and the hourly dataset.

Each constant states what a job returns over the landed tables registered as
views under their own names. The formulation is deliberately different from
the Spark plans (an explicit grid joined to the hourly means, forward and
backward frames for the interpolation neighbours), so the two cross-check
each other in the tests.
"""

from __future__ import annotations

from heliogrid.schemas import MAXIMA, MISSING_TOKENS

# One separator and the field after it, quoted or not.
_PATTERN = ';("(?:[^"]|"")*"[^;]*|[^;]*)'
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _fields(expr: str) -> str:
    return (
        f"list_transform(regexp_extract_all(';' || {expr}, '{_PATTERN}', 1), "
        "lambda f: regexp_replace(f, '\"(\"?)', '\\1', 'g'))"
    )


def _tok(expr: str) -> str:
    return f"(CASE WHEN {expr} IN ({_TOKENS}) THEN NULL ELSE {expr} END)"


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, '{_DECIMAL}') THEN TRY_CAST({expr} AS DOUBLE) END)"


def _instant(expr: str) -> str:
    return (
        f"timezone('UTC', strptime({expr}, ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%d %H:%M:%S%z']))"
    )


def _bound(expr: str, col: str) -> str:
    return f"(CASE WHEN {expr} < 0 THEN 0.0 WHEN {expr} > {MAXIMA[col]} THEN NULL ELSE {expr} END)"


def _pos(name: str) -> str:
    return f"nullif(coalesce(list_position(hf, '{name}'), 0), 0)"


CTE = {}

CTE["hdr"] = f"""
hdr AS (
  SELECT file_id, len(hf) AS n_header,
         {_pos('Région')} AS p_region, {_pos('Date')} AS p_date, {_pos('Date - Heure')} AS p_time,
         {_pos('Consommation (MW)')} AS p_cons, {_pos('Solaire (MW)')} AS p_solar
  FROM (SELECT file_id, {_fields('arg_min(line, line_id)')} AS hf
        FROM regional_export_lines WHERE line_no = 1 GROUP BY file_id)
)"""

CTE["cls"] = f"""
cls AS (
  SELECT line_id, file_id, line_no, line,
         line_no > 1 AS is_body,
         line = '' AS is_blank,
         line <> '' AND len(fl) > coalesce(n_header, 0) AS too_many,
         {_tok('fl[p_region]')} AS region_text,
         {_tok('fl[p_date]')} AS date_text,
         {_tok('fl[p_time]')} AS time_text,
         {_tok('fl[p_solar]')} AS solar_text,
         {_tok('fl[p_cons]')} AS cons_text
  FROM (SELECT l.*, h.* EXCLUDE (file_id), {_fields('l.line')} AS fl
        FROM regional_export_lines l LEFT JOIN hdr h USING (file_id))
)"""

CTE["parsed"] = f"""
parsed AS (
  SELECT file_id, line_no, {_instant('time_text')} AS timestamp, region_text AS region,
         {_num('solar_text')} AS solar_production_mw, {_num('cons_text')} AS consumption_mw
  FROM cls
  WHERE is_body AND NOT is_blank AND NOT too_many AND coalesce(date_text, '') <> 'Date'
)"""

CTE["solar_points"] = f"""
solar_points AS (
  SELECT file_id, series_index, point_index, {_instant('p.start_date')} AS timestamp,
         CASE WHEN isnan(p.value) THEN NULL ELSE p.value END AS solar_production_mw
  FROM (
    SELECT file_id, series_index, j - 1 AS point_index, s."values"[j] AS p
    FROM (
      SELECT file_id, i - 1 AS series_index, actual_generations_per_production_type[i] AS s
      FROM (SELECT file_id, actual_generations_per_production_type,
                   generate_subscripts(actual_generations_per_production_type, 1) AS i
            FROM generation_payloads)
      WHERE actual_generations_per_production_type[i].production_type = 'SOLAR'
    ), LATERAL (SELECT generate_subscripts(s."values", 1) AS j)
  )
)"""

CTE["irr_points"] = f"""
irr_points AS (
  SELECT payload_id, site_id, k - 1 AS position,
         timezone('UTC', strptime(hourly.time[k] || '+00:00', '%Y-%m-%dT%H:%M%z')) AS timestamp,
         CASE WHEN isnan(hourly.shortwave_radiation_instant[k]) THEN NULL ELSE hourly.shortwave_radiation_instant[k] END AS ghi,
         CASE WHEN isnan(hourly.direct_radiation_instant[k]) THEN NULL ELSE hourly.direct_radiation_instant[k] END AS dni,
         CASE WHEN isnan(hourly.diffuse_radiation_instant[k]) THEN NULL ELSE hourly.diffuse_radiation_instant[k] END AS dhi
  FROM (SELECT *, generate_subscripts(hourly.time, 1) AS k FROM irradiance_payloads)
)"""

CTE["nat_means"] = """
nat_means AS (
  SELECT date_trunc('hour', timestamp) AS timestamp, avg(solar_production_mw) AS solar_production_mw
  FROM solar_points WHERE timestamp IS NOT NULL GROUP BY 1
)"""

CTE["nat_hourly"] = f"""
nat_hourly AS (
  SELECT timestamp, {_bound('solar_production_mw', 'solar_production_mw')} AS solar_production_mw FROM nat_means
)"""

CTE["irr_means"] = """
irr_means AS (
  SELECT date_trunc('hour', timestamp) AS timestamp, avg(ghi) AS ghi, avg(dni) AS dni, avg(dhi) AS dhi
  FROM (SELECT timestamp, avg(ghi) AS ghi, avg(dni) AS dni, avg(dhi) AS dhi
        FROM irr_points WHERE timestamp IS NOT NULL GROUP BY 1)
  GROUP BY 1
)"""

CTE["irr_hourly"] = f"""
irr_hourly AS (
  SELECT timestamp, {_bound('ghi', 'ghi')} AS ghi, {_bound('dni', 'dni')} AS dni, {_bound('dhi', 'dhi')} AS dhi
  FROM irr_means
)"""

CTE["reg_grid"] = """
reg_hourly AS (
  SELECT region, date_trunc('hour', timestamp) AS timestamp,
         avg(solar_production_mw) AS solar_production_mw, avg(consumption_mw) AS consumption_mw
  FROM (SELECT region, timestamp, avg(solar_production_mw) AS solar_production_mw,
               avg(consumption_mw) AS consumption_mw
        FROM parsed WHERE region IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1, 2
),
reg_grid AS (
  SELECT g.region, g.timestamp, h.solar_production_mw, h.consumption_mw
  FROM (SELECT region, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS timestamp
        FROM reg_hourly GROUP BY region) g
  LEFT JOIN reg_hourly h USING (region, timestamp)
)"""


def _interp(col: str) -> str:
    known = f"CASE WHEN {col} IS NOT NULL THEN {{'t': epoch_us(timestamp), 'v': {col}}} END"
    prev = (f"last_value({known} IGNORE NULLS) OVER (PARTITION BY region ORDER BY timestamp "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
    nxt = (f"first_value({known} IGNORE NULLS) OVER (PARTITION BY region ORDER BY timestamp "
           "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
    return f"{prev} AS p_{col}, {nxt} AS n_{col}"


def _interp_value(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NOT NULL THEN {col} WHEN p_{col} IS NULL THEN NULL "
        f"WHEN n_{col} IS NULL THEN p_{col}.v "
        f"ELSE p_{col}.v + (n_{col}.v - p_{col}.v) * (epoch_us(timestamp) - p_{col}.t) / (n_{col}.t - p_{col}.t) END"
    )


CTE["reg_series"] = f"""
reg_series AS (
  SELECT region, timestamp,
         {_interp_value('solar_production_mw')} AS solar_production_mw,
         {_interp_value('consumption_mw')} AS consumption_mw
  FROM (SELECT *, {_interp('solar_production_mw')}, {_interp('consumption_mw')} FROM reg_grid)
)"""

CTE["reg_means"] = """
reg_means AS (
  SELECT timestamp, coalesce(sum(solar_production_mw), 0.0) AS solar_production_mw_csv,
         coalesce(sum(consumption_mw), 0.0) AS consumption_mw
  FROM reg_series GROUP BY 1
)"""

CTE["reg_totals"] = f"""
reg_totals AS (
  SELECT timestamp, {_bound('solar_production_mw_csv', 'solar_production_mw_csv')} AS solar_production_mw_csv,
         {_bound('consumption_mw', 'consumption_mw')} AS consumption_mw
  FROM reg_means
)"""

CTE["dataset"] = """
dataset AS (
  SELECT n.timestamp, n.solar_production_mw, i.ghi, i.dni, i.dhi, r.solar_production_mw_csv, r.consumption_mw
  FROM nat_hourly n JOIN irr_hourly i USING (timestamp) JOIN reg_totals r USING (timestamp)
)"""

_ORDER = ["hdr", "cls", "parsed", "solar_points", "irr_points", "nat_means", "nat_hourly",
          "irr_means", "irr_hourly", "reg_grid", "reg_series", "reg_means", "reg_totals", "dataset"]

_NEEDS = {
    "hdr": [], "cls": ["hdr"], "parsed": ["cls"], "solar_points": [], "irr_points": [],
    "nat_means": ["solar_points"], "nat_hourly": ["nat_means"], "irr_means": ["irr_points"],
    "irr_hourly": ["irr_means"], "reg_grid": ["parsed"], "reg_series": ["reg_grid"],
    "reg_means": ["reg_series"], "reg_totals": ["reg_means"],
    "dataset": ["nat_hourly", "irr_hourly", "reg_totals"],
}


def with_ctes(final: str, *names: str) -> str:
    """A full statement: the named building blocks (and what they need), then ``final``."""
    want: set[str] = set()

    def add(n: str) -> None:
        if n not in want:
            want.add(n)
            for d in _NEEDS[n]:
                add(d)

    for n in names:
        add(n)
    blocks = [CTE[n].strip() for n in _ORDER if n in want]
    return "WITH " + ",\n".join(blocks) + "\n" + final


PARSE_REGIONAL_LINES_SQL = with_ctes("SELECT * FROM parsed", "parsed")

COUNT_REJECTED_LINES_SQL = with_ctes(
    """SELECT file_id, count(*) FILTER (WHERE is_body) AS n_lines,
              count(*) FILTER (WHERE is_body AND NOT is_blank AND NOT too_many) AS n_rows,
              count(*) FILTER (WHERE is_body) - count(*) FILTER (WHERE is_body AND NOT is_blank AND NOT too_many) AS n_rejected
       FROM cls GROUP BY file_id""",
    "cls",
)

QUARANTINE_REGIONAL_LINES_SQL = with_ctes(
    f"""SELECT * FROM (
          SELECT line_id, file_id, line_no,
                 CASE WHEN is_blank THEN 'blank'
                      WHEN too_many THEN 'too_many_fields'
                      WHEN coalesce(date_text, '') = 'Date' THEN 'repeated_header'
                      WHEN {_instant('time_text')} IS NULL THEN 'no_time'
                      WHEN region_text IS NULL THEN 'no_region' END AS reason,
                 line
          FROM cls WHERE is_body) WHERE reason IS NOT NULL""",
    "cls",
)

EXTRACT_SOLAR_GENERATION_SQL = with_ctes("SELECT * FROM solar_points", "solar_points")
EXTRACT_IRRADIANCE_POINTS_SQL = with_ctes("SELECT * FROM irr_points", "irr_points")
NATIONAL_HOURLY_SQL = with_ctes("SELECT * FROM nat_hourly", "nat_hourly")
IRRADIANCE_HOURLY_SQL = with_ctes("SELECT * FROM irr_hourly", "irr_hourly")

SITE_HOURLY_IRRADIANCE_SQL = with_ctes(
    f"""SELECT site_id, timestamp, {_bound('ghi', 'ghi')} AS ghi, {_bound('dni', 'dni')} AS dni,
               {_bound('dhi', 'dhi')} AS dhi
        FROM (SELECT site_id, date_trunc('hour', timestamp) AS timestamp, avg(ghi) AS ghi, avg(dni) AS dni,
                     avg(dhi) AS dhi
              FROM irr_points WHERE timestamp IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2)""",
    "irr_points",
)

DEDUP_REGIONAL_MEAN_SQL = with_ctes(
    """SELECT region, timestamp, avg(solar_production_mw) AS solar_production_mw,
              avg(consumption_mw) AS consumption_mw
       FROM parsed WHERE region IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2""",
    "parsed",
)

RESAMPLE_REGIONAL_HOURLY_SQL = with_ctes("SELECT * FROM reg_grid", "reg_grid")
REGIONAL_HOURLY_SERIES_SQL = with_ctes("SELECT * FROM reg_series", "reg_series")
REGIONAL_HOURLY_TOTALS_SQL = with_ctes("SELECT * FROM reg_totals", "reg_totals")
BUILD_HOURLY_DATASET_SQL = with_ctes("SELECT * FROM dataset ORDER BY timestamp", "dataset")
COMPLETE_HOURLY_ROWS_SQL = with_ctes(
    "SELECT * FROM dataset WHERE COLUMNS(*) IS NOT NULL ORDER BY timestamp", "dataset"
)

FIND_DUPLICATE_READINGS_SQL = with_ctes(
    """SELECT file_id, line_no, region, timestamp, solar_production_mw, consumption_mw
       FROM (SELECT *, row_number() OVER (PARTITION BY region, timestamp ORDER BY file_id, line_no) AS rn
             FROM parsed)
       WHERE rn > 1""",
    "parsed",
)

GENERATION_BY_TYPE_HOURLY_SQL = f"""
SELECT production_type, timestamp, avg(v) AS value, count(*) AS n_points
FROM (
  SELECT s.production_type, date_trunc('hour', {_instant('p.start_date')}) AS timestamp,
         CASE WHEN isnan(p.value) THEN NULL ELSE p.value END AS v
  FROM (SELECT unnest(actual_generations_per_production_type) AS s FROM generation_payloads),
       LATERAL (SELECT unnest(s."values") AS p)
  WHERE s.production_type IS NOT NULL
) WHERE timestamp IS NOT NULL
GROUP BY 1, 2
"""
