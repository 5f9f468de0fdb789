"""Declared schemas, physical bounds and parsing constants.

Every table is read with a declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landed tables

LANDED_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
])

GENERATION_POINT = T.StructType([
    T.StructField("start_date", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

GENERATION_SERIES = T.StructType([
    T.StructField("production_type", T.StringType()),
    T.StructField("values", T.ArrayType(GENERATION_POINT)),
])

GENERATION_PAYLOADS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("actual_generations_per_production_type", T.ArrayType(GENERATION_SERIES)),
])

IRRADIANCE_HOURLY = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("shortwave_radiation_instant", T.ArrayType(T.DoubleType())),
    T.StructField("direct_radiation_instant", T.ArrayType(T.DoubleType())),
    T.StructField("diffuse_radiation_instant", T.ArrayType(T.DoubleType())),
])

IRRADIANCE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("hourly", IRRADIANCE_HOURLY),
])

REGIONAL_EXPORT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

LANDED_TABLES = {
    "landed_files": LANDED_FILES,
    "generation_payloads": GENERATION_PAYLOADS,
    "irradiance_payloads": IRRADIANCE_PAYLOADS,
    "regional_export_lines": REGIONAL_EXPORT_LINES,
}

# ---------------------------------------------------------------- parsed feeds

NATIONAL_POINTS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("series_index", T.IntegerType()),
    T.StructField("point_index", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("solar_production_mw", T.DoubleType()),
])

IRRADIANCE_POINTS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("ghi", T.DoubleType()),
    T.StructField("dni", T.DoubleType()),
    T.StructField("dhi", T.DoubleType()),
])

REGIONAL_READINGS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("solar_production_mw", T.DoubleType()),
    T.StructField("consumption_mw", T.DoubleType()),
])

# The merged hourly dataset, in output column order.
HOURLY = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("solar_production_mw", T.DoubleType()),
    T.StructField("ghi", T.DoubleType()),
    T.StructField("dni", T.DoubleType()),
    T.StructField("dhi", T.DoubleType()),
    T.StructField("solar_production_mw_csv", T.DoubleType()),
    T.StructField("consumption_mw", T.DoubleType()),
])

HOURLY_COLUMNS = [f.name for f in HOURLY.fields]
MEASURES = HOURLY_COLUMNS[1:]

# Expected columns of each parsed feed, checked before the merge.
EXPECTED_COLUMNS = {
    "national": ["timestamp", "solar_production_mw"],
    "irradiance": ["timestamp", "ghi", "dni", "dhi"],
    "regional": ["timestamp", "region", "solar_production_mw", "consumption_mw"],
}

# ---------------------------------------------------------------- constants

# Physical maxima per measure; a value above its maximum is impossible and
# becomes NULL, a negative value becomes 0. A value equal to the maximum stays.
MAXIMA = {
    "solar_production_mw": 22000.0,
    "solar_production_mw_csv": 22000.0,
    "consumption_mw": 102000.0,
    "ghi": 1400.0,
    "dni": 1000.0,
    "dhi": 600.0,
}

# Field texts read as missing in the regional export and in written datasets.
MISSING_TOKENS = [
    "ND", "N/A", "-", "", "NA", "NaN", "nan", "NULL", "null", "None", "n/a", "#N/A",
]

# Header names of the regional export files (French), mapped to our columns.
REGIONAL_HEADER = {
    "region": "Région",
    "date": "Date",
    "datetime": "Date - Heure",
    "consumption_mw": "Consommation (MW)",
    "solar_production_mw": "Solaire (MW)",
}

# Production type of the national solar series; matched as exact text.
SOLAR_TYPE = "SOLAR"
