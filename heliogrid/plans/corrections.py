"""Regional totals without the effects of misspelt regions and unit errors.

A value sent in kilowatts instead of megawatts inflates its hour's total, or
voids it once the total exceeds what is possible. Such values stand out against
the typical output of their region, which needs the median of raw readings: a
region may have a large part of them, so it is found without collecting any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.time import hour_floor
from heliogrid.operators.joins import broadcast_if_small
from heliogrid.operators.quantiles import exact_quantiles
from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.plans.diagnostics import normal_name
from heliogrid.plans.hourly_sql import CTE
from heliogrid.session import materialize, output_dir

# Positive values above, and negative ones below, so many times the typical value are errors.
TOO_HIGH, TOO_LOW = 10.0, -0.5


def united_readings(readings: DataFrame) -> DataFrame:
    """Readings with a region and a time, all spellings of a region as one."""
    known = readings.where("region is not null and timestamp is not null")
    names = materialize(known.select("region").distinct().withColumn("norm_name", normal_name("region")))
    return known.join(broadcast_if_small(names), "region").drop("region").withColumnRenamed("norm_name", "region")


def with_outliers(readings: DataFrame) -> DataFrame:
    """Readings with the array ``outliers`` of (measure, value, typical): values
    far off the median of their region's positive ones."""
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in H.REGIONAL_MEASURES]))
    positive = readings.select("region", measures.alias("_m")).select("region", "_m.*").where("value > 0")
    typical = exact_quantiles(positive, ["region", "measure"], "value", {"typical": 0.5})
    wide = typical.groupBy("region").agg(*[F.max(F.when(F.col("measure") == c, F.col("typical"))).alias(f"_typical_{c}") for c in H.REGIONAL_MEASURES])

    def outlier(c: str) -> Column:
        value, usual = F.col(c), F.col(f"_typical_{c}")
        off = (value > TOO_HIGH * usual) | (value < TOO_LOW * usual)
        return F.when(off, F.struct(F.lit(c).alias("measure"), value.alias("value"), usual.alias("typical")))

    found = F.array_compact(F.array(*[outlier(c) for c in H.REGIONAL_MEASURES]))
    return readings.join(broadcast_if_small(materialize(wide)), "region", "left").select(*readings.columns, found.alias("outliers"))


def corrected_totals(readings: DataFrame) -> DataFrame:
    """Hourly regional totals of the result of :func:`with_outliers`, whose
    outliers count as missing, with their number per hour."""
    kept = {c: F.when(~F.array_contains("outliers.measure", c), F.col(c)) for c in H.REGIONAL_MEASURES}
    totals = H.regional_totals_from(H.regional_series(readings.withColumns(kept)))
    counts = readings.groupBy(hour_floor("timestamp").alias("timestamp")).agg(F.sum(F.size("outliers")).alias("n_outliers"))
    return totals.join(counts, "timestamp", "left").withColumn("n_outliers", F.coalesce("n_outliers", F.lit(0)).cast("long"))


def correct_regional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly regional totals with united spellings and without unit errors. The
    values left out are written to a table of their own, to be reported back."""
    readings = materialize(with_outliers(materialize(united_readings(feeds.regional_readings(spark, data_dir)))))
    outliers = readings.select("file_id", "line_no", "region", "timestamp", F.explode("outliers").alias("_o"))
    outliers = outliers.select("file_id", "line_no", "region", "timestamp", "_o.*")
    outliers.write.mode("overwrite").parquet(output_dir(spark, "regional_outliers", data_dir))
    return corrected_totals(readings)


_PARSED = CTE["parsed"].replace("parsed AS", "given AS", 1)
_MARKED = ", ".join(
    f"coalesce({c} > {TOO_HIGH} * t_{c} OR {c} < {TOO_LOW} * t_{c}, false) AS out_{c}" for c in H.REGIONAL_MEASURES
)
CORRECT_REGIONAL_TOTALS_SQL = f"""WITH {CTE['hdr']}, {CTE['cls']}, {_PARSED},
united AS (
  SELECT * REPLACE (lower(trim(nfc_normalize(region))) AS region) FROM given WHERE region IS NOT NULL AND timestamp IS NOT NULL),
usual AS (
  SELECT region, {", ".join(f"median({c}) FILTER (WHERE {c} > 0) AS t_{c}" for c in H.REGIONAL_MEASURES)} FROM united GROUP BY region),
marked AS (SELECT united.*, {_MARKED} FROM united JOIN usual USING (region)),
parsed AS (
  SELECT * REPLACE ({", ".join(f"CASE WHEN NOT out_{c} THEN {c} END AS {c}" for c in H.REGIONAL_MEASURES)}) FROM marked),
{CTE['reg_grid']}, {CTE['reg_series']}, {CTE['reg_means']}, {CTE['reg_totals']},
outliers AS (
  SELECT date_trunc('hour', timestamp) AS timestamp, sum({" + ".join(f"out_{c}::INT" for c in H.REGIONAL_MEASURES)}) AS n
  FROM marked GROUP BY 1)
SELECT t.timestamp, t.solar_production_mw_csv, t.consumption_mw, coalesce(o.n, 0) AS n_outliers
FROM reg_totals t LEFT JOIN outliers o USING (timestamp)"""
