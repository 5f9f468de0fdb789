"""Which days to request again because hours are missing from what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliogrid.functions.time import add_hours, utc_date
from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.plans.hourly_sql import SITE_HOURLY_IRRADIANCE_SQL, with_ctes
from heliogrid.plans.period import NATIONAL_OFFSET
from heliogrid.sources.landed import read_landed

SERIES = ["feed", "site_id"]


def missing_day_ranges(series: DataFrame, hours: DataFrame) -> DataFrame:
    """Runs of days that lack hours, per series.

    ``series`` has feed, site_id and the expected first_day and last_day;
    ``hours`` has feed, site_id and day, one row per hour that is there. Hours
    are counted per day first, so a series' window holds its days only.
    """
    days = series.where("first_day <= last_day").select(*SERIES, F.explode(F.sequence("first_day", "last_day")).alias("day"))
    found = hours.groupBy(*SERIES, "day").agg(F.count(F.lit(1)).alias("n_hours"))
    missing = days.join(found, [*SERIES, "day"], "left").withColumn("n_missing", 24 - F.coalesce("n_hours", F.lit(0)))
    # Days of one run keep their distance to their number among the missing days.
    number = F.row_number().over(Window.partitionBy(*SERIES).orderBy("day"))
    runs = missing.where("n_missing > 0").withColumn("run", F.date_sub("day", number))
    return runs.groupBy(*SERIES, "run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.sum("n_missing").alias("n_missing_hours")
    ).drop("run")


def plan_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day ranges to request again, for the national feed (site 0) and each
    weather site. A day is complete if all its 24 hours have all measures.

    National days are the service's own, at a fixed offset; irradiance days are
    UTC. Expected are all days between the first and last requested by any
    landed file of the feed, failed ones included.
    """
    offset = int(NATIONAL_OFFSET[:3])
    national = H.national_hourly(spark, data_dir).dropna()
    irradiance = H.site_hourly_irradiance(spark, data_dir).dropna()
    hours = national.select(
        F.lit("generation").alias("feed"), F.lit(0).cast("long").alias("site_id"), utc_date(add_hours("timestamp", offset)).alias("day")
    ).unionByName(irradiance.select(F.lit("irradiance").alias("feed"), "site_id", utc_date("timestamp").alias("day")))
    sites = read_landed(spark, data_dir, "irradiance_payloads").where("site_id is not null").select("site_id").distinct()
    series = spark.range(1).select(F.lit("generation").alias("feed"), F.col("id").alias("site_id")).unionByName(
        sites.select(F.lit("irradiance").alias("feed"), "site_id")
    )
    # One row per feed.
    periods = feeds.landed_files(spark, data_dir).where(F.col("feed").isin("generation", "irradiance")).groupBy("feed").agg(
        F.min("period_start").alias("first_day"), F.max("period_end").alias("last_day")
    )
    return missing_day_ranges(series.join(F.broadcast(periods), "feed"), hours)


PLAN_BACKFILL_REQUESTS_SQL = with_ctes(
    f"""SELECT feed, site_id, min(day) AS start_date, max(day) AS end_date, CAST(sum(missing) AS BIGINT) AS n_missing_hours
        FROM (
          SELECT *, sum(CASE WHEN missing > 0 THEN 0 ELSE 1 END) OVER (PARTITION BY feed, site_id ORDER BY day) AS complete_before
          FROM (
            SELECT s.feed, s.site_id, CAST(hour AS DATE) AS day, count(*) FILTER (WHERE t.timestamp IS NULL) AS missing
            FROM (SELECT 'generation' AS feed, CAST(0 AS BIGINT) AS site_id
                  UNION ALL SELECT DISTINCT 'irradiance', site_id FROM irradiance_payloads WHERE site_id IS NOT NULL) s
            JOIN (SELECT feed, unnest(generate_series(CAST(min(period_start) AS TIMESTAMP),
                                                      CAST(max(period_end) AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour
                  FROM landed_files GROUP BY feed) h ON h.feed = s.feed
            LEFT JOIN (
              SELECT 'generation' AS feed, 0 AS site_id, timestamp + INTERVAL 2 HOUR AS timestamp
              FROM nat_hourly WHERE solar_production_mw IS NOT NULL
              UNION ALL
              SELECT 'irradiance', site_id, timestamp FROM ({SITE_HOURLY_IRRADIANCE_SQL})
              WHERE ghi IS NOT NULL AND dni IS NOT NULL AND dhi IS NOT NULL
            ) t ON t.feed = s.feed AND t.site_id = s.site_id AND t.timestamp = h.hour
            GROUP BY ALL))
        WHERE missing > 0 GROUP BY feed, site_id, complete_before""",
    "nat_hourly",
)
