"""The default export of every day: that day and the one before it.

Exporting day by day would build the regional series and read all feeds anew for
every run, though the runs overlap. Here each hour is computed once, handed to
the runs whose period holds it, and every run only writes its own rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.time import add_hours, day_start, hour_floor, utc_date
from heliogrid.operators.cleaning import apply_bounds, dedup_mean
from heliogrid.operators.timeseries import hourly_means
from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.plans.export import dataset_folder_name, write_csv
from heliogrid.plans.hourly_sql import _bound, with_ctes
from heliogrid.plans.period import NATIONAL_OFFSET
from heliogrid.schemas import HOURLY_COLUMNS, MAXIMA, MEASURES
from heliogrid.session import materialize, output_dir

log = logging.getLogger(__name__)

OFFSET_HOURS = int(NATIONAL_OFFSET[:3])
# Small datasets written at the same time.
PARALLEL_WRITES = 8


def runs_of(day: Column) -> Column:
    """The runs that ask for a day: its own and the next one's."""
    return F.array(day, F.date_add(day, 1))


def national_runs(points: DataFrame) -> DataFrame:
    """National points, once for each run. A run's window ends at the last full
    second of its day, so a point after that is only in the next run."""
    day = utc_date(add_hours("timestamp", OFFSET_HOURS))
    end = F.timestamp_seconds(F.unix_seconds(day_start(F.date_add(F.col("run_day"), 1))) - OFFSET_HOURS * 3600 - 1)
    return points.where("timestamp is not null").withColumn("run_day", F.explode(runs_of(day))).where(F.col("timestamp") <= end)


def out_of_bounds(columns: list[str]) -> list[Column]:
    """How many values each of ``columns`` has below zero and above its maximum, in all."""
    negative = sum((F.count_if(F.col(c) < 0) for c in columns), F.lit(0))
    above = sum((F.count_if(F.col(c) > MAXIMA[c]) for c in columns), F.lit(0))
    return [negative.alias("n_negative"), above.alias("n_above")]


def plan_runs(national_points: DataFrame, irradiance_points: DataFrame, readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log of all runs, and their datasets in one table, told apart by ``run_day``.

    There is a run for every UTC day on which any feed has a time. It fails where
    its period has no national or no irradiance points, or where there are no
    regional readings at all; its rows are then left out, and their counts NULL.
    """
    national = national_runs(national_points)
    national_hours = materialize(hourly_means(national, ["run_day"], "timestamp", ["solar_production_mw"]))
    # Hours lie within UTC days, so irradiance is handed to runs by the hour.
    exact = dedup_mean(irradiance_points, ["timestamp"], H.IRRADIANCE_MEASURES)
    hours = exact.groupBy(hour_floor("timestamp").alias("timestamp")).agg(
        *[F.avg(c).alias(c) for c in H.IRRADIANCE_MEASURES], F.count("*").alias("n_times")
    )
    irradiance_hours = materialize(hours.withColumn("run_day", F.explode(runs_of(utc_date("timestamp")))))
    regional_hours = materialize(H.regional_totals_from(H.regional_series(readings)))

    joined = apply_bounds(national_hours, ["solar_production_mw"], MAXIMA).join(
        apply_bounds(irradiance_hours, H.IRRADIANCE_MEASURES, MAXIMA), ["run_day", "timestamp"]
    )
    rows = materialize(joined.join(regional_hours, "timestamp").select("run_day", *HOURLY_COLUMNS))

    days = [df.select(utc_date("timestamp").alias("run_day")).where("run_day is not null").distinct() for df in (national_points, irradiance_points, readings)]
    runs = days[0].unionByName(days[1]).unionByName(days[2]).distinct()
    bad = ["n_negative", "n_above"]
    counts = [
        national.groupBy("run_day").agg(F.count("*").alias("n_national")),
        irradiance_hours.groupBy("run_day").agg(F.sum("n_times").alias("n_irradiance")),
        rows.groupBy("run_day").agg(F.count("*").alias("n_rows"), F.sum(sum(F.col(c).isNull().cast("long") for c in MEASURES)).alias("n_null")),
        national_hours.groupBy("run_day").agg(*out_of_bounds(["solar_production_mw"])).unionByName(
            irradiance_hours.groupBy("run_day").agg(*out_of_bounds(H.IRRADIANCE_MEASURES))
        ).groupBy("run_day").agg(*[F.sum(c).alias(c) for c in bad]),
    ]
    for table in counts:
        runs = runs.join(table, "run_day", "left")
    written = (F.coalesce("n_national", F.lit(0)) > 0) & (F.coalesce("n_irradiance", F.lit(0)) > 0) & F.lit(not readings.isEmpty())

    def number(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long")

    journal = runs.select(
        "run_day", F.when(written, "written").otherwise("failed").alias("status"), number("n_national").alias("n_national"),
        number("n_irradiance").alias("n_irradiance"), *[F.when(written, number(c)).alias(c) for c in ("n_rows", "n_null", *bad)],
    )
    return journal, rows


def export_days(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the dataset of every run to ``root`` and return the log of the runs.
    Runs that fail write nothing; an earlier folder of the same period stays."""
    journal, rows = plan_runs(feeds.national_points(spark, data_dir), feeds.irradiance_points(spark, data_dir), feeds.regional_readings(spark, data_dir))
    journal = materialize(journal)

    def write(run_day: dt.date) -> None:
        folder = dataset_folder_name(run_day - dt.timedelta(days=1), run_day)
        write_csv(rows.where(F.col("run_day") == F.lit(run_day)), f"{root}/{folder}")

    # One small row per day.
    status = {r["run_day"]: r["status"] for r in journal.select("run_day", "status").collect()}
    for day in sorted(d for d, s in status.items() if s == "failed"):
        log.warning("the run of %s has no data in a feed", day)
    # All runs are written even if one of them can't be; its error is raised afterwards.
    with ThreadPool(PARALLEL_WRITES) as pool:
        pool.map(inheritable_thread_target(spark)(write), [d for d, s in status.items() if s == "written"], chunksize=1)
    return journal


def run_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the default export of every day of the data and keep a log of the runs."""
    path = output_dir(spark, "daily_exports_log", data_dir)
    export_days(spark, data_dir, output_dir(spark, "daily_datasets_csv", data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_OUT = {
    name: " + ".join(f"count(*) FILTER (WHERE {c} {test.format(MAXIMA[c])})" for c in columns)
    for name, test in (("n_negative", "< 0"), ("n_above", "> {}"))
    for columns in [H.IRRADIANCE_MEASURES]
}
_NATIONAL_MAX = MAXIMA["solar_production_mw"]
_NULLS = " + ".join(f"({c} IS NULL)::INT" for c in MEASURES)
RUN_DAILY_EXPORTS_SQL = with_ctes(
    f"""SELECT run_day, CASE WHEN ok THEN 'written' ELSE 'failed' END AS status, n_national, n_irradiance,
       CASE WHEN ok THEN n_rows END AS n_rows, CASE WHEN ok THEN n_null END AS n_null,
       CASE WHEN ok THEN n_negative END AS n_negative, CASE WHEN ok THEN n_above END AS n_above
FROM (
  WITH runs AS (
    SELECT DISTINCT day AS run_day, day - INTERVAL 26 HOUR AS nat_from, day + INTERVAL 22 HOUR - INTERVAL 1 SECOND AS nat_to,
           day - INTERVAL 1 DAY AS irr_from, day + INTERVAL 1 DAY AS irr_to
    FROM (SELECT timestamp::DATE AS day FROM solar_points UNION ALL SELECT timestamp::DATE FROM irr_points
          UNION ALL SELECT timestamp::DATE FROM parsed) WHERE day IS NOT NULL),
  nat AS (
    SELECT run_day, date_trunc('hour', timestamp) AS timestamp, avg(solar_production_mw) AS solar_production_mw, count(*) AS n
    FROM solar_points JOIN runs ON timestamp BETWEEN nat_from AND nat_to GROUP BY 1, 2),
  irr AS (SELECT run_day, m.* FROM irr_means m JOIN runs ON timestamp >= irr_from AND timestamp < irr_to),
  made AS (
    SELECT run_day, count(*) AS n_rows, sum({_NULLS}) AS n_null
    FROM (SELECT run_day, {_bound('n.solar_production_mw', 'solar_production_mw')} AS solar_production_mw,
                 {', '.join(f"{_bound('i.' + c, c)} AS {c}" for c in H.IRRADIANCE_MEASURES)},
                 r.solar_production_mw_csv, r.consumption_mw
          FROM nat n JOIN irr i USING (run_day, timestamp) JOIN reg_totals r USING (timestamp)) GROUP BY 1)
  SELECT run_day, coalesce(a.n, 0) AS n_national, coalesce(t.n, 0) AS n_irradiance,
         coalesce(a.n, 0) > 0 AND coalesce(t.n, 0) > 0 AND (SELECT count(*) FROM parsed) > 0 AS ok,
         coalesce(n_rows, 0) AS n_rows, coalesce(n_null, 0) AS n_null,
         coalesce(a.low, 0) + coalesce(b.n_negative, 0) AS n_negative, coalesce(a.high, 0) + coalesce(b.n_above, 0) AS n_above
  FROM runs
  LEFT JOIN (SELECT run_day, sum(n) AS n, count(*) FILTER (WHERE solar_production_mw < 0) AS low,
                    count(*) FILTER (WHERE solar_production_mw > {_NATIONAL_MAX}) AS high FROM nat GROUP BY 1) a USING (run_day)
  LEFT JOIN (SELECT run_day, {_OUT['n_negative']} AS n_negative, {_OUT['n_above']} AS n_above FROM irr GROUP BY 1) b USING (run_day)
  LEFT JOIN (SELECT run_day, count(DISTINCT timestamp) AS n FROM irr_points JOIN runs ON timestamp >= irr_from AND timestamp < irr_to
             GROUP BY 1) t USING (run_day)
  LEFT JOIN made USING (run_day))""",
    "parsed", "solar_points", "irr_means", "reg_totals",
)
