"""Writing and reading the hourly dataset, and the stored regional readings.

Outputs go below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.functions.time import utc_date
from heliogrid.operators.cleaning import dedup_mean
from heliogrid.plans import feeds
from heliogrid.plans import hourly as H
from heliogrid.plans.period import (
    DEFAULT_END,
    DEFAULT_START,
    check_period,
    irradiance_in_period,
    national_in_period,
)
from heliogrid.plans.quality import FeedCheckError, feed_checks
from heliogrid.schemas import HOURLY, HOURLY_COLUMNS
from heliogrid.session import materialize, output_dir, path_exists
from heliogrid.sources.files import read_dataset_csv as _read_dataset_csv
from heliogrid.sources.landed import landed_state

log = logging.getLogger(__name__)

# Text form of times in written CSV datasets, e.g. 2025-10-20 05:00:00+00:00.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"
# ISO 8601 form of times in written JSON datasets.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def dataset_folder_name(start: dt.date, end: dt.date) -> str:
    return f"solar_dataset_{start.isoformat()}_{end.isoformat()}"


def data_period(dataset: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC day of a dataset."""
    row = dataset.agg(F.min(utc_date("timestamp")).alias("a"), F.max(utc_date("timestamp")).alias("b")).first()
    if row is None or row["a"] is None:
        raise FeedCheckError("the hourly dataset is empty; nothing to write")
    return row["a"], row["b"]


def write_csv(dataset: DataFrame, folder: str) -> None:
    """Comma-separated UTF-8 with one header line and no index column, times as
    ``2025-10-20 05:00:00+00:00``, NULL as an empty field, replacing the folder.

    The hourly dataset has one row per hour of the period, so it is written as
    one sorted file.
    """
    (
        dataset.select(*HOURLY_COLUMNS)
        .orderBy("timestamp")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("timeZone", "UTC")
        .option("encoding", "UTF-8")
        .csv(folder)
    )


def write_json(dataset: DataFrame, folder: str) -> None:
    """One JSON object per row with every key present (NULL as null), ISO UTC
    times, replacing the folder."""
    (
        dataset.select(*HOURLY_COLUMNS)
        .orderBy("timestamp")
        .coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", JSON_TIME_FORMAT)
        .option("timeZone", "UTC")
        .json(folder)
    )


def read_json_dataset(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(HOURLY)
        .option("timestampFormat", JSON_TIME_FORMAT)
        .option("timeZone", "UTC")
        .json(folder)
    )


def csv_root(spark: SparkSession, data_dir: str) -> str:
    """Where datasets of a chosen period are written."""
    return output_dir(spark, "datasets_csv", data_dir)


def whole_csv_root(spark: SparkSession, data_dir: str) -> str:
    """Where the dataset of all that has landed by now is written, apart from
    those of a chosen period and from those of earlier landed tables."""
    return f"{output_dir(spark, 'whole_datasets_csv', data_dir)}/{landed_state(spark, data_dir)}"


def write_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly dataset to ``solar_dataset_START_END`` and read it back."""
    # Files that land during the build belong to a later dataset.
    root = whole_csv_root(spark, data_dir)
    dataset = materialize(H.build_hourly_dataset(spark, data_dir))
    start, end = data_period(dataset)
    folder = f"{root}/{dataset_folder_name(start, end)}"
    write_csv(dataset, folder)
    return _read_dataset_csv(spark, folder)


def write_dataset_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly dataset as JSON records and read it back."""
    dataset = materialize(H.build_hourly_dataset(spark, data_dir))
    start, end = data_period(dataset)
    folder = f"{output_dir(spark, 'datasets_json', data_dir)}/{dataset_folder_name(start, end)}"
    write_json(dataset, folder)
    return read_json_dataset(spark, folder)


def latest_dataset(spark: SparkSession, root: str) -> str | None:
    """The folder below ``root`` whose dataset was completed last."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/solar_dataset_*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    last = max(found or [], key=lambda f: f.getModificationTime(), default=None)
    return last.getPath().getParent().toString() if last else None


def read_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the dataset that :func:`write_dataset_csv` wrote last (writing
    it first when there is none yet, or the landed tables have changed since)."""
    folder = latest_dataset(spark, whole_csv_root(spark, data_dir))
    return _read_dataset_csv(spark, folder) if folder else write_dataset_csv(spark, data_dir)


def period_dataset(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> H.HourlyBuild:
    """Check the period, read and validate the feeds and build the dataset of
    the period, with the counts of values out of bounds and missing. Where the
    feeds share no hour, the dataset is empty.

    National points are kept in the fixed-offset day window and irradiance
    points on whole UTC days; regional readings are not filtered, so readings
    outside the period still anchor the interpolation inside it.
    """
    check_period(start, end)
    nat = national_in_period(feeds.national_points(spark, data_dir), start, end)
    # One row per time, stored so that the payloads are read once for both the check and the build.
    points = irradiance_in_period(feeds.irradiance_points(spark, data_dir), start, end)
    irr = materialize(dedup_mean(points, ["timestamp"], H.IRRADIANCE_MEASURES))
    reg = feeds.regional_readings(spark, data_dir)
    checks = feed_checks(nat, irr, reg).collect()
    for row in checks:
        log.info("feed %s: %d rows, missing %s", row["source"], row["n_rows"], list(row["missing_columns"]))
    failed = [r for r in checks if not r["ok"]]
    if failed:
        raise FeedCheckError(f"feeds failed validation: {[r.asDict() for r in failed]}")
    build = H.build_hourly(nat, irr, reg, stored=True)
    build = H.HourlyBuild(materialize(build.dataset), materialize(build.counts))
    build.log_counts()
    return build


def write_counts(build: H.HourlyBuild, folder: str) -> None:
    """Write a dataset's counts beside it, as a small table."""
    build.counts.coalesce(1).write.mode("overwrite").parquet(f"{folder}.counts")


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of a period's dataset that was written to ``folder``."""
    return spark.read.parquet(f"{folder}.counts")


def export_period(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date,
                  out_root: str | None = None) -> DataFrame:
    """Build the dataset of a period, write it as CSV and read it back."""
    build = period_dataset(spark, data_dir, start, end)
    root = out_root or csv_root(spark, data_dir)
    folder = f"{root}/{dataset_folder_name(start, end)}"
    write_csv(build.dataset, folder)
    write_counts(build, folder)
    log.info("wrote %s", folder)
    return _read_dataset_csv(spark, folder).orderBy("timestamp")


def export_period_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run for 2025-10-21 to 2025-10-31, written to
    ``solar_dataset_2025-10-21_2025-10-31``."""
    return export_period(spark, data_dir, DEFAULT_START, DEFAULT_END)


FORMATS = {"csv": (write_csv, _read_dataset_csv), "json": (write_json, read_json_dataset)}


def export_period_as(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date,
                     output_format: str = "csv", out_root: str | None = None,
                     build: H.HourlyBuild | None = None) -> DataFrame:
    """Build the dataset of a period, write it to ``solar_dataset_START_END.FORMAT``
    and read it back. The folder of another format stays as it is. ``build`` is that
    period's :func:`period_dataset` where a caller has it already."""
    if output_format not in FORMATS:
        raise ValueError(f"output_format must be one of {sorted(FORMATS)}, not {output_format!r}")
    write, read = FORMATS[output_format]
    build = build or period_dataset(spark, data_dir, start, end)
    root = out_root or output_dir(spark, "datasets_by_format", data_dir)
    folder = f"{root}/{dataset_folder_name(start, end)}.{output_format}"
    write(build.dataset, folder)
    write_counts(build, folder)
    log.info("wrote %s", folder)
    return read(spark, folder)


def export_period_in_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run for 2025-10-21 to 2025-10-31 in either format, read back. Both
    formats are written from one build of the dataset."""
    build = period_dataset(spark, data_dir, DEFAULT_START, DEFAULT_END)
    csv, json = (
        export_period_as(spark, data_dir, DEFAULT_START, DEFAULT_END, f, build=build).select(
            F.lit(f).alias("output_format"), *HOURLY_COLUMNS
        )
        for f in ("csv", "json")
    )
    return csv.unionByName(json)


# ------------------------------------------------------------------ stored readings

STORED_COLUMNS = ["file_id", "line_no", "day", "timestamp", "region", "solar_production_mw", "consumption_mw"]


# Tasks, and so files, that a stored day is split over.
FILES_PER_DAY = 4


def store_readings(readings: DataFrame, table: str, files: DataFrame | None = None) -> None:
    """Upsert parsed readings into a table partitioned by UTC day.

    The files in ``readings``, or those in the column ``file_id`` of ``files``,
    which may have no readings (any more), replace their own earlier rows; rows of other
    files stay. Only days with rows of these files, old or new, are rewritten
    (dynamic partition overwrite). A day that loses its last row is overwritten
    by an empty marker, a row without a file that readers skip. What the new
    days hold is written apart first, so the write never reads what it replaces.
    """
    spark = readings.sparkSession
    merged = readings.withColumn("day", utc_date("timestamp")).select(*STORED_COLUMNS)
    if path_exists(spark, table):
        batch = materialize(merged)
        stored = stored_table(spark, table)
        batch_files = (batch if files is None else files).select("file_id").distinct()
        left_days = stored.join(batch_files, "file_id", "left_semi").select("day").distinct()
        touched = left_days.unionByName(batch.select("day")).distinct()
        kept = stored.join(touched, stored["day"].eqNullSafe(touched["day"]), "left_semi")
        kept = kept.join(batch_files, "file_id", "left_anti")
        merged = materialize(kept.unionByName(batch).unionByName(left_days, allowMissingColumns=True))
    (
        merged.repartition("day", F.pmod(F.xxhash64("file_id", "line_no"), F.lit(FILES_PER_DAY)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )


def stored_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*STORED_COLUMNS).filter("file_id is not null")


def store_regional_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parsed regional readings by UTC day and return the table."""
    table = output_dir(spark, "regional_readings", data_dir)
    files = feeds.regional_lines(spark, data_dir).select("file_id").distinct()
    store_readings(feeds.regional_readings(spark, data_dir), table, files)
    return stored_table(spark, table)
