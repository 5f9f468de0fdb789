"""Streaming sources over a landing area.

A landing area is a folder per feed that grows as files land. Each folder
holds Parquet files whose rows carry the landed file's ``file_id``, its
``landed_at`` arrival time and a ``landing_group`` (the delivery the file came
with). The ``manifest`` folder lists every landed file, failed ones included,
and is written last: a file that it announces is complete.

A delivery may be any number of Parquet files, with its rows in any of them.
Spark's file source picks them up oldest first, and a batch may end anywhere
between them. Jobs that need landed files whole therefore stream the manifest
and read the rows of exactly the files that a batch announces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.operators.joins import broadcast_if_small
from heliogrid.schemas import LANDED_TABLES

LANDING_COLUMNS = [T.StructField("landing_group", T.IntegerType())]

FEED_FOLDERS = {
    "manifest": "landed_files",
    "generation": "generation_payloads",
    "irradiance": "irradiance_payloads",
    "regional": "regional_export_lines",
}


def landing_schema(folder: str) -> T.StructType:
    """Schema of a landing folder: the landed table's columns plus arrival
    time and delivery group."""
    base = LANDED_TABLES[FEED_FOLDERS[folder]]
    fields = list(base.fields)
    if not any(f.name == "landed_at" for f in fields):
        fields.append(T.StructField("landed_at", T.TimestampType()))
    return T.StructType(fields + LANDING_COLUMNS)


def landing_stream(spark: SparkSession, landing_root: str, folder: str, files_per_batch: int | None = 4) -> DataFrame:
    """A landing folder as a stream, ``files_per_batch`` of its Parquet files per
    micro-batch, or with None all that have landed."""
    reader = spark.readStream.schema(landing_schema(folder))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_root}/{folder}")


def feed_files_stream(spark: SparkSession, landing_root: str, files_per_batch: int | None = None) -> DataFrame:
    """All three feeds as one stream that names the landed file of every row."""
    names = [
        landing_stream(spark, landing_root, folder, files_per_batch).select("file_id", "landing_group", F.lit(folder).alias("feed"))
        for folder in ("generation", "irradiance", "regional")
    ]
    return names[0].unionByName(names[1]).unionByName(names[2])


def announced_rows(spark: SparkSession, landing_root: str, folder: str, announced: DataFrame) -> DataFrame:
    """All rows of the files in a manifest batch, and no others. Only the
    folders of their deliveries are read (partition pruning), and rows are not
    shuffled unless the batch announces millions of files."""
    groups = [r[0] for r in announced.select("landing_group").distinct().collect()]
    df = spark.read.schema(landing_schema(folder)).parquet(f"{landing_root}/{folder}")
    files = broadcast_if_small(announced.select("file_id").distinct())
    return df.where(F.col("landing_group").isin(groups)).join(files, "file_id", "left_semi")


def run_to_end(query_writer, checkpoint: str):
    """Start a stream with an available-now trigger and wait until every file
    present at start has been processed."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q
