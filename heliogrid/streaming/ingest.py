"""Exactly-once ingestion of landed files into parsed feed tables.

A stream over the landing manifest drives the work: each micro-batch names
the files that landed, and ``foreachBatch`` parses their files into the
three parsed tables and writes one ingest-log row per landed file. Every
output of batch ``b`` goes to its own ``batch_id=b`` folder (parsed rows
further by UTC ``day``), written with
overwrite, so a batch replayed after a stop rewrites the same rows instead of
adding them twice; the stream checkpoint records which batches are done.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.functions.time import utc_date
from heliogrid.schemas import IRRADIANCE_POINTS, NATIONAL_POINTS, REGIONAL_READINGS
from heliogrid.sources.generation import extract_solar_generation
from heliogrid.sources.irradiance import extract_irradiance_points
from heliogrid.sources.regional import classify_lines, readings_from_classified
from heliogrid.streaming.sources import announced_rows, landing_stream, run_to_end


def parse_announced(spark: SparkSession, landing_root: str, manifest_batch: DataFrame) -> dict[str, DataFrame]:
    """Parsed rows of the files in one manifest batch, per feed."""
    gen, irr, lines = (announced_rows(spark, landing_root, f, manifest_batch) for f in ("generation", "irradiance", "regional"))
    return {
        "generation": extract_solar_generation(gen),
        "irradiance": extract_irradiance_points(irr, keep=("file_id",)),
        "regional": readings_from_classified(classify_lines(lines)),
    }


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


_DAY = T.StructField("day", T.DateType())

# Declared schemas of the parsed tables (partition column ``day`` last).
PARSED_SCHEMAS = {
    "generation": _with(NATIONAL_POINTS, _DAY),
    "irradiance": _with(IRRADIANCE_POINTS, T.StructField("file_id", T.LongType()), _DAY),
    "regional": _with(REGIONAL_READINGS, _DAY),
}


def parsed_root(out_root: str, feed: str) -> str:
    return f"{out_root}/parsed/{feed}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def ingest_batch(spark: SparkSession, manifest_batch: DataFrame, batch_id: int,
                 landing_root: str, out_root: str) -> dict[str, DataFrame]:
    """Parse one micro-batch of landed files and write its outputs; returns
    the parsed rows as written (read back from the batch folders)."""
    parsed = parse_announced(spark, landing_root, manifest_batch)
    written = {}
    for feed, df in parsed.items():
        root = parsed_root(out_root, feed)
        # Each day goes to few files, as all later reads by day open them.
        by_day = df.withColumn("day", utc_date("timestamp")).hint("rebalance", F.col("day"))
        write_batch(by_day, root, batch_id, ["day"])
        written[feed] = spark.read.schema(PARSED_SCHEMAS[feed]).parquet(f"{root}/batch_id={batch_id}")
    counts = None
    for feed, df in written.items():
        c = df.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_written")).withColumn("feed", F.lit(feed))
        counts = c if counts is None else counts.unionByName(c)
    log = manifest_batch.select("file_id", "feed").distinct().join(counts, ["file_id", "feed"], "left").select(
        "file_id", "feed", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written")
    )
    write_batch(log, f"{out_root}/ingest_log", batch_id)
    return written


def ingest_landed(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str) -> DataFrame:
    """Ingest every landed file not yet ingested, in landing order, and return
    the ingest log (one row per landed file)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, landing_root, out_root)

    run_to_end(landing_stream(spark, landing_root, "manifest").writeStream.foreachBatch(each), checkpoint)
    return read_ingest_log(spark, out_root)


def read_ingest_log(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/ingest_log").select("file_id", "feed", "rows_written")


def read_parsed(spark: SparkSession, out_root: str, feed: str, days: Collection | None = None) -> DataFrame:
    """A parsed table; with ``days``, only those UTC days are read (partition
    pruning on the ``day`` folders). Of a file that came in several batches, the
    rows of the last one count."""
    schema = _with(PARSED_SCHEMAS[feed], T.StructField("batch_id", T.IntegerType()))
    df = spark.read.schema(schema).parquet(parsed_root(out_root, feed))
    if days is not None:
        df = df.where(F.col("day").isin(list(days)))
    log = spark.read.parquet(f"{out_root}/ingest_log").where(F.col("feed") == feed)
    latest = log.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    return df.join(latest, ["file_id", "batch_id"], "left_semi").select(*[f.name for f in PARSED_SCHEMAS[feed] if f.name != "day"])
