"""Regional export lines parsed continuously as files land.

The stream follows the manifest: each micro-batch reads all lines of the files
it announces, so a file's header (line 1) is always there, however a delivery
is stored, and the lines are parsed with the same tolerant rules as in the
batch job. Readings and per-file line counts of batch ``b`` are written to
``batch_id=b`` folders with overwrite: a replayed batch replaces its own
output, which makes the sink exactly-once together with the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.sources.regional import classify_lines, line_counts_of, readings_from_classified
from heliogrid.streaming.ingest import write_batch
from heliogrid.streaming.sources import announced_rows, landing_stream, run_to_end


def stream_regional(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str) -> None:
    """Run the regional line stream over everything landed so far."""

    def each(announced: DataFrame, batch_id: int) -> None:
        # Read twice rather than kept: kept lines, unpacked, outgrow memory and go to disk.
        lines = announced_rows(spark, landing_root, "regional", announced).select("line_id", "file_id", "line_no", "line")
        classified = classify_lines(lines)
        write_batch(readings_from_classified(classified), f"{out_root}/readings", batch_id)
        write_batch(line_counts_of(classified), f"{out_root}/line_counts", batch_id)

    run_to_end(landing_stream(spark, landing_root, "manifest").writeStream.foreachBatch(each), checkpoint)


def read_readings(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/readings").select(
        "file_id", "line_no", "timestamp", "region", "solar_production_mw", "consumption_mw"
    )


def read_line_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Counts per file; a file delivered again in a later batch counts once,
    with its latest delivery."""
    c = spark.read.parquet(f"{out_root}/line_counts")
    latest = c.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    return c.join(latest, ["file_id", "batch_id"]).select("file_id", "n_lines", "n_rows", "n_rejected")
