"""Raw text files and written datasets.

Raw delimited files become the same ``(line_id, file_id, line_no, line)``
shape as the landed line tables, so one tolerant parser serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.functions.time import parse_instant
from heliogrid.functions.values import to_decimal
from heliogrid.schemas import HOURLY_COLUMNS, MEASURES
from heliogrid.session import materialize
from heliogrid.sources.regional import classify_lines, readings_from_classified


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of every text file under ``path``.

    Columns: line_id, file_id (a hash of the file path), file_path, line_no
    (1-based) and line, without its line break (and without a trailing '\\r').
    A final line break does not start an extra empty line.

    A large file is read by several tasks, one for each split. Lines are numbered
    within their split and moved on by the lines of the splits before it. They are
    written once in between, as a second scan might split the files otherwise.
    """
    lines = materialize(
        spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("at"),
            F.regexp_replace("value", r"\r$", "").alias("line"),
        )
    )
    splits = lines.groupBy("file_path", "split").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    line_no = F.col("at") - F.col("first") + F.col("before") + 1
    return lines.join(splits, ["file_path", "split"]).select(
        F.xxhash64("file_path", line_no).alias("line_id"),
        F.xxhash64("file_path").alias("file_id"),
        "file_path",
        line_no.cast("int").alias("line_no"),
        "line",
    )


def read_regional_csv(spark: SparkSession, path: str) -> DataFrame:
    """Regional export files (';'-separated, header by name) as typed readings,
    with the same tolerance rules as the landed export lines."""
    lines = read_lines(spark, path)
    return readings_from_classified(classify_lines(lines)).join(
        lines.select("file_id", "file_path").distinct(), "file_id"
    )


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """A written hourly dataset read back with the declared hourly schema.

    Columns are found by header name; missing tokens and empty fields are
    NULL; lines with more fields than the header are skipped; times keep their
    offset and become UTC instants.
    """
    fields = {f"{c}__text": c for c in HOURLY_COLUMNS}
    c = classify_lines(read_lines(spark, path), fields, "timestamp__text", sep=",")
    kept = c.where(F.col("is_row") & ~F.col("is_repeated_header"))
    return kept.select(
        parse_instant("timestamp__text", "dataset time").alias("timestamp"),
        *[to_decimal(f"{m}__text").alias(m) for m in MEASURES],
    )


def _with_file_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("file_id", F.xxhash64(F.col("_metadata.file_path")))


def read_generation_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed generation responses (one JSON document per file) as payload rows
    with a file_id derived from the file path."""
    from heliogrid.schemas import GENERATION_PAYLOADS

    schema = T.StructType([f for f in GENERATION_PAYLOADS.fields if f.name != "file_id"])
    return _with_file_ids(spark.read.schema(schema).option("multiLine", "true").json(path))


def read_irradiance_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed weather responses as one row per site object: a file holds one
    object or a list of them. Rows get a payload_id and file_id from the file."""
    from heliogrid.schemas import IRRADIANCE_PAYLOADS

    schema = T.StructType([f for f in IRRADIANCE_PAYLOADS.fields if f.name not in ("payload_id", "file_id")])
    df = _with_file_ids(spark.read.schema(schema).option("multiLine", "true").json(path))
    return df.withColumn("payload_id", F.monotonically_increasing_id())
