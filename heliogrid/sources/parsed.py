"""Parsed regional lines, stored so that every landed file is parsed once.

The first job over a folder of landed tables parses its lines and stores them;
later ones read the stored table. When files have landed since, only these are
parsed and added. A manifest for each state of the landed table lists the
batches that make it up and is written last, so a job that fails leaves no half
of a batch behind, and readers of an earlier state keep it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid.session import output_dir, path_exists
from heliogrid.sources.landed import landed_state, read_landed, spread
from heliogrid.sources.regional import classify_lines, typed_lines

TABLE = "regional_export_lines"
FILES = "file_id long, n_lines long"


def latest_batches(spark: SparkSession, root: str) -> list[str]:
    """The batches of the manifest that was completed last."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/manifests/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    last = max(found or [], key=lambda f: f.getModificationTime(), default=None)
    return read_manifest(spark, last.getPath().getParent().toString()) if last else []


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    return sorted(r["batch"] for r in spark.read.schema("batch string").parquet(path).collect())


def read_batches(spark: SparkSession, root: str, kind: str, batches: list[str], schema) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{kind}/{b}" for b in batches])


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed lines of all landed regional files. Files are not expected to
    change once landed; should one have gone, or have another number of lines,
    all are parsed anew."""
    root = output_dir(spark, "parsed_regional_lines", data_dir)
    landed = read_landed(spark, data_dir, TABLE)
    schema = typed_lines(classify_lines(landed.limit(0), broadcast_rows=0)).schema
    manifest = f"{root}/manifests/{landed_state(spark, data_dir, [TABLE])}"
    if path_exists(spark, f"{manifest}/_SUCCESS"):
        return read_batches(spark, root, "lines", read_manifest(spark, manifest), schema)
    batches = latest_batches(spark, root)
    # Counting reads no line, only the column of file ids.
    files = landed.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    known = read_batches(spark, root, "files", batches, FILES)
    if known.join(files, ["file_id", "n_lines"], "left_anti").isEmpty():
        new = files.join(known, "file_id", "left_anti")
    else:
        batches, new = [], files
    batch = uuid.uuid4().hex
    new.write.parquet(f"{root}/files/{batch}")
    new = spark.read.schema(FILES).parquet(f"{root}/files/{batch}")
    lines = spread(landed.join(new, "file_id", "left_semi") if batches else landed)
    typed_lines(classify_lines(lines)).write.parquet(f"{root}/lines/{batch}")
    batches = [*batches, batch]
    spark.createDataFrame([(b,) for b in batches], "batch string").coalesce(1).write.mode("overwrite").parquet(manifest)
    return read_batches(spark, root, "lines", batches, schema)
