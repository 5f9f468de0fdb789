"""Tables for streaming sinks and incremental state.

``DayTable`` is partitioned by UTC day and rewrites only days whose rows change;
a batch that failed half-way is repeated over it.

``VersionedTable`` is written anew by each batch. A micro-batch never overwrites the version it reads: batch ``b`` writes
``<root>/v=<b>`` and then a commit marker. Readers take the newest committed
version, so a batch that failed half-way is simply redone from the previous
version on restart, and a batch that is replayed writes the same version
again. This gives exactly-once results with plain Parquet files. Versions that
a run wrote itself are removed once two newer ones are committed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.functions.time import utc_date
from heliogrid.session import materialize, path_exists

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{_MARKER}")):
            out.append(int(name[2:]))
    return sorted(out)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.made: list[int] = []

    def latest_version(self, before: int | None = None) -> int | None:
        versions = [v for v in committed_versions(self.spark, self.root) if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, before: int | None = None) -> DataFrame:
        """Newest committed version (older than ``before`` when given); empty if none."""
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def commit(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> None:
        path = f"{self.root}/v={version}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        fs, jpath = _fs(self.spark, f"{path}/{_MARKER}")
        fs.create(jpath, True).close()
        self.made = [v for v in self.made if v != version] + [version]
        while len(self.made) > 2:
            fs, jpath = _fs(self.spark, f"{self.root}/v={self.made.pop(0)}")
            fs.delete(jpath, True)


class DayTable:
    """Rows with a ``timestamp``, stored in one folder per UTC day."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = T.StructType.fromDDL(schema)

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """All rows, or those of some days; other folders are then not read."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField("day", T.DateType())])).parquet(self.root)
        return (rows if days is None else rows.where(F.col("day").isin(list(days)))).select(*self.schema.names)

    def revise(self, rows: DataFrame, days: Collection[dt.date]) -> list[dt.date]:
        """Make ``rows`` the content of ``days`` and return the days that change;
        the files of all others stay as they are. A day cannot lose all its rows."""
        rows = materialize(rows.select(*self.schema.names))

        def digests(df: DataFrame) -> DataFrame:
            each = F.xxhash64(*self.schema.names).cast("decimal(38,0)")
            return df.groupBy(utc_date("timestamp").alias("day")).agg(F.count("*").alias("n"), F.sum(each).alias("digest"))

        changed = [r["day"] for r in digests(rows).exceptAll(digests(self.read(days))).collect()]
        if changed:
            (
                rows.withColumn("day", utc_date("timestamp"))
                .where(F.col("day").isin(changed))
                .repartition("day")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day")
                .parquet(self.root)
            )
        return sorted(changed)
