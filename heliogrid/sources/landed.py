"""Reading landed tables from a folder of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from heliogrid.schemas import LANDED_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (never inferred)."""
    schema = LANDED_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def landed_state(spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(LANDED_TABLES)) -> str:
    """A name for what landed tables hold now, from their files' paths, sizes
    and times; it changes when files land, change or go."""
    jvm, files = spark.sparkContext._jvm, []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.listFiles(path, True) if fs.exists(path) else None
        while found is not None and found.hasNext():
            f = found.next()
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:10]


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than cores.

    Parsing raw lines and exploding payload arrays is CPU-bound; a table of
    a few large row groups would otherwise be parsed by a few tasks. Large
    inputs already have more partitions than cores and are left alone, so no
    shuffle is added where the scan is parallel by itself.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
