"""Arrow batches of bounded text size, and tables below the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from heliogrid.session import job_dir

# Bytes of text that a task works on at once, besides single longer texts.
TEXT_BYTES = 4_000_000


def bounded(batches: Iterator[pa.RecordBatch], column: int, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one hold at most ``limit`` bytes, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def gathered(batches: Iterator[pa.RecordBatch], column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Like ``bounded``, but small batches are also put together, up to ``limit``."""
    waiting, size = [], 0
    for batch in bounded(batches, column, limit):
        more = pc.sum(pc.binary_length(batch.column(column))).as_py() or 0
        if waiting and size + more > limit:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
        waiting.append(batch)
        size += more
    if waiting:
        yield pa.concat_batches(waiting)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` for tables of long texts. Spark cuts batches by rows and
    at a size that suits short ones; executors hold several batches at a time,
    so the session's limit on their size is set to ``TEXT_BYTES``."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BYTES))

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        # Workers are used again, by other steps too.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(tidy, schema)


class Scratch:
    """Tables that one run writes below the shared folder and reads back.

    Reading a written table cuts the lineage, so a lost executor costs no
    more than the step at hand. ``drop`` removes a table of this run that no
    later step reads; tables behind a returned DataFrame stay.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.made = spark, job_dir(spark, name, fresh=True), 0

    def save(self, df: DataFrame) -> DataFrame:
        self.made += 1
        path = f"{self.folder}/{self.made}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, number: int) -> None:
        if 0 < number <= self.made:
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
