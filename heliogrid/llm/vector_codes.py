"""Vectors as short codes: each part is replaced by its nearest codebook entry.

Vectors become integers and are cut into equal parts. Each place in the vector
has a codebook of its own, trained in rounds: parts go to their nearest entry,
then entries move to the mean of their parts.

The nearest entry is found on Walsh-Hadamard transforms. A transform keeps
squared distances up to a constant factor and gathers most of them in its first
coefficients by sequency, the number of sign changes. The differences are added
up in that order, and an entry is out once its sum exceeds the full distance of
another. All numbers are integers, so results do not depend on rounding or on
how the rows are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from heliogrid.llm.batches import Scratch, map_batches
from heliogrid.llm.vectors import finite

# Coefficients that are added up before entries are compared for the first time.
FIRST = 2


def transformed(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of rows of integers, padded with zeros to a
    power of two, its coefficients by sequency."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    out = np.zeros((len(parts), size), np.int64)
    out[:, : parts.shape[1]] = parts
    step = 1
    while step < size:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
        step *= 2
    return out[:, sequency_order(size)]


def sequency_order(size: int) -> np.ndarray:
    """Which coefficient has 0, 1, 2, ... sign changes: the Gray code of that
    number with its bits reversed."""
    number = np.arange(size)
    gray, order = number ^ number >> 1, np.zeros(size, np.int64)
    for _ in range(size.bit_length() - 1):
        order, gray = order << 1 | gray & 1, gray >> 1
    return order


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, ties to the lower index, and the squared distance."""
    left, right = transformed(parts), transformed(entries)
    size = left.shape[1]
    first = min(FIRST, size)
    sums = sum((left[:, c, None] - right[None, :, c]) ** 2 for c in range(first))
    # The most promising entry's full distance is the bar for all others.
    likely = sums.argmin(axis=1)
    bar = ((left - right[likely]) ** 2).sum(axis=1)
    part, entry = np.nonzero(sums <= bar[:, None])
    total = sums[part, entry]
    for c in range(first, size):
        total += (left[part, c] - right[entry, c]) ** 2
        kept = total <= bar[part]
        part, entry, total = part[kept], entry[kept], total[kept]
    order = np.lexsort((entry, total, part))
    best = order[np.unique(part[order], return_index=True)[1]]
    return entry[best], total[best] // size


@dataclass(frozen=True)
class Codebooks:
    """``entries[p]``: the entries for the part at place p, one in each row."""

    entries: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas."""
        numbers = (str(x) for book in self.entries for x in book.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry indexes, one column for each part, and the distances summed up."""
        found = [nearest(part, book) for part, book in zip(np.split(vectors, len(self.entries), axis=1), self.entries)]
        return np.column_stack([f[0] for f in found]), sum(f[1] for f in found)


    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The integer vectors that rows of entry indexes stand for."""
        return np.hstack([book[codes[:, p]] for p, book in enumerate(self.entries)])


def integers(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def train_codebooks(vectors: DataFrame, first: DataFrame, width: int, parts: int, rounds: int) -> Codebooks:
    """Codebooks for the column ``scaled`` of a stored table, starting as the
    parts of the vectors ``first``. Every round reads the whole table; tasks add
    up their parts by entry, so Spark's driver gets one row for each number of
    the codebooks."""
    books = Codebooks(np.split(integers(first.select("scaled").toArrow()["scaled"], width), parts, axis=1))
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = integers(batch.column(0), width)
                codes, _ = shared.value.encode(rows)
                for p, part in enumerate(np.split(rows, parts, axis=1)):
                    order = np.argsort(codes[:, p], kind="stable")
                    entry, start, count = np.unique(codes[order, p], return_index=True, return_counts=True)
                    total = pa.array(np.add.reduceat(part[order], start).tolist(), pa.list_(pa.int64()))
                    columns = [pa.array(np.full(len(entry), p)), pa.array(entry), pa.array(count), total]
                    yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "count", "total"])

        sums = map_batches(vectors.select("scaled"), add_up, "part long, entry long, count long, total array<long>")
        sums = sums.select("part", "entry", "count", F.posexplode("total").alias("at", "value")).groupBy("part", "entry", "at")
        # Sums over a large table may exceed 64 bits.
        sums = sums.agg(F.sum("count").alias("count"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()
        moved = [book.copy() for book in books.entries]
        for r in sums:
            moved[r["part"]][r["entry"], r["at"]] = int(r["total"]) // r["count"]
        books = Codebooks(moved)
    return books


def compress_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, Codebooks]:
    """The rows of ``df`` with ``codes`` instead of their vectors, and the codebooks.

    - ``codes``: one byte for each part, the index of its entry,
    - ``error``: the squared distance between the vector and what its code
      stands for, in steps of 1 / ``scale``.

    Components x become floor(``scale`` * x). Codebooks start as the parts of
    the rows with the ``entries`` smallest keys, nulls last, ties by the vector;
    an entry that no part goes to stays. Vectors that are null, empty, or hold
    null or non-finite components are left out, and so are those with components
    too large to compare in 64 bits (beyond 2**30 / ``scale`` / size of a part).
    Shorter vectors count as ending in zeros, up to a multiple of ``parts``.
    Existing columns ``codes`` and ``error`` are replaced, all others stay.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256")
    scratch, column = Scratch(df.sparkSession, "vector-codes"), F.col(f"`{vector}`")
    usable = df.filter(finite(column))
    width = -(-max(1, usable.agg(F.max(F.size(column))).first()[0] or 0) // parts) * parts
    largest = 2**30 // (width // parts)
    usable = usable.filter(F.forall(column, lambda x: F.abs(x.cast("double") * scale) <= largest))
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    scaled = F.concat(scaled, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(column)))
    rest = df.drop(vector, "codes", "error").columns
    kept = scratch.save(usable.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), scaled.alias("scaled")))
    first = kept.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "scaled").limit(entries)
    books = train_codebooks(kept, first, width, parts, rounds)
    shared = df.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = shared.value.encode(integers(batch.column(1), width))
            packed = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed, pa.array(error)], names=["row", "codes", "error"])

    schema = T.StructType([kept.schema["row"], T.StructField("codes", T.BinaryType()), T.StructField("error", T.LongType())])
    return map_batches(kept, encode, schema).select("row.*", "codes", "error"), books
