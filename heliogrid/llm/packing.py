"""Token sequences for training, packed by power-of-two decomposition.

Every document is encoded and closed by an end token, then cut into pieces
whose lengths are powers of two: as many of the longest length as fit, then
the binary digits of the rest. Each piece is a sequence of its own, so no
sequence crosses documents and none needs padding. Training draws its batches
from sequences of one length, so these are put together in buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.batches import gathered, map_batches
from heliogrid.llm.bpe import ENCODED_BYTES, Encoder, read_vocabulary

PIECE_FIELDS = [
    T.StructField("start", T.LongType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("doc_tokens", T.LongType(), False),
    T.StructField("tokens", T.BinaryType(), False),
]


def piece_lengths(size: int, longest: int) -> list[int]:
    """Powers of two, descending, that add up to ``size``."""
    rest = size % longest
    return [longest] * (size // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    df: DataFrame, tokenizer: str, keep: list[str], text: str = "text", longest: int = 1024, end_token: int = 0
) -> DataFrame:
    """One row per sequence: the columns ``keep`` of its document and

    - ``start``, ``length``: the piece's place in the document's tokens,
    - ``doc_tokens``: the document's number of tokens with its end token,
    - ``tokens``: the ids as little-endian unsigned 32-bit numbers,
    - ``sequence_id``: unique in the result; ``offset``: 0, as a sequence
      holds one piece.

    Rows come in buckets of equal length: every few megabytes of text give all
    their longest sequences first, then those of half the length, and so on.
    ``longest`` is a power of two. A null or empty text is one end token.
    Repeated rows are packed each on their own. The cut needs no shuffle:
    document sizes do not have to be balanced, as a task streams its texts.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    if clash := {f.name for f in PIECE_FIELDS} & set(keep):
        raise ValueError(f"columns of the result cannot be kept from the input: {sorted(clash)}")
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    source = df.select(F.col(f"`{text}`").alias("__text"), *[F.col(f"`{c}`") for c in keep])
    schema = T.StructType([*source.schema.fields[1:], *PIECE_FIELDS])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in gathered(batches, 0, ENCODED_BYTES):
            ids, sizes = encoder.encode(batch.column(0))
            ids = np.insert(ids, np.cumsum(sizes), end_token).astype("<u4")
            totals = sizes + 1
            lengths = [piece_lengths(n, longest) for n in totals.tolist()]
            row = np.repeat(np.arange(len(totals)), [len(x) for x in lengths])
            length = np.array([x for piece in lengths for x in piece], dtype=np.int64)
            ends = np.cumsum(length)
            tokens = pa.Array.from_buffers(
                pa.binary(), len(length), [None, pa.py_buffer((np.append(0, ends) * 4).astype(np.int32)), pa.py_buffer(ids)]
            )
            start = ends - length - (np.cumsum(totals) - totals)[row]
            kept = [c.take(pa.array(row)) for c in batch.columns[1:]]
            columns = [*kept, pa.array(start), pa.array(length), pa.array(totals[row]), tokens]
            in_buckets = pa.array(np.argsort(-length, kind="stable"))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).take(in_buckets)

    return (
        map_batches(source, pack, schema)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Store packed sequences in one folder per length, for training that
    draws each batch from a single length."""
    sequences.write.partitionBy("length").parquet(path)
