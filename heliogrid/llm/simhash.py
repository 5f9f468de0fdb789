"""Groups of near-identical texts by SimHash fingerprints.

A fingerprint's bit is the majority of that bit over the hashes of a text's
shingles, so texts that share most shingles differ in few bits. To find all
pairs within a distance without comparing all pairs, every distinct
fingerprint emits its ball: all variants within half the distance. Two
fingerprints are within the distance exactly if their balls meet.

A variant lies in a limited number of balls, so no group of colliding
fingerprints grows with the data; within one, all are linked to the smallest,
which keeps the groups whole without emitting all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.batches import Scratch, bounded, map_batches
from heliogrid.llm.components import components

SEED = 42
# For each value of a byte, which of its bits are set, lowest first.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint_of(text: str | None, words_per_shingle: int) -> int:
    """The 64-bit fingerprint of one whole text, as a signed number."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*[words[i : len(words) - n + 1 + i] for i in range(n)]))
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, text: str = "text", words_per_shingle: int = 3, fingerprint: str = "fingerprint") -> DataFrame:
    """Add the column ``fingerprint`` (long): each whole text, lower-cased in
    A-Z and cut into words at ASCII white space, as shingles with repeats. A
    shorter text is one shingle; one without words, or null, is 0."""
    place = df.columns.index(text)
    rest = df.drop(fingerprint)
    schema = T.StructType([*rest.schema.fields, T.StructField(fingerprint, T.LongType(), False)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, place):
            values = [fingerprint_of(t, words_per_shingle) for t in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, type=pa.int64())], names=schema.names)

    return map_batches(rest, compute, schema)


def variant_masks(distance: int) -> list[int]:
    """Signed 64-bit masks with at most ``distance`` bits set."""
    masks = [sum(1 << b for b in bits) for k in range(distance + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join distinct ``fingerprint`` values into the same
    groups as all pairs within ``max_distance`` bits do.

    An even distance needs balls of half of it. For an odd one, the outer half
    of each ball may meet only the inner half of another.
    """
    inner = max_distance // 2
    n_inner = sum(comb(64, k) for k in range(inner + 1))
    masks = F.array(*[F.lit(m).cast("long") for m in variant_masks(max_distance - inner)])
    balls = fingerprints.select("fingerprint", F.posexplode(masks).alias("nth", "mask")).select(
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
        "fingerprint",
        F.when(F.col("nth") < n_inner, F.col("fingerprint")).alias("near"),
    )
    met = Window.partitionBy("variant")
    return (
        balls.withColumn("hub", F.min("near").over(met))
        .filter(F.col("fingerprint") != F.col("hub"))
        .select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
        .distinct()
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """(key, text_hash, fingerprint, component, group): for every row, the
    smallest key of its group; ``text_hash`` (xxhash64) tells apart texts of one
    key, and ``group`` tells apart groups whose smallest keys are equal or null.

    Texts are linked if their fingerprints differ in at most ``max_distance``
    bits; groups follow links of any length. Rows with equal keys or equal
    texts each get their result. A null key belongs to its text's group but
    never names it; a group of null keys alone has a null component.
    """
    scratch = Scratch(df.sparkSession, "simhash")
    source = F.col(f"`{text}`")
    texts = df.select(F.col(f"`{key}`").alias(key), source.alias("__text"), F.xxhash64(source).alias("text_hash"))
    rows = scratch.save(with_fingerprints(texts, "__text", words_per_shingle).drop("__text"))
    distinct = scratch.save(rows.groupBy("fingerprint").agg(F.min(key).alias("first")))
    joined = components(scratch, fingerprint_links(distinct, max_distance))
    grouped = distinct.join(joined, distinct.fingerprint == joined.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )
    names = grouped.groupBy("group").agg(F.min("first").alias("component"))
    named = scratch.save(grouped.join(names, "group").select("fingerprint", "component", "group"))
    return rows.join(named, "fingerprint").select(key, "text_hash", "fingerprint", "component", "group")
