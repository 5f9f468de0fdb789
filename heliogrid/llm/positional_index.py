"""Exact phrase and proximity search with a positional inverted index.

The index is a table of segments, each over a bounded amount of text: its
distinct words and, for each, the ascending positions at which it stands. Whole
documents belong to one segment, so searching needs no shuffle, and a word that
is frequent everywhere has a list in each segment and no group of its own.

A phrase is found by intersecting the lists of its words, moved by their places
in the phrase and taken from the rarest word on: few starts are left after the
first lists, so the long ones are only probed. All phrases go through a segment
together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.batches import bounded, map_batches

# Bytes of text of one segment, besides single longer texts.
SEGMENT_BYTES = 2_000_000
# Bytes of phrases that are broadcast at once; more are searched block by block.
BLOCK_BYTES = 4_000_000
SPANS = "array<struct<start: int, end: int>>"
ARROW_SPANS = pa.struct([("start", pa.int32()), ("end", pa.int32())])
# Words are runs of letters, digits and non-ASCII characters, lower-cased in
# A-Z; every other byte becomes a space.
FOLDED = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower()], np.uint8)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words one after another, and the number of words of each text."""
    values = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
    data = FOLDED[np.frombuffer(b" ".join([*values, b""]), np.uint8)]
    inside = data != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(last - first)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    ends = np.cumsum([len(v) + 1 for v in values])
    return words, np.diff(np.searchsorted(first, ends), prepend=0)


def index_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment: its number, the ``documents`` (key, n_words), and as
    binary columns the distinct ``words`` joined by spaces, with the ``counts``
    and ``positions`` of each.

    Whole texts are indexed. Null and empty texts have no words; rows with null
    or repeated keys are documents of their own. Other columns are left out.
    The result is to be stored, as only then the segments keep their numbers.
    """
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    document = T.StructType([rows.schema["key"], T.StructField("n_words", T.IntegerType())])
    binary = [T.StructField(name, T.BinaryType()) for name in ("words", "counts", "positions")]
    schema = T.StructType([T.StructField("documents", T.ArrayType(document)), *binary])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1, SEGMENT_BYTES):
            words, sizes = words_of(batch.column(1))
            coded = words.dictionary_encode()
            # Word and position as one number: sorting keeps every list ascending.
            entries = np.sort(coded.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(words)))
            documents = pa.StructArray.from_arrays([batch.column(0), pa.array(sizes, pa.int32())], ["key", "n_words"])
            lists = [
                b" ".join(coded.dictionary.to_pylist()),
                np.bincount(entries >> 32, minlength=len(coded.dictionary)).astype("<u4").tobytes(),
                (entries & 0xFFFFFFFF).astype("<u4").tobytes(),
            ]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents)]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array([x], pa.binary()) for x in lists]], names=schema.names)

    return map_batches(rows, build, schema).withColumn("segment", F.monotonically_increasing_id())


class Segment:
    """The lists of one segment, all in one ascending array of word and position."""

    def __init__(self, sizes: np.ndarray, words: bytes, counts: bytes, positions: bytes):
        self.starts = np.cumsum(sizes) - sizes
        self.words = pa.array(words.split(b" ") if words else [], pa.binary())
        self.counts = np.frombuffer(counts, "<u4").astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.positions = np.frombuffer(positions, "<u4").astype(np.int64)
        self.entries = np.repeat(np.arange(len(self.counts)) << 32, self.counts) | self.positions

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The segment's numbers of these words, -1 for words that it lacks."""
        return pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)

    def documents(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def spans(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The union of spans as (document, start, end), counted in each document."""
        document = self.documents(start)
        order = np.lexsort((start, document))
        # One more place between documents keeps their spans apart.
        start, reach = (start + document)[order], np.maximum.accumulate((end + document)[order])
        new = np.flatnonzero(np.append(True, start[1:] > reach[:-1])[: len(start)])
        document, start, end = document[order][new], start[new], reach[np.append(new[1:], len(start))[: len(new)] - 1]
        before = self.starts[document] + document
        return document, start - before, end - before


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as ``rows`` of word numbers, -1 past the end of a shorter
    one; ``items`` from ``first`` on are the numbers of the keys that have it."""

    words: pa.Array
    rows: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    first: np.ndarray
    keys: pa.Array


def phrases_of(items: pa.Table, length: int) -> Phrases:
    """Every ``length`` consecutive words of each item; a shorter one is a whole phrase."""
    words, sizes = words_of(items["text"].combine_chunks())
    coded, keys = words.dictionary_encode(), items["item"].combine_chunks().dictionary_encode()
    number = np.append(coded.indices.to_numpy().astype(np.int64), -1)
    count = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    item = np.repeat(np.arange(len(sizes)), count)
    ends = np.cumsum(sizes)
    place = (np.arange(len(item)) - (np.cumsum(count) - count)[item] + (ends - sizes)[item])[:, None] + np.arange(length)
    rows = np.where(place < ends[item][:, None], number[np.minimum(place, len(number) - 1)], -1)
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    key = pc.fill_null(keys.indices, -1).to_numpy(zero_copy_only=False)[item]
    pairs = np.unique(np.column_stack([which.reshape(-1), key]), axis=0)
    first = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
    return Phrases(coded.dictionary, rows, (rows >= 0).sum(axis=1), pairs[:, 1], first, keys.dictionary)


def pieces(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several ranges one after another, and which range each is of."""
    which = np.repeat(np.arange(len(count)), count)
    return np.arange(len(which)) + (first - np.cumsum(count) + count)[which], which


def occurrences(segment: Segment, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which phrases start where in a segment, each within one document."""
    number = segment.numbers(phrases.words)
    past = phrases.rows < 0
    rows = np.where(past, -2, number[phrases.rows] if len(number) else -1)
    phrase = np.flatnonzero((rows != -1).all(axis=1))
    if not len(phrase):
        return phrase, phrase
    rows, size = rows[phrase], phrases.sizes[phrase]
    order = np.argsort(np.where(past[phrase], 2**62, segment.counts[rows]), axis=1, kind="stable")
    rarest = rows[np.arange(len(rows)), order[:, 0]]
    at, row = pieces(segment.first[rarest], segment.counts[rarest])
    start = segment.positions[at] - order[row, 0]
    for k in range(1, rows.shape[1]):
        offset = order[row, k]
        word = rows[row, offset]
        wanted = word << 32 | np.maximum(start + offset, 0)
        found = segment.entries[np.minimum(np.searchsorted(segment.entries, wanted), len(segment.entries) - 1)] == wanted
        kept = (word < 0) | found
        row, start = row[kept], start[kept]
    kept = (start >= 0) & (segment.documents(start) == segment.documents(start + size[row] - 1))
    return phrase[row[kept]], start[kept]


def search(index: DataFrame, find: Callable[[Segment], list[pa.Array]], schema: str) -> DataFrame:
    """Apply ``find`` to every segment; its columns follow the segment's number."""
    names = T.StructType.fromDDL(schema).names

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                number, sizes, *lists = batch.slice(i, 1).columns
                columns = find(Segment(sizes.flatten().to_numpy().astype(np.int64), *[x[0].as_py() for x in lists]))
                yield pa.RecordBatch.from_arrays([pa.repeat(number[0], len(columns[0])), *columns], names=names)

    sizes = F.col("documents.n_words").alias("sizes")
    return map_batches(index.select("segment", sizes, "words", "counts", "positions"), each, schema)


def grouped(group: np.ndarray, of: np.ndarray, values: pa.Array) -> pa.Array:
    """``values``, whose ascending groups are ``of``, as one list per ``group``."""
    offsets = np.append(np.searchsorted(of, group), len(of)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def blocks_of(items: DataFrame, key: str, text: str) -> Iterator[pa.Table]:
    """Distinct (item, text) rows in blocks of about ``BLOCK_BYTES``, fetched one by one."""
    items = items.select(F.col(f"`{key}`").alias("item"), F.col(f"`{text}`").alias("text")).filter("text <> ''").distinct()
    n = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    return (items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == b).toArrow() for b in range(n))


def united(spans: Column) -> Column:
    """The union of spans that were found in several blocks."""

    def add(done: Column, new: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        meets = F.coalesce(new["start"] <= last["end"], F.lit(False))
        return F.when(meets, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(new)))

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def find_phrases(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", length: int = 10) -> DataFrame:
    """One row per indexed document: ``key``, ``n_words``, ``hits`` and ``items``.

    - ``hits``: the spans of words, end exclusive, that lie in any occurrence of
      ``length`` consecutive words of an item, or of all its words if it has fewer,
    - ``items``: the distinct keys of these items.

    ``index`` is a stored table of ``index_documents``. Items without words are
    never found; the hits of an item without a key count, but it is not listed.
    Items are searched in blocks of bounded size, so any number will do.
    """
    context = index.sparkSession.sparkContext
    schema = f"segment long, nth int, hits {SPANS}, items array<{items.select(F.col(f'`{key}`')).dtypes[0][1]}>"

    def search_block(block: pa.Table) -> DataFrame:
        shared = context.broadcast(phrases_of(block, length))

        def find(segment: Segment) -> list[pa.Array]:
            phrases = shared.value
            phrase, start = occurrences(segment, phrases)
            of, first, last = segment.spans(start, start + phrases.sizes[phrase])
            at, which = pieces(phrases.first[phrase], phrases.first[phrase + 1] - phrases.first[phrase])
            pairs = np.unique(np.column_stack([segment.documents(start)[which], phrases.items[at]]), axis=0)
            pairs = pairs[pairs[:, 1] >= 0]
            hit = np.unique(of)
            spans = pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(last, pa.int32())], fields=list(ARROW_SPANS))
            keys = phrases.keys.take(pa.array(pairs[:, 1]))
            return [pa.array(hit, pa.int32()), grouped(hit, of, spans), grouped(hit, pairs[:, 0], keys)]

        return search(index, find, schema)

    found = [search_block(block) for block in blocks_of(items, key, text)]
    hits = reduce(DataFrame.unionByName, found)
    if len(found) > 1:
        hits = hits.groupBy("segment", "nth").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items")])
        hits = hits.withColumns({"hits": united(F.col("hits")), "items": F.array_distinct("items")})
    documents = index.select("segment", F.posexplode("documents").alias("nth", "document"))
    return documents.join(hits, ["segment", "nth"], "left").select(
        "document.key", "document.n_words", *[F.coalesce(c, F.array().cast(dict(hits.dtypes)[c])).alias(c) for c in ("hits", "items")]
    )


def near_spans(segment: Segment, words: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest spans of at most ``within`` words that hold all ``words``."""
    lists = [segment.positions[segment.first[w] : segment.first[w] + segment.counts[w]] for w in words[np.argsort(segment.counts[words])]]
    rarest, close = lists[0], [lists[0]]
    for positions in lists[1:]:
        at = np.searchsorted(rarest, positions)
        behind = positions - rarest[np.maximum(at - 1, 0)]
        ahead = rarest[np.minimum(at, len(rarest) - 1)] - positions
        close.append(positions[(np.abs(behind) < within) | (np.abs(ahead) < within)])
    start = np.unique(np.concatenate(close))
    end = start
    for positions in close:
        end = np.maximum(end, np.append(positions, 2**62)[np.searchsorted(positions, start)])
    kept = end - start < within
    start, end = start[kept], end[kept]
    kept = segment.documents(start) == segment.documents(end)
    start, end = start[kept], end[kept]
    # Of spans with one end, the last start makes the shortest.
    kept = np.append(end[1:] != end[:-1], True)[: len(end)]
    return start[kept], end[kept] + 1


def find_nearby(index: DataFrame, items: DataFrame, within: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """(key, item, start, end): every place where all distinct words of an item
    stand within ``within`` words of a document, in any order. A place is the
    shortest span of words that holds them, end exclusive; items without words
    have none."""
    context = index.sparkSession.sparkContext
    schema = f"segment long, nth int, item {items.select(F.col(f'`{key}`')).dtypes[0][1]}, start int, end int"

    def search_block(block: pa.Table) -> DataFrame:
        words, sizes = words_of(block["text"].combine_chunks())
        coded = words.dictionary_encode()
        wanted = [np.unique(x) for x in np.split(coded.indices.to_numpy(), np.cumsum(sizes)[:-1])]
        shared = context.broadcast((coded.dictionary, wanted, block["item"].combine_chunks()))

        def find(segment: Segment) -> list[pa.Array]:
            words, wanted, keys = shared.value
            number, places = segment.numbers(words), [np.empty((3, 0), np.int64)]
            for i, mine in enumerate(wanted):
                if len(mine) and (number[mine] >= 0).all():
                    start, end = near_spans(segment, number[mine], within)
                    places.append(np.stack([np.full(len(start), i), start, end]))
            item, start, end = np.concatenate(places, axis=1)
            nth = segment.documents(start)
            before = segment.starts[nth]
            return [pa.array(nth, pa.int32()), keys.take(pa.array(item)), pa.array(start - before, pa.int32()), pa.array(end - before, pa.int32())]

        return search(index, find, schema)

    found = reduce(DataFrame.unionByName, [search_block(block) for block in blocks_of(items, key, text)])
    documents = index.select("segment", F.posexplode("documents").alias("nth", "document"))
    return found.join(documents, ["segment", "nth"]).select("document.key", "item", "start", "end")
