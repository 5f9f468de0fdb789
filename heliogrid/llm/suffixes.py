"""Removal of passages that an earlier document already has.

A byte goes if a string of ``length`` bytes around it also starts in a document
with a smaller id. Comparing all suffixes would multiply the corpus, so only
some are sorted: of the grams inside each window of ``length`` bytes, the one
with the least hash marks a suffix. Equal windows mark equal suffixes, so every
repeat meets at one.

1. Marked suffixes are range-partitioned by their leading bytes, with splitters
   from a sample. Each bucket sorts its suffixes by several keys and compares
   neighbours: where all windows around a suffix are also in an earlier
   document they are covered; where only some of the bytes are shared, they
   stay open. Equal suffixes have equal keys, so none is cut off by a splitter.
2. The open windows, which lie at the borders of repeats, are compared one by
   one, in buckets by their hash.
3. Covered bytes are cut out of the texts.

A passage that stands in very many documents leaves each few megabytes of text
only once, for the smallest id there. Later copies are covered at once and join
no bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.batches import Scratch, bounded, map_batches

# Leading bytes by which suffixes are compared.
GRAM = 16
# Text whose suffixes one bucket sorts.
BUCKET_BYTES = 8_000_000
# Suffixes per splitter that are sampled, and splitters at most; with more
# buckets, each range of suffixes is dealt over several by a hash.
SAMPLED, MOST_SPLITTERS = 200, 4096
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
# What is known of a suffix, or of a single window: its document and the hash
# of its text, the windows from ``start`` on, of which the first ``before`` lie
# well before the suffix, and hashes: ``key`` to sort by, ``mark`` of all bytes
# around, ``left`` and ``right`` of the bytes that either half of the windows share.
ENTRY = {
    "id": np.int64,
    "text": np.int32,
    "key": np.uint64,
    "mark": np.uint32,
    "left": np.uint16,
    "right": np.uint16,
    "start": np.uint32,
    "count": np.uint16,
    "before": np.uint16,
}
PARTS = list(ENTRY)[2:]
# Runs of covered windows: in rows of their own, whose buckets are negative.
COVERED = {"start": np.uint32, "count": np.uint32}
ROWS = "bucket long, ids binary, texts binary, doc binary, " + ", ".join(f"{n} binary" for n in PARTS)
RUNS = "id long, text_hash int, start int, count int, open boolean"


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each begins and ends."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def eights(data: np.ndarray) -> np.ndarray:
    """At every position, the next eight bytes as one number that sorts like them."""
    padded = np.append(data, np.zeros(16, np.uint8))
    out = np.empty(len(data) + 8, dtype=np.uint64)
    for i in range(8):
        out[i::8] = np.frombuffer(padded, dtype=">u8", offset=i, count=(len(out) - i + 7) // 8)
    return out


def mixed(value: np.ndarray, more: np.ndarray) -> np.ndarray:
    value = (value ^ more) * MIX[0]
    return value ^ (value >> np.uint64(32))


def digest(words: np.ndarray, start: np.ndarray, size: np.ndarray, longest: int) -> np.ndarray:
    """Hashes of the strings at ``start`` with ``size`` bytes, 8 to ``longest``."""
    value = size.astype(np.uint64) * MIX[1]
    for at in range(0, longest, 8):
        value = mixed(value, words[np.minimum(start + at, start + size - 8)])
    return value


def marked_suffixes(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Suffixes marked in texts: ``doc``, ``key`` (four leading bytes, then a
    hash of the gram), ``start`` and ``count`` of the windows that mark it, and
    ``mark``, a hash of all their bytes."""
    words = eights(data)
    grams = mixed(words[:-8] * MIX[1], words[8:])
    least = (grams & ~np.uint64(2**32 - 1)) | np.arange(len(grams), dtype=np.uint64)
    size, window = 1, length - GRAM + 1
    while size < window:
        step = min(size, window - size)
        least[:-step] = np.minimum(least[:-step], least[step:])
        size += step
    long_enough = np.flatnonzero(np.diff(bounds) >= length)
    first = np.union1d(np.flatnonzero(least[1:] != least[:-1]) + 1, bounds[long_enough])
    doc = np.searchsorted(bounds, first, side="right") - 1
    last = np.minimum(np.append(first[1:], len(data)) - 1, bounds[doc + 1] - length)
    kept = first <= last
    first, last, doc = first[kept], last[kept], doc[kept]
    suffix = (least[first] & np.uint64(2**32 - 1)).astype(np.int64)
    half = (length - GRAM) // 2
    before = np.clip(suffix - half - first + 1, 0, last - first + 1)
    size = np.full(len(first), GRAM + half)
    return {
        "doc": doc,
        "key": (words[suffix] & ~np.uint64(2**32 - 1)) | (grams[suffix] & np.uint64(2**32 - 1)),
        "mark": digest(words, first, last - first + length, 2 * length - GRAM).astype(np.uint32),
        # Only compared where some windows hold these bytes.
        "left": digest(words, np.maximum(suffix - half, 0), size, GRAM + half).astype(np.uint16),
        "right": digest(words, np.minimum(suffix, len(data) - GRAM - half), size, GRAM + half).astype(np.uint16),
        "start": first - bounds[doc],
        "count": last - first + 1,
        "before": before,
    }


def found_earlier(ids: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which entries have an equal one with a smaller id."""
    order = np.lexsort((ids, *keys))
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        ranked = key[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    ranked = ids[order]
    least = ranked[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else ranked
    out = np.empty(len(order), dtype=bool)
    out[order] = ranked > least
    return out


def in_runs(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
    """Windows that follow each other in a document, put together. Two given
    runs of a document are equal or have no window in common."""
    order = np.lexsort((start, doc))
    doc, start, end = (x[order].astype(np.int64) for x in (doc, start, start + count))
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))[: len(doc)])
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return {"doc": doc[first], "start": start[first], "count": end[last] - start[first]}


def row_of(bucket: int, kinds: dict[str, type], entries: dict[str, np.ndarray], ids: np.ndarray, texts: np.ndarray) -> list:
    docs, doc = np.unique(entries["doc"], return_inverse=True)
    row = [bucket, ids[docs].tobytes(), texts[docs].tobytes(), doc.astype(np.uint32).tobytes()]
    return row + [entries[n].astype(kinds[n]).tobytes() if n in kinds and n in entries else b"" for n in PARTS]


def packed(entries: dict[str, np.ndarray], bucket: np.ndarray, ids: np.ndarray, texts: np.ndarray, covered: np.ndarray) -> pa.RecordBatch:
    """Entries as one row for each bucket, with their arrays as bytes. Covered
    ones get a row, and a bucket, to themselves."""
    rest = np.flatnonzero(~covered)
    order = rest[np.argsort(bucket[rest], kind="stable")]
    cuts = np.append(np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1)), len(order)).tolist()
    rows = [row_of(int(bucket[order[a]]), ENTRY, {n: v[order[a:b]] for n, v in entries.items()}, ids, texts) for a, b in zip(cuts, cuts[1:])]
    if covered.any():
        runs = in_runs(*[entries[n][covered] for n in ("doc", "start", "count")])
        # Any number will do, as long as it differs between most rows.
        own = -1 - int((ids.sum(dtype=np.int64) * 31 + texts.sum(dtype=np.int64)) & 0xFFFFFFFFFF)
        rows.append(row_of(own, COVERED, runs, ids, texts))
    kinds = [pa.int64()] + [pa.binary()] * (3 + len(PARTS))
    names = [c.split()[0] for c in ROWS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=k) for i, k in enumerate(kinds)], names=names)


def unpacked(table: pa.Table, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    def arrays(name: str, kind: type) -> list[np.ndarray]:
        return [np.empty(0, kind), *[np.frombuffer(value.as_buffer(), dtype=kind) for value in table[name]]]

    docs = arrays("doc", np.uint32)
    out = {name: np.concatenate([v[d] for v, d in zip(arrays(column, ENTRY[name]), docs)]) for name, column in (("id", "ids"), ("text", "texts"))}
    return out | {name: np.concatenate(arrays(name, kind)) for name, kind in kinds.items()}


def runs(groups: list[tuple[dict[str, np.ndarray], np.ndarray, bool]]) -> pa.Table:
    out = []
    for entries, chosen, is_open in groups:
        columns = [entries["id"], entries["text"], *[entries[n].astype(np.int32) for n in ("start", "count")]]
        out.append(pa.table([*[c[chosen] for c in columns], np.full(int(chosen.sum()), is_open)], names=[c.split()[0] for c in RUNS.split(", ")]))
    return pa.concat_tables(out)


def known_runs(table: pa.Table) -> pa.Table:
    """Runs that were known to be covered before the buckets were filled."""
    mine = unpacked(table, COVERED)
    return runs([(mine, np.ones(len(mine["id"]), bool), False)])


def shared_keys(entries: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The entries whose key another id has too, sorted by key. Most suffixes
    stand only once and are done with."""
    order = np.argsort(entries["key"], kind="stable")
    key, ids = entries["key"][order], entries["id"][order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    if not len(first):
        return entries
    shared = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
    order = order[np.repeat(shared, np.diff(np.append(first, len(key))))]
    return {n: v[order] for n, v in entries.items()}


def compare_suffixes(key: tuple, table: pa.Table) -> pa.Table:
    """Sort one bucket's suffixes and tell which windows are covered or open."""
    if key[0].as_py() < 0:
        return known_runs(table)
    mine = shared_keys(unpacked(table, {n: ENTRY[n] for n in PARTS}))
    covered = found_earlier(mine["id"], mine["key"], mine["mark"], mine["left"], mine["right"])
    rest, halves = {n: v[~covered] for n, v in mine.items()}, []
    for side, chosen in (("left", rest["before"] > 0), ("right", rest["before"] < rest["count"])):
        half = {n: v[chosen] for n, v in rest.items()}
        if side == "left":
            half["count"] = half["before"]
        else:
            half["start"], half["count"] = half["start"] + half["before"], half["count"] - half["before"]
        # Smaller ids take part too: a later copy is measured against them.
        earlier, later = (found_earlier(sign * half["id"], half["key"], half[side]) for sign in (1, -1))
        halves.append((half, earlier | later, True))
    return runs([(mine, covered, False), *halves])


def compare_windows(key: tuple, table: pa.Table) -> pa.Table:
    """Tell which of one bucket's single windows are covered, in runs."""
    if key[0].as_py() < 0:
        return known_runs(table)
    mine = shared_keys(unpacked(table, {"key": ENTRY["key"], "start": ENTRY["start"]}))
    covered = found_earlier(mine["id"], mine["key"])
    texts, doc = np.unique(np.stack([mine["id"][covered], mine["text"][covered]]), axis=1, return_inverse=True)
    found = in_runs(doc.reshape(-1), mine["start"][covered], np.ones(len(doc.reshape(-1)), np.int64))
    found |= {"id": texts[0][found["doc"]], "text": texts[1][found["doc"]].astype(np.int32)}
    return runs([(found, np.ones(len(found["id"]), bool), False)])


def bucket_limits(texts: DataFrame, length: int) -> tuple[np.ndarray, int]:
    """Keys that part the corpus's suffixes into ranges of about equal size, and
    the number of buckets for each range."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(int(size // BUCKET_BYTES) + 1, MOST_SPLITTERS)
    if ranges == 1:
        return np.empty(0, dtype=np.uint64), 1
    # About one suffix in 17 bytes is marked; of these, one in 50 is looked at.
    share = min(1.0, ranges * SAMPLED * 50 * 17 / size)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 0, 1_000_000):
            keys = marked_suffixes(*raw(batch.column(0)), length)["key"][::50]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])

    rows = map_batches(texts.select("text").sample(share, seed=1), sample, "key long").toPandas()
    keys = np.sort(rows["key"].to_numpy(dtype=np.int64).view(np.uint64))
    limits = np.unique(keys[np.linspace(0, len(keys) - 1, ranges + 1).astype(int)[1:-1]]) if len(keys) else keys
    return limits, int(size // BUCKET_BYTES // ranges) + 1


def repeated_runs(scratch: Scratch, texts: DataFrame, length: int) -> DataFrame:
    """(id, text_hash, start, count): runs of windows that start in an earlier document."""
    limits, per_range = bucket_limits(texts, length)
    buckets = (len(limits) + 1) * per_range
    shared = scratch.spark.sparkContext.broadcast(limits)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in bounded(batches, 0):
            ids, texts_ = (whole.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            parts, done = [], 0
            for batch in bounded(iter([whole]), 0, 250_000):
                parts.append(marked_suffixes(*raw(batch.column(0)), length))
                parts[-1]["doc"] += done
                done += batch.num_rows
            mine = {n: np.concatenate([p[n] for p in parts]) for n in parts[0]}
            covered = found_earlier(ids[mine["doc"]], mine["key"], mine["mark"], mine["left"], mine["right"])
            bucket = np.searchsorted(shared.value, mine["key"], side="right") * per_range
            yield packed(mine, bucket + (mine["key"] % np.uint64(per_range)).astype(np.int64), ids, texts_, covered)

    found = scratch.save(map_batches(texts, suffixes, ROWS).groupBy("bucket").applyInArrow(compare_suffixes, RUNS))
    by_text = found.filter("open").groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "count")).alias("runs"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 0, 1_000_000):
            data, bounds = raw(batch.column(0))
            ids, texts_ = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            lists = batch.column(3)
            run = lists.flatten()
            start, count = (run.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            each = np.repeat(np.arange(len(doc)), count)
            start = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            doc = doc[each]
            mark = digest(eights(data), start + bounds[doc], np.full(len(doc), length), length)
            mine = {"doc": doc, "key": mark, "start": start, "count": np.ones(len(doc), np.int64)}
            yield packed(mine, (mark % np.uint64(buckets)).astype(np.int64), ids, texts_, found_earlier(ids[doc], mark))

    with_open = texts.join(by_text, ["id", "text_hash"]).select("text", "id", "text_hash", "runs")
    at_borders = map_batches(with_open, windows, ROWS).groupBy("bucket").applyInArrow(compare_windows, RUNS)
    return found.filter("not open").unionByName(at_borders).select("id", "text_hash", "start", "count")


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """The rows of ``df`` with three more columns:

    - ``kept``: the bytes of the whole text that are left (binary),
    - ``kept_text``: these as text, without parts of characters cut in two,
    - ``removed``: the removed runs as (start, end) in bytes, end exclusive.

    Repeats are judged on the input, not on what is left, and never cross
    documents. Rows with equal keys do not cover each other. A null key is no
    document of the order: its text stays and covers nothing. A null text is
    empty. Columns of these names are replaced.
    """
    if not GRAM <= length <= 2**15:
        raise ValueError(f"length must be from {GRAM} to {2**15}")
    scratch = Scratch(df.sparkSession, "suffixes")
    rest = df.drop("kept", "kept_text", "removed")
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # Tells apart texts of one id.
    text_hash = F.hash(source)
    texts = rest.select(source.alias("text"), F.col(f"`{key}`").cast("long").alias("id"), text_hash.alias("text_hash"))
    found = repeated_runs(scratch, texts.filter("id is not null"), length)
    found = found.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "count")).alias("__runs"))
    found = found.select(F.col("id").alias("__id"), F.col("text_hash").alias("__text_hash"), "__runs")
    joined = rest.join(found, (F.col(f"`{key}`").cast("long") == F.col("__id")) & (text_hash == F.col("__text_hash")), "left")
    joined = joined.select(*[F.col(f"`{c}`") for c in rest.columns], "__runs")
    place = rest.columns.index(text)
    span = T.StructType([T.StructField("start", T.IntegerType(), False), T.StructField("end", T.IntegerType(), False)])
    schema = T.StructType(
        [
            *rest.schema.fields,
            T.StructField("kept", T.BinaryType(), False),
            T.StructField("kept_text", T.StringType(), False),
            T.StructField("removed", T.ArrayType(span, False), False),
        ]
    )
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, place):
            kept, removed = [], []
            for value, found_runs in zip(batch.column(place).to_pylist(), batch.columns[-1].to_pylist()):
                data, at, parts, gone = (value or "").encode(), 0, [], []
                for r in sorted(found_runs or [], key=lambda r: r["start"]):
                    start, end = r["start"], r["start"] + r["count"] - 1 + length
                    if gone and start <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], end)
                    else:
                        gone.append({"start": start, "end": end})
                for g in gone:
                    parts.append(data[at : g["start"]])
                    at = g["end"]
                kept.append(b"".join([*parts, data[at:]]))
                removed.append(gone)
            texts = pa.array([k.decode("utf-8", "ignore") for k in kept], type=pa.string())
            columns = [*batch.columns[:-1], pa.array(kept, type=pa.binary()), texts, pa.array(removed, type=spans)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_batches(joined, cut, schema)
