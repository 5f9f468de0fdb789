"""Stretches of text that repeat the same words periodically, and their removal.

A word can only belong to a periodic run if it stands at least twice in it. So
texts are split at words that occur once, the segments at words that occur once
within them, and so on until no segment changes. Ordinary prose falls apart
into segments that are too short for a run after a few splits.

What survives is compared with itself at a lag. A run's period is the length of
a longest Lyndon word at one of its positions, for the order of the words or
for the reverse one. That leaves two lags for each position, so even a long text
of a single word is scanned in little more than linear time. A lag is followed
in both directions by comparing ranks of stretches of 1, 2, 4, ... words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.batches import bounded, map_batches

# Bytes of text that are split at once, besides single longer texts.
SPLIT_BYTES = 1_000_000
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), False)
ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def split_at_rare_words(words: np.ndarray, segment: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``words`` that may belong to a run of ``least`` words or
    more, and their segments; ``segment`` is ascending."""
    place = np.arange(len(words))
    while len(place):
        _, which, times = np.unique(segment * (words.max() + 1) + words[place], return_inverse=True, return_counts=True)
        kept = times[which] > 1
        place, segment = place[kept], segment[kept]
        new = np.append(True, (np.diff(place) > 1) | (np.diff(segment) > 0))[: len(place)]
        part = np.cumsum(new) - 1
        long_enough = np.bincount(part)[part] >= least if len(part) else kept[:0]
        place, segment = place[long_enough], part[long_enough]
        if kept.all() and long_enough.all():
            break
    return place, segment


def ranks(letters: np.ndarray, longest: int) -> list[np.ndarray]:
    """For stretches of 1, 2, 4, ... letters, up to more than ``longest``, the
    rank of the one that starts at each place."""
    levels = [np.unique(letters, return_inverse=True)[1]]
    while (size := 1 << len(levels) - 1) <= longest:
        last = levels[-1]
        pairs = last * (len(last) + 1)
        pairs[:-size] += last[size:] + 1
        levels.append(np.unique(pairs, return_inverse=True)[1])
    return levels


def next_smaller(rank: list[int]) -> list[int]:
    """For every place the next one of smaller rank, or its own if there is none."""
    found, waiting = list(range(len(rank))), []
    for place, value in enumerate(rank):
        while waiting and rank[waiting[-1]] > value:
            found[waiting.pop()] = place
        waiting.append(place)
    return found


def lag_scan(words: np.ndarray, segment: np.ndarray, least: int) -> np.ndarray:
    """All runs in segments of words, as rows of first and last place and period."""
    # A zero before and after each segment stands below all words.
    at = np.arange(len(words)) + np.unique(segment, return_inverse=True)[1] + 1
    letters = np.zeros(at[-1] + 2, np.int64)
    letters[at] = words + 1
    longest = int(np.bincount(segment).max())
    levels = ranks(letters, longest)
    backward = ranks(np.where(letters > 0, letters.max() + 1 - letters, 0), longest)
    first = np.concatenate([at, at])
    second = np.concatenate([np.array(next_smaller(r[-1].tolist()))[at] for r in (levels, backward)])
    ahead, behind = np.zeros((2, len(first)), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        ahead += (levels[k][first + ahead] == levels[k][second + ahead]) << k
        start = first - behind - (1 << k)
        same = levels[k][np.maximum(start, 0)] == levels[k][second - first + np.maximum(start, 0)]
        behind += (same & (start >= 0)) << k
    period = second - first
    length = period + ahead + behind
    runs = np.column_stack([first - behind, length, period])[length >= np.maximum(least, 2 * period)]
    runs = np.unique(runs, axis=0)
    place = np.zeros(len(letters), np.int64)
    place[at] = np.arange(len(at))
    runs[:, 0] = place[runs[:, 0]]
    return runs


def find_runs(texts: list[list[bytes]], least: int) -> list[np.ndarray]:
    """Each text's runs (start, length, period), by start, then period."""
    number: dict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    place, segment = split_at_rare_words(words, np.repeat(np.arange(len(texts)), sizes), least)
    if not len(place):
        return [np.empty((0, 3), np.int64)] * len(texts)
    runs = lag_scan(words[place], segment, least)
    runs[:, 0] = place[runs[:, 0]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    starts = np.cumsum(sizes) - sizes
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts))))


def without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by spaces, of each run only the first period."""
    kept, at = [], 0
    for start, end in sorted((s + p, s + n) for s, n, p in runs.tolist()):
        if end > at:
            kept += words[at : max(at, start)]
            at = end
    return b" ".join([*kept, *words[at:]]).decode()


def collapse_runs(df: DataFrame, text: str = "text", least: int = 12, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add the columns ``runs`` and ``collapsed`` for each whole text.

    - ``runs``: every stretch of ``least`` or more words that repeats its first
      ``period`` words, at least twice and as far as the text keeps that period,
      as (start, length, period) in words, by start, then period. The period is
      the smallest one; runs of different periods may overlap.
    - ``collapsed``: the words joined by single spaces, without those that lie in
      any run after its first period.

    Words are parted by ASCII white space. A null or empty text has no runs and
    an empty ``collapsed``. Rows are independent of each other. Existing columns
    of these names are replaced, all others stay.
    """
    rest = df.drop(runs, collapsed)
    place = rest.columns.index(text)
    schema = T.StructType([*rest.schema.fields, T.StructField(runs, RUNS, False), T.StructField(collapsed, T.StringType(), False)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, place, SPLIT_BYTES):
            texts = [(t or "").encode().split() for t in batch.column(place).to_pylist()]
            found = find_runs(texts, least)
            offsets = np.append(0, np.cumsum([len(r) for r in found])).astype(np.int32)
            fields = [pa.array(c) for c in np.concatenate(found).T]
            rows = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(ARROW_RUNS.value_type)))
            left = pa.array([without_repeats(t, r) for t, r in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rows, left], names=schema.names)

    return map_batches(rest, find, schema)
