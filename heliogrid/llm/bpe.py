"""Byte-level BPE encoding and decoding of whole texts.

Texts repeat words, so a task numbers its distinct words, merges all of them
together and copies the results into the texts. Merging uses an index from
each pair of tokens to all its positions in the task's words: the ranks that
occur are applied in ascending order, each at all its positions at once, and
only the entries of neighbouring pairs are updated. A token made at one rank
can only take part in later ranks, so one ascending pass is complete.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.batches import gathered, map_batches

# Rank of a pair that no merge joins.
NO_RANK = np.int32(2**31 - 1)
# Distinct words a task remembers before it starts over; bounds its memory.
KNOWN_WORDS = 400_000
# Bytes of text that are encoded at once, as merging has a cost for each rank.
ENCODED_BYTES = 6_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, the others for 256, 257, ..."""
    spare = count(256)
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255 else chr(next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Merge tables of a byte-level BPE file in the JSON format of the
    ``tokenizers`` library, as arrays that a broadcast can carry."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], dtype=np.int64)
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    pieces = [b""] * (1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]))
    for token, i in ids.items():
        pieces[i] = bytes(to_byte[c] for c in token)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    for token, i in added.items():
        pieces[i] = token.encode()
    return {
        "pairs": pair_table(keys),
        "merged": np.array([ids[a + b] for a, b in pairs], dtype=np.int32),
        "bytes": np.array([ids[c] for c in byte_characters()], dtype=np.int32),
        "pieces": pieces,
        "added": added,
    }


def slots(keys: np.ndarray, size: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - size.bit_length())).astype(np.int64)


def pair_table(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their ranks in a hash table. A key whose slot is taken lies in
    one of the next; most of the table is empty."""
    size = 1 << (16 * len(keys)).bit_length()
    held, ranks = np.full(size, -1, np.int64), np.full(size, NO_RANK)
    left, slot = np.arange(len(keys), dtype=np.int32), slots(keys, size)
    while len(left):
        free = held[slot] < 0
        held[slot[free]], ranks[slot[free]] = keys[left[free]], left[free]
        out = held[slot] != keys[left]
        left, slot = left[out], (slot[out] + 1) % size
    return held, ranks


def pair_ranks(vocabulary: dict, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    held, ranks = vocabulary["pairs"]
    wanted = (left.astype(np.int64) << 32) | right
    slot = slots(wanted, len(held))
    found = held[slot]
    out = np.where(found == wanted, ranks[slot], NO_RANK)
    again = np.flatnonzero((found != wanted) & (found >= 0))
    while len(again):
        slot[again] = (slot[again] + 1) % len(held)
        found = held[slot[again]]
        same = found == wanted[again]
        out[again[same]] = ranks[slot[again[same]]]
        again = again[~same & (found >= 0)]
    return out


def merge_words(vocabulary: dict, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words one after another, and each word's number of ids."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    n = int(lengths.sum())
    token = np.append(vocabulary["bytes"][np.frombuffer(b"".join(words), dtype=np.uint8)], np.int32(-1))
    word_ends = np.cumsum(lengths)
    # Position n stands for "none" in both directions.
    after = np.arange(1, n + 2, dtype=np.int32)
    before = np.arange(-1, n, dtype=np.int32)
    filled = lengths > 0
    after[word_ends[filled] - 1] = n
    before[(word_ends - lengths)[filled]] = n
    after[n] = before[n] = n
    rank = np.append(pair_ranks(vocabulary, token[:-1], token[after[:-1]]), NO_RANK)
    index: list[list[np.ndarray] | None] = [None] * len(vocabulary["merged"])

    def add(positions: np.ndarray, ranks: np.ndarray) -> None:
        known = ranks != NO_RANK
        positions, ranks = positions[known], ranks[known]
        if not len(ranks):
            return
        both = np.sort(ranks.astype(np.int64) << 32 | positions)
        positions, ranks = (both & 0xFFFFFFFF).astype(np.int32), both >> 32
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(ranks)]
        for r, a, b in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if index[r] is None:
                index[r] = [positions[a:b]]
            else:
                index[r].append(positions[a:b])

    add(np.arange(n, dtype=np.int32), rank[:n])
    for r in range(len(index)):
        if index[r] is None:
            continue
        at = index[r][0] if len(index[r]) == 1 else np.concatenate(index[r])
        index[r] = None
        at = at[rank[at] == r]
        if not len(at):
            continue
        second = after[at]
        if token[at[0]] == token[second[0]] and len(at) > 1:
            # In a run of equal tokens, every other pair is joined from the left.
            at = np.sort(at)
            place = np.arange(len(at))
            follows = np.append(False, after[at[:-1]] == at[1:])
            at = at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            second = after[at]
        joined = vocabulary["merged"][r]
        token[at] = joined
        token[second] = -1
        rank[second] = NO_RANK
        beyond = after[second]
        after[at] = beyond
        before[beyond] = at
        before[n] = n
        previous = before[at]
        previous = previous[(token[previous] != joined) & (previous != n)]
        changed = np.concatenate([at, previous])
        new = pair_ranks(vocabulary, token[changed], token[after[changed]])
        rank[changed] = new
        add(changed, new)
    token = token[:n]
    left = token >= 0
    upto = np.append(0, np.cumsum(left))
    return token[left], upto[word_ends] - upto[word_ends - lengths]


class Encoder:
    """Encodes texts with the splitting rules of byte-level BPE.

    A text is cut before every space that follows a non-space character, which
    no word of the vocabulary's splitting pattern crosses. Texts with longer
    white space keep it together in one cut. Cuts are remembered without their
    leading space; those that have none are marked by a byte that no text can
    hold. Each batch looks up its distinct cuts only.
    """

    bare = b"\xff"
    wide_space = re.compile(r"\s ")
    cuts = re.compile(r"\s*\S+(?:\s+\Z)?|\s+")
    # The library's splitting pattern, for cuts of ASCII and Latin letters only.
    latin = re.compile("[\t\n -~À-ÖØ-öø-ž]*")
    latin_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ž]+")
    latin_words = re.compile(
        "'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ž]+| ?[0-9]+| ?[^\\sA-Za-zÀ-ž0-9]+|\\s+(?!\\S)|\\s+"
    )

    def __init__(self, vocabulary: dict):
        from tokenizers import pre_tokenizers

        self.vocabulary = vocabulary
        self.any_words = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary["added"])) + ")") if vocabulary["added"] else None
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = defaultdict(count().__next__)
        self.ids = np.empty(0, dtype=np.int32)
        self.starts = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int64)

    def marked(self, cut: str) -> bytes:
        return cut[1:].encode() if cut[0] == " " else self.bare + cut.encode()

    def numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' cuts one after another, and how many each text has."""
        plain, others = [], []
        for text in pc.fill_null(texts, "").to_pylist():
            special = self.special is not None and any(s in text for s in self.vocabulary["added"])
            if special or not text or text[-1] == " " or self.wide_space.search(text):
                parts = self.special.split(text) if special else [text]
                others.append([self.marked(c) for p in parts for c in ([p] if p in self.vocabulary["added"] else self.cuts.findall(p))])
                plain.append(None)
            else:
                plain.append(self.marked(text))
        lists = pc.split_pattern(pa.array(plain, pa.binary()), " ")
        rest = pa.array([c for cuts in others for c in cuts], pa.binary())
        coded = pa.concat_arrays([lists.flatten(), rest]).dictionary_encode()
        known = np.fromiter(map(self.number.__getitem__, coded.dictionary.to_pylist()), dtype=np.int64, count=len(coded.dictionary))
        numbers = known[coded.indices.to_numpy()]
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if not others:
            return numbers, sizes
        starts, at = np.cumsum(sizes) - sizes, np.flatnonzero(lists.is_null())
        sizes[at] = [len(cuts) for cuts in others]
        starts[at] = len(numbers) - len(rest) + np.cumsum(sizes[at]) - sizes[at]
        return gather(numbers, starts, sizes, np.arange(len(sizes)))[0], sizes

    def words(self, cut: str) -> list[str]:
        if self.latin_word.fullmatch(cut):
            return [cut]
        return self.latin_words.findall(cut) if self.latin.fullmatch(cut) else [cut[a:b] for _, (a, b) in self.any_words(cut)]

    def learn(self) -> None:
        """Merge the cuts that have been numbered since the last call."""
        new = list(islice(self.number, len(self.sizes), None))
        if not new:
            return
        added = self.vocabulary["added"]
        cuts = [c[1:].decode() if c[:1] == self.bare else " " + c.decode() for c in new]
        words = [[c] if c in added else self.words(c) for c in cuts]
        per_cut = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        word_number: dict[str, int] = defaultdict(count().__next__)
        flat = np.fromiter(map(word_number.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=int(per_cut.sum()))
        special = {i: added[w] for w, i in word_number.items() if w in added}
        ids, sizes = merge_words(self.vocabulary, [b"" if i in special else w.encode() for i, w in enumerate(word_number)])
        if special:
            at = np.fromiter(special, dtype=np.int64)
            ids = np.insert(ids, (np.cumsum(sizes) - sizes)[at], np.fromiter(special.values(), dtype=np.int32))
            sizes[at] = 1
        ids, word_sizes = gather(ids, np.cumsum(sizes) - sizes, sizes, flat)
        ends = np.append(0, np.cumsum(word_sizes))[np.cumsum(per_cut)]
        new_sizes = np.diff(np.append(0, ends))
        self.starts = np.append(self.starts, len(self.ids) + ends - new_sizes)
        self.sizes = np.append(self.sizes, new_sizes)
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        numbers, cuts = self.numbers(texts)
        self.learn()
        ids, sizes = gather(self.ids, self.starts, self.sizes, numbers)
        ends = np.append(0, np.cumsum(sizes))[np.cumsum(cuts)]
        return ids, np.diff(np.append(0, ends))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces ``which`` of ``values`` joined together, and their sizes."""
    size = sizes[which]
    ends = np.cumsum(size)
    place = np.arange(int(ends[-1]) if len(ends) else 0)
    place += np.repeat(starts[which] - (ends - size), size)
    return values[place], size


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``: the token ids of each whole text.

    ``tokenizer`` is the path of a byte-level BPE file, read by Spark's driver
    alone. The ids are those of the ``tokenizers`` library without
    added special tokens; the text of a special token is that token. A null
    or empty text has no ids. An existing column ``ids`` is replaced; all
    others stay, whatever their names.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    rest = df.drop(ids)
    schema = T.StructType([*rest.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    place = rest.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in gathered(batches, place, ENCODED_BYTES):
            values, sizes = encoder.encode(batch.column(place))
            offsets = pa.array(np.append(0, np.cumsum(sizes)), type=pa.int32())
            column = pa.ListArray.from_arrays(offsets, pa.array(values, type=pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids])

    return map_batches(rest, encode, schema)


def decode_ids(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text that each row's ``ids`` stand for.

    Bytes that are not UTF-8 become replacement characters; null or no ids
    give an empty text. An existing column ``text`` is replaced.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    rest = df.drop(text)

    @F.pandas_udf(T.StringType())
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece = vocabulary.value["pieces"].__getitem__
        for rows in batches:
            yield pd.Series([b"".join(map(piece, [] if r is None else r.tolist())).decode("utf-8", "replace") for r in rows])

    return rest.withColumn(text, decoded(F.col(f"`{ids}`")))
