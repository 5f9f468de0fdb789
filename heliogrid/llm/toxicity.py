"""A toxicity classifier with a subsequence string kernel.

The kernel of two strings counts the subsequences of four characters they
share, each weighted down by the length it spreads over. An insult with
characters inserted or left between its letters therefore stays close to the
plain one. A support vector machine needs the kernel only to a few landmark
strings (Nyström's method): those that set the toxic texts of a labelled sample
apart. A text has two kernels with a landmark: the highest of its words, and
their sum against the text's number of words. The second tells a text full of
insults from one with a word that only begins like one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heliogrid.llm.batches import bounded, map_batches

ORDER = 4
DECAY = np.float32(0.6)
# Longer words are cut into overlapping parts of this length.
PART = 24
# Stands before every word, so that a word's beginning counts as a letter.
START = "^"
# A word resembles a landmark if it has these shares of the landmark's letters
# and of its subsequences; the kernel with any other word counts as 0.
LETTERS = 0.8
FLOOR = 0.55
CAUTION = 5
# The sum of kernels counts in full at one such word in so many; texts count as
# this much longer, so that one word in a short text is no sign.
ONE_IN, LONGER = 50, 100
# Words a task remembers before it starts over; bounds its memory.
KNOWN_WORDS = 250_000
# Bytes of text whose words are held at once.
WORDS_BYTES = 1_000_000
SPACED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


@dataclass(frozen=True)
class Model:
    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, kernels: np.ndarray) -> np.ndarray:
        margin = kernels @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500)))


def shared_subsequences(words: list[str], landmark: str) -> np.ndarray:
    """The subsequence kernel of each word with ``landmark``."""
    width = max(map(len, words))
    letters = np.zeros((width, len(words)), dtype=np.uint32)
    codes = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    letters[:] = codes.T
    return kernel_columns(letters, landmark)


def kernel_columns(letters: np.ndarray, landmark: str) -> np.ndarray:
    """``letters[i]`` holds the i-th letter of every word, 0 past its end."""
    width, n = letters.shape
    # closed[q][i]: shared subsequences of q letters in the landmark so far and
    # the first i letters of the word, weighted up to the ends of both.
    closed = [np.ones((width + 1, n), dtype=np.float32)] + [np.zeros((width + 1, n), dtype=np.float32) for _ in range(ORDER - 1)]
    total = np.zeros(n, dtype=np.float32)
    for letter in landmark:
        same = (letters == ord(letter)).astype(np.float32) * DECAY**2
        total += (same * closed[ORDER - 1][:-1]).sum(axis=0)
        for q in range(ORDER - 1, 0, -1):
            ending = np.zeros(n, dtype=np.float32)
            closed[q] *= DECAY
            for i in range(width):
                ending = ending * DECAY + same[i] * closed[q - 1][i]
                closed[q][i + 1] += ending
    return total


def letter_sets(codes: np.ndarray) -> np.ndarray:
    """The letters of each row as bits of one number."""
    return np.bitwise_or.reduce(np.where(codes > 0, np.uint64(1) << (codes.astype(np.uint64) % np.uint64(64)), np.uint64(0)), axis=1)


def words_of(text: str) -> set[str]:
    """A text's distinct words; letters that stand alone in a row are one word."""
    text = text.lower()
    return set(text.split()) | {"".join(m.split()) for m in SPACED.findall(text)}


class Kernels:
    """Kernels of texts with landmarks, remembering the words seen."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self.own = np.array([float(shared_subsequences([x], x)[0]) for x in landmarks])
        self.known: set[str] = set()
        self.close: dict[str, np.ndarray] = {}

    def learn(self, words: set[str]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known, self.close = set(), {}
        new = words - self.known
        self.known |= new
        by_width: dict[int, tuple[list[str], list[str]]] = {}
        for word in new:
            marked = START + word
            for start in range(0, max(1, len(marked) - PART // 2), PART // 2):
                part = marked[start : start + PART]
                if len(part) >= ORDER:
                    whole, parts = by_width.setdefault(-(-len(part) // 4), ([], []))
                    whole.append(word)
                    parts.append(part)
        for width, (whole, parts) in by_width.items():
            codes = np.array(parts, dtype=f"U{4 * width}").view(np.uint32).reshape(-1, 4 * width)
            letters = letter_sets(codes)
            for j, (landmark, own) in enumerate(zip(self.landmarks, self.own)):
                wanted = letter_sets(np.array([landmark]).view(np.uint32).reshape(1, -1))
                near = np.flatnonzero(np.bitwise_count(letters & wanted) >= LETTERS * np.bitwise_count(wanted))
                for some in np.array_split(near, len(near) // 4096 + 1) if len(near) else []:
                    share = kernel_columns(np.ascontiguousarray(codes[some].T), landmark) / own
                    for i, value in zip(some[share >= FLOOR].tolist(), share[share >= FLOOR].tolist()):
                        kernels = self.close.setdefault(whole[i], np.zeros(len(self.landmarks)))
                        kernels[j] = min(1, max(kernels[j], value))

    def of(self, texts: list[str | None]) -> np.ndarray:
        words = [words_of(t or "") for t in texts]
        self.learn(set().union(*words))
        close = set(self.close)
        highest, total = np.zeros((2, len(texts), len(self.landmarks)))
        for i, mine in enumerate(words):
            for word in mine & close:
                np.maximum(highest[i], self.close[word], out=highest[i])
                total[i] += self.close[word]
        sizes = np.array([len(mine) + LONGER for mine in words]).reshape(-1, 1)
        return np.hstack([highest, np.minimum(1, ONE_IN * total / sizes)])


def count_stems(texts: DataFrame) -> DataFrame:
    """(stem, toxic, clean): how many words start so, over the texts of either
    label; a text's repeated words count once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 0, WORDS_BYTES):
            counts = Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w.strip(".,;:!?\"'()|") for w in words_of(text or "")}
                counts.update((w[:n], label) for w in words for n in range(4, min(11, len(w) + 1)))
            keys = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string())]
                + [pa.array([counts[k] if k[1] == label else 0 for k in keys], pa.int64()) for label in (1, 0)],
                names=["stem", "toxic", "clean"],
            )

    counted = map_batches(texts.select("text", "label"), count, "stem string, toxic long, clean long")
    return counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def choose_landmarks(stems: DataFrame, n_toxic: int, n_clean: int, most: int) -> list[str]:
    """Stems that set toxic texts apart, none much like one before it."""
    rate = F.col("toxic") / n_toxic - 20 * F.col("clean") / max(1, n_clean)
    top = stems.filter((F.col("toxic") >= 3) & (rate > 0)).orderBy(rate.desc(), F.length("stem").desc(), "stem").limit(40 * most)
    chosen: list[str] = []
    for (stem,) in top.select(F.concat(F.lit(START), "stem")).collect():
        own = shared_subsequences([stem], stem)[0]
        if all(shared_subsequences([stem], c)[0] < FLOOR * min(own, shared_subsequences([c], c)[0]) for c in chosen):
            chosen.append(stem)
        if len(chosen) == most:
            break
    return chosen


def fit_margin(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 2000) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss. A clean text
    that is called toxic weighs as much as ``CAUTION`` toxic ones missed."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 1, CAUTION)
    share = share / share.sum()
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * (share[:, None] * x * x).sum() + penalty)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * y * short))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit_toxicity(spark_texts: DataFrame, most_landmarks: int = 24) -> Model:
    """Train on ``text`` and ``label`` (1 toxic, 0 not) of a bounded sample.

    The caller bounds the sample; ``sample_labelled`` does. Without texts of
    both labels, every text scores the share of toxic ones.
    """
    texts = spark_texts.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    landmarks = choose_landmarks(count_stems(texts), n_toxic, n_clean, most_landmarks) if n_toxic and n_clean else []
    if not landmarks:
        share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
        return Model([], np.empty(0), 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = with_kernels(texts, landmarks).select("label", "kernels").collect()
    x, y = np.array([r["kernels"] for r in rows]), np.array([1.0 if r["label"] else -1.0 for r in rows])
    own = np.array([shared_subsequences(landmarks, c) for c in landmarks], dtype=float)
    among = own / np.sqrt(np.outer(np.diag(own), np.diag(own)))
    values, vectors = np.linalg.eigh(among)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
    whiten = np.kron(np.eye(2), whiten)
    weights, bias = fit_margin(x @ whiten, y)
    # The margin's zero is the border of the classes; its slope only sets how fast scores part.
    return Model(landmarks, whiten @ weights, bias, 4.0, 0.0)


def with_kernels(texts: DataFrame, landmarks: list[str]) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernels = Kernels(landmarks)
        for batch in bounded(batches, 0, WORDS_BYTES):
            rows = pa.array(kernels.of(batch.column(0).to_pylist()).tolist(), type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(1), rows], names=["label", "kernels"])

    return map_batches(texts.select("text", "label"), compute, "label int, kernels array<double>")


def sample_labelled(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", per_label: int = 3000) -> DataFrame:
    """(text, label) of at most ``per_label`` labelled texts of each label,
    picked by a hash of their key. The bound keeps training the same size
    over any corpus; scoring covers every text."""
    wanted = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    picked = [
        wanted.filter(F.col("label") == value).distinct().orderBy(F.xxhash64(key), key).limit(per_label) for value in (0, 1)
    ]
    return docs.select(key, "text").join(F.broadcast(picked[0].unionByName(picked[1])), key).select("text", "label")


def with_toxicity(df: DataFrame, model: Model, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the column ``score``: how likely each whole text is toxic, from 0
    to 1. Nothing but the text enters it; null and empty texts score alike. An
    existing column ``score`` is replaced."""
    rest = df.drop(score)
    place = rest.columns.index(text)
    schema = T.StructType([*rest.schema.fields, T.StructField(score, T.DoubleType(), False)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernels = Kernels(model.landmarks)
        for batch in bounded(batches, place, WORDS_BYTES):
            values = model.scores(kernels.of(batch.column(place).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=schema.names)

    return map_batches(rest, compute, schema)
