"""Allow and block rules for page addresses, judged by a Bloom filter cascade.

The rules list some of the corpus's addresses as blocked. A Bloom filter of the
listed ones also lets some others through; these are all known, because the
corpus's addresses are, and fill a second filter; what that wrongly holds of
the listed ones fills a third, until no mistake is left. An address is judged
by the first level that lacks it. That is exact for every address of the
corpus and takes no join.

Rules see no more of an address than its host and the first characters of its
path, as many as the longest rule has. Addresses are told apart by these only,
so the filters grow with the hosts and not with the pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliogrid.llm.batches import Scratch

# Bits per key and bits set by each: one mistake in about 50.
BITS_PER_KEY, HASHES = 8, 6
# Bits of the largest filter (8 MB). Keys beyond its capacity are parted by
# hash, and each part gets a cascade of its own.
LARGEST_FILTER = 1 << 26
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    blocks: bool

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def with_address(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path`` (up
    to ``?`` or ``#``); both are empty where the address is null or has no ``://``."""
    rest = F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")
    rest = F.when(F.locate("://", F.col(f"`{url}`")) > 0, F.regexp_extract(rest, "^[^?#]*", 0)).otherwise("")
    host = F.substring_index(rest, "/", 1)
    return df.withColumns({"host": F.translate(host, CAPITALS, SMALL), "path": F.substring(rest, F.length(host) + 1, F.length(rest))})


def winning_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as text; null where none does."""
    ordered = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    return F.coalesce(*[F.when(r.fits(host, path), str(r)) for r in ordered], F.lit(None).cast("string"))


def bit_places(key: Column, level: int, bits: int) -> list[Column]:
    """The bits that a key sets at one level."""
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(bits)) for i in range(HASHES)]


def bloom_filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter as an array of 64-bit words."""
    places = keys.select(F.explode(F.array(*bit_places(F.col("key"), level, bits))).alias("bit"))
    words = places.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
    every = words.unionByName(keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits")))
    every = every.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("words"))


def holds(words: Column, key: Column, level: int, bits: int) -> Column:
    one = F.lit(1).cast("long")
    set_bits = [
        F.get(words, F.shiftright(bit, 6).cast("int")).bitwiseAND(F.call_function("shiftleft", one, (bit % 64).cast("int"))) != 0
        for bit in bit_places(key, level, bits)
    ]
    return reduce(Column.__and__, set_bits)


def build_cascade(scratch: Scratch, keys: DataFrame) -> list[tuple[DataFrame, int]]:
    """Levels (filter, bits) for ``keys`` with ``key`` and ``listed``, all distinct."""
    levels, left = [], keys
    while True:
        inside = F.col("listed") if len(levels) % 2 == 0 else ~F.col("listed")
        n = left.filter(inside).count()
        if not n:
            return levels
        level, bits = len(levels), max(64, -(-n * BITS_PER_KEY // 64) * 64)
        words = scratch.save(bloom_filter(left.filter(inside), level, bits))
        levels.append((words, bits))
        # The next level holds what this one wrongly lets through; the one after it, again those of this side.
        left = scratch.save(left.filter(inside | holds(words.scalar(), F.col("key"), level, bits)))


def listed_by(levels: list[tuple[DataFrame, int]], key: Column) -> Column:
    """Whether the cascade lists a key: the first level that lacks it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        words, bits = levels[level]
        answer = F.when(~holds(words.scalar(), key, level, bits), F.lit(level % 2 == 1)).otherwise(answer)
    return answer


def judge_addresses(df: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rule`` is the longest that fits, null where none does. Addresses that no
    rule blocks are allowed. Existing columns of these names are replaced;
    repeated rows repeat their verdict.
    """
    scratch = Scratch(df.sparkSession, "url-filter")
    seen = max(len(r.path) for r in rules)
    rows = with_address(df, url)
    # A host has no slash and a path starts with one, so the two can stand together.
    key = F.concat("host", F.substring("path", 1, seen))
    rule = winning_rule(rules, F.col("host"), F.col("path"))
    blocking = F.coalesce(rule.isin([str(r) for r in rules if r.blocks]), F.lit(False))
    keys = scratch.save(rows.select(key.alias("key"), blocking.alias("listed")).distinct())
    parts = -(-keys.count() * BITS_PER_KEY // LARGEST_FILTER) or 1
    judged = []
    for part in range(parts):
        mine = F.pmod(F.xxhash64("key"), F.lit(parts)) == part
        levels = build_cascade(scratch, keys.filter(mine))
        some = rows.withColumn("__key", key).filter(F.pmod(F.xxhash64("__key"), F.lit(parts)) == part)
        blocked = listed_by(levels, F.col("__key"))
        judged.append(some.withColumns({"rule": rule, "verdict": F.when(blocked, "block").otherwise("allow")}).drop("__key"))
    return reduce(DataFrame.unionByName, judged)
