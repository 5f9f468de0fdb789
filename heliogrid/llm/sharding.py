"""Stable placement of keys on shards through a filled lookup table.

Every shard has an order of preference over the slots of a prime-sized table.
The shards take turns, and each claims the first slot of its order that is
still free, until the table is full. Their numbers of slots differ by one at
most, and few slots change hands when a shard joins or leaves. A key's hash
picks its slot, so placing a row is one lookup in a broadcast table whose size
depends on neither the rows nor the shards.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slots of the table: a prime, well above the number of shards.
SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot, the index of the shard that claimed it."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, at least one and at most one for each slot")
    place, step = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    turn = 0
    for _ in range(slots):
        while owner[place[turn]] >= 0:
            place[turn] = (place[turn] + step[turn]) % slots
        owner[place[turn]] = turn
        turn = (turn + 1) % len(shards)
    return owner


def with_shards(df: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS, shard: str = "shard") -> DataFrame:
    """Add the columns ``slot`` and ``shard`` (a name from ``shards``).

    Equal keys share a shard whatever the other columns hold; a null key has
    a fixed one too. Existing columns of these names are replaced.
    """
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    table = df.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "__owner"))
    table = table.select("slot", F.get(names, F.col("__owner").cast("int")).alias(shard))
    placed = df.drop("slot", shard).withColumn("slot", F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[F.col(f"`{c}`") for c in placed.columns], shard)
