"""Assigning documents to shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table in an order of its own, a
permutation given by a start and a step. The shards take turns claiming the
first slot on their list that is still free, until the table is full. Each
then owns an equal number of slots, give or take one, and when a shard is
added or removed most slots keep their owner.

The table has a fixed size, so it is sent to all tasks, and a document's
shard is one look-up by the hash of its id.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def claim_slots(shards: list[str], slots: int) -> list[int]:
    """The position in ``shards`` of each slot's owner; ``slots`` is a prime above the number of shards."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) < slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("shard names must be distinct, and slots a prime above their number")
    digests = [hashlib.blake2b(name.encode(), digest_size=16).digest() for name in shards]
    following = [int.from_bytes(d[:8]) % slots for d in digests]
    steps = [int.from_bytes(d[8:]) % (slots - 1) + 1 for d in digests]
    owners = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owners[following[shard]] >= 0:
            following[shard] = (following[shard] + steps[shard]) % slots
        owners[following[shard]] = shard
    return owners


def assign_shards(documents: DataFrame, shards: list[str], slots: int = 65_537, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the hash of ``key``.

    Rows with equal keys, nulls included, go to the same shard. Use a key of
    many values: a source or a copied text would make one shard large. An
    empty table gives an empty result. Input columns with the names of the
    added ones are replaced.
    """
    owners = [(slot, shards[owner]) for slot, owner in enumerate(claim_slots(shards, slots))]
    table = documents.sparkSession.createDataFrame(owners, "slot int, shard string")
    placed = documents.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")
