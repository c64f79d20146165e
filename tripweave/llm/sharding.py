"""Consistent placement of rows on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.  Shards take turns
claiming their next free preference until the table is full, so all hold nearly the same number of
slots, and adding or removing a shard moves few of the others' slots.  A row's key hashes to a
slot; the table is broadcast, so placing a row takes constant time and no shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, functions as F

TABLE_SLOTS = 65_537  # prime


def slot_owners(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of its owner.  ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    walks = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        walks.append((int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1))
    owners, steps, claimed = [-1] * slots, [0] * len(shards), 0
    while claimed < slots:
        for shard, (start, stride) in enumerate(walks[:slots - claimed]):
            while owners[slot := (start + steps[shard] * stride) % slots] >= 0:
                steps[shard] += 1
            owners[slot] = shard
            claimed += 1
    return owners


def assign_shards(rows: DataFrame, shards: list[str], key_col: str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """Per row: its key, ``slot`` and ``shard``.

    Equal keys share a shard; null keys count as the key 'null'.  Keys are compared as text, so a
    column's type may change without moving rows.
    """
    spark = rows.sparkSession
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",")
    table = spark.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        F.col("slot").cast("long").alias("slot"),
        F.element_at(F.array(*map(F.lit, shards)), F.col("owner").cast("int") + 1).alias("shard"))
    keyed = rows.select(F.col(key_col).alias("row_key"), F.pmod(
        F.xxhash64(F.coalesce(F.col(key_col).cast("string"), F.lit("null"))), F.lit(slots)).cast("long").alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select(F.col("row_key").alias(key_col), "slot", "shard")
