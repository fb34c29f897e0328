"""Shard placement by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. Shards take turns; at its turn a shard claims the first slot of
its order that is still free, until the table is full. A row belongs to the
shard that owns the slot its key hashes to. Shards get equal shares to within
one slot, and adding or removing a shard moves few rows beyond its own.

The table has ``TABLE_SIZE`` entries whatever the number of rows, so it is
always small enough to broadcast, and placement needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime, and at least a hundred slots for each of some 650 shards.
TABLE_SIZE = 65537


def claim_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner (a position in ``shards``) of every slot. ``size`` is prime.

    Shards are known by their names, which must differ; the order in which
    they are given doesn't matter.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shard names must be distinct, at least one and at most one per slot")
    turns = []
    for at in sorted(range(len(shards)), key=lambda i: shards[i]):
        digest = blake2b(shards[at].encode(), digest_size=16).digest()
        first = int.from_bytes(digest[:8], "big") % size
        step = int.from_bytes(digest[8:], "big") % (size - 1) + 1 if size > 1 else 0
        turns.append([at, first, step])
    owner = [-1] * size
    free = size
    while free:
        for turn in turns:
            at, slot, step = turn
            while owner[slot] >= 0:
                slot = (slot + step) % size
            owner[slot] = at
            turn[1] = slot
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as a DataFrame: slot_of_key int, shard_of_slot string."""
    owner = F.lit(",".join(map(str, claim_slots(shards, size))))
    names = F.array(*map(F.lit, shards))
    slots = spark.range(1).select(F.posexplode(F.split(owner, ",")).alias("slot_of_key", "owner"))
    return slots.select("slot_of_key", F.get(names, F.col("owner").cast("int")).alias("shard_of_slot"))


def place(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add the column ``shard`` to every row; an older column of that name goes.

    Rows with equal keys share a shard. Null keys count as one more key, so
    they share one too. An empty input gives an empty result.
    """
    table = F.broadcast(slot_table(rows.sparkSession, shards, size))
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    kept = [c for c in rows.columns if c.lower() != "shard"]
    placed = rows.select(F.struct(*[rows[c] for c in kept]).alias("row"), slot.alias("slot"))
    placed = placed.join(table, placed.slot == table.slot_of_key, "left")
    return placed.select("row", F.col("shard_of_slot").alias("shard")).select("row.*", "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 8) -> None:
    """Write placed rows to one folder per shard, each in several files so that
    no task holds a whole shard."""
    salt = F.pmod(F.xxhash64(F.struct(*placed.columns)), F.lit(files_per_shard))
    placed.repartition("shard", salt).write.partitionBy("shard").parquet(path)
