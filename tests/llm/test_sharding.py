"""Shard placement: equal shares, few moves, and defined odd cases."""

import struct
from collections import Counter
from hashlib import blake2b

import pytest
import xxhash

from aerowx.llm.sharding import TABLE_SIZE, claim_slots, place, write_shards

SHARDS = [f"s{n}" for n in range(20)]


def test_slots_are_shared_equally_and_move_little():
    owner = claim_slots(SHARDS)
    counts = Counter(owner)
    assert len(owner) == TABLE_SIZE and max(counts.values()) - min(counts.values()) <= 1
    # The order in which the shards are given doesn't matter.
    turned = claim_slots(SHARDS[::-1])
    assert [SHARDS[a] for a in owner] == [SHARDS[::-1][b] for b in turned]
    fewer = claim_slots(SHARDS[:-1])
    moved = sum(a != b for a, b in zip(owner, fewer, strict=True)) / TABLE_SIZE
    assert 1 / 20 <= moved < 2.5 / 20
    assert claim_slots(["only"], 7) == [0] * 7


@pytest.mark.parametrize("shards", [[], ["a", "a"]])
def test_shard_names_must_be_distinct(shards):
    with pytest.raises(ValueError):
        claim_slots(shards)


def test_every_row_gets_one_shard(spark, scratch):
    rows = [(n, n % 3, "old") for n in range(5000)] + [(None, 1, None), (None, 2, None), (7, 7, "again")]
    table = spark.createDataFrame(rows, "key long, slot_of_key int, Shard string")
    placed = place(table, "key", SHARDS)
    assert placed.columns == ["key", "slot_of_key", "shard"]
    found = placed.collect()
    assert len(found) == len(rows) and {r.shard for r in found} == set(SHARDS)
    by_key = {}
    for r in found:
        by_key.setdefault(r.key, set()).add(r.shard)
    assert all(len(s) == 1 for s in by_key.values())
    assert max(Counter(r.shard for r in found).values()) < 2 * len(rows) / len(SHARDS)
    assert place(table.limit(0), "key", SHARDS).collect() == []
    write_shards(placed, f"{scratch}/shards", files_per_shard=2)
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)


def test_placement_equals_whole_orders_of_preference(spark):
    size = 101
    orders = {}
    for name in SHARDS:
        digest = blake2b(name.encode(), digest_size=16).digest()
        first, step = (int.from_bytes(part, "big") for part in (digest[:8], digest[8:]))
        orders[name] = [(first + k * (step % (size - 1) + 1)) % size for k in range(size)]
        assert sorted(orders[name]) == list(range(size))
    owner = {}
    while len(owner) < size:
        for name in sorted(SHARDS):
            if len(owner) < size:
                owner[next(slot for slot in orders[name] if slot not in owner)] = name
    keys = [*range(-50, 950), 2**62]
    placed = place(spark.createDataFrame([(k,) for k in keys], "key long"), "key", SHARDS, size)
    for key, shard in placed.collect():
        hashed = struct.unpack("<q", struct.pack("<Q", xxhash.xxh64_intdigest(struct.pack("<q", key), seed=42)))[0]
        assert shard == owner[hashed % size]
