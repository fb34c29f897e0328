"""Near-duplicate texts by SetSketch registers.

A text stands for its set of word shingles. Each shingle emits points in time
at random, at a known rate, each for a random register; a register keeps the
earliest. So registers are minima that merge by taking the smaller, and two
sets agree in a register about as often as their similarity. Kept are only the
steps of an exponential scale, cut off at both ends: one byte a register.

Texts whose registers agree over a whole band meet in a bucket, where each is
compared with two hubs; what may be similar enough joins a cluster. This takes
a time in proportion to the members, and covers nearly all of a group of
copies. Members of a bucket outside its largest cluster then meet all others, in
blocks of a bounded size, so that no pair is missed. Pairs are
estimated from their registers by likelihood, given both sizes.

Last, the full sets decide within each cluster, again in blocks. Once two texts
are known to be connected they aren't compared, and each block reports only as
many links as it takes to connect its texts. In large clusters each text first meets
two hubs and one block of others, which connects nearly all true copies; only those
left over are compared with everything else. So the rows sent grow with the number
of copies, and faster only with those that are similar to few others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.llm.bytetext import blocks, lower_ascii, mix, shingle_names, signed, string_names, word_bounds
from aerowx.operators.components import smallest_reachable
from aerowx.sources.worktable import written

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# 32 bands of 4 registers miss a pair of similarity 0.8 once in 20 million.
BANDS = 32
BAND_REGISTERS = 4
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.1
# Steps of the scale below which times are cut off, so that a byte holds all.
LOWEST_STEP = -30

# A pair goes if its registers are exp(12) times less likely at the wanted
# similarity than at the best lower one.
HOPELESS = 12.0

# Members of a bucket or a cluster in each of the two parts that meet in a block.
BLOCK_MEMBERS = 500
# Rows that a task takes at once, from as many buckets or clusters as that are.
TASK_ROWS = 2000

_GAP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, starts: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted set of shingle names. Fewer words than ``size`` count
    as one shingle; no words, none."""
    data = lower_ascii(data)
    first, last = word_bounds(data, starts)
    words = string_names(data, first, last)
    at = np.searchsorted(first, starts)
    sets = []
    for begin, end in zip(at[:-1], at[1:], strict=True):
        own = words[begin:end]
        sets.append(np.unique(shingle_names(own, min(size, len(own)))) if len(own) else own)
    return sets


def registers(names: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The registers of each set; ``names`` holds the sets one after another."""
    sets = len(sizes)
    earliest = np.full((sets, REGISTERS), np.inf)
    # Later points than this rarely are the first of any register.
    until = (np.log(REGISTERS) + 4) / np.maximum(sizes, 1)
    owner = np.repeat(np.arange(sets), sizes)
    todo = np.flatnonzero(sizes > 0)
    while len(todo):
        chosen = np.isin(owner, todo)
        state, own = names[chosen], owner[chosen]
        time, end = np.zeros(len(state)), until[own]
        found = np.full(sets * REGISTERS, np.inf)
        while len(state):
            state = mix(state + _GAP)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / REGISTERS
            early = np.flatnonzero(time < end)
            state, time, own, end = state[early], time[early], own[early], end[early]
            np.minimum.at(found, own * REGISTERS + (state % np.uint64(REGISTERS)).astype(np.int64), time)
        found = found.reshape(sets, REGISTERS)
        full = np.isfinite(found[todo]).all(1)
        earliest[todo[full]] = found[todo[full]]
        todo = todo[~full]
        until[todo] *= 2
    with np.errstate(divide="ignore"):
        steps = np.floor(-np.log(earliest) / np.log(BASE)) - LOWEST_STEP
    return np.clip(steps, 0, 255).astype(np.uint8)


def _summarise(size: int, percent: int):
    """Size, name and registers of each text's set. Sets too small to be
    similar to any but an equal one get no registers."""
    least = percent / (100 - percent) if percent < 100 else np.inf

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in blocks(batches):
            sets = shingle_sets(data, starts, size)
            sizes = np.array([len(s) for s in sets], np.int64)
            names = signed(np.concatenate([mix(np.bitwise_xor.reduce(mix(s), keepdims=True) + s.sum(keepdims=True)) for s in sets]))
            large = np.flatnonzero(sizes >= least - 1e-9)
            marks: list[bytes | None] = [None] * len(sets)
            if len(large):
                for at, own in zip(large, registers(np.concatenate([sets[i] for i in large]), sizes[large]), strict=True):
                    marks[at] = own.tobytes()
            yield pa.record_batch(
                [rows.column("id"), pa.array(sizes), pa.array(names, pa.int64()), pa.array(marks, pa.binary())],
                ["id", "n_shingles", "set_name", "marks"],
            )

    return summary


def plausible(marks_a: np.ndarray, marks_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs may reach ``percent``, by the joint likelihood of their
    registers given the sizes of both sets."""
    wanted = percent / 100
    # Far fewer equal registers than the wanted share settle a pair at once.
    good = (100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b)) & ((marks_a == marks_b).mean(1) > wanted - 0.35)
    marks_a, marks_b, n_a, n_b = marks_a[good], marks_b[good], n_a[good], n_b[good]
    share_a, share_b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    above = (marks_a > marks_b).sum(1)
    below = (marks_a < marks_b).sum(1)
    equal = marks_a.shape[1] - above - below

    def likelihood(similarity: float) -> np.ndarray:
        def differs(x: np.ndarray) -> np.ndarray:
            return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

        p, q = differs(share_a - share_b * similarity), differs(share_b - share_a * similarity)
        return above * np.log(p) + below * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-9, 1))

    best = np.max([likelihood(x) for x in np.linspace(0, wanted, 17)], axis=0)
    near = np.max([likelihood(x) for x in np.linspace(wanted, 1, 5)], axis=0)
    good[good] = best - near < HOPELESS
    return good


def _filter_plausible(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            marks = [np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in ("marks_a", "marks_b")]
            sizes = [rows.column(c).to_numpy(zero_copy_only=False) for c in ("n_a", "n_b")]
            yield rows.select(["a", "b"]).filter(pa.array(plausible(*marks, *sizes, percent)))

    return keep


def _to_tasks(members: DataFrame, group: str) -> DataFrame:
    """Add task, by which whole blocks (group, low, high) share a task."""
    tasks = max(1, round(members.select(group).count() / TASK_ROWS))
    return members.withColumn("task", F.pmod(F.xxhash64(group, "low", "high"), F.lit(tasks)))


def _parts(members: DataFrame, group: str, size: str) -> DataFrame:
    """Deal the members of each group to blocks of a bounded size. The members low
    and high of a group are its hubs and go to each of its blocks.

    Adds part, low and high (here all the same), and task.
    """
    parts = F.ceil(F.col(size) / BLOCK_MEMBERS).cast("int")
    own = F.array(F.pmod(F.xxhash64("id"), parts).cast("int"))
    everywhere = F.when(F.col("id").isin(F.col("low"), F.col("high")), F.sequence(F.lit(0), parts - 1)).otherwise(own)
    members = members.withColumn("part", F.explode(everywhere)).drop(size)
    return _to_tasks(members.withColumns({"low": F.col("part"), "high": F.col("part")}), group)


def _left_over(members: DataFrame, group: str, connected: str) -> DataFrame:
    """Deal the members of each group to blocks, so that each one outside the
    group's largest connected set meets all others.

    A block holds a part of those outside and a part of all. So a member is copied
    as often as there are parts outside, and a group of copies that are connected
    already takes no block at all. Adds part, low and high, and task.
    """
    sets = members.groupBy(group, connected).agg(F.count("*").alias("n"))
    sets = sets.groupBy(group).agg(
        F.max_by(connected, F.struct("n", connected)).alias("main"), F.sum("n").alias("all"), (F.sum("n") - F.max("n")).alias("outside")
    )
    sets = written(sets.where("outside > 0"), "sets-to-connect")
    parts = lambda n: F.ceil(F.col(n) / BLOCK_MEMBERS).cast("int")
    own = lambda n: F.pmod(F.xxhash64("id"), parts(n)).cast("int")
    rows = members.join(sets, group)
    every = rows.withColumn("part", own("all") + parts("outside")).withColumns(
        {"low": F.explode(F.sequence(F.lit(0), parts("outside") - 1)), "high": F.col("part")}
    )
    outside = rows.where(F.col(connected) != F.col("main")).withColumn("part", own("outside")).withColumns(
        {"low": F.col("part"), "high": F.explode(F.sequence(parts("outside"), parts("outside") + parts("all") - 1))}
    )
    return _to_tasks(every.unionByName(outside).drop("main", "all", "outside"), group)


def _pairs(ends: np.ndarray, size: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row with all later ones of its block, which goes up to ``ends``;
    some ``size`` pairs at once, in order."""
    later = ends - np.arange(len(ends)) - 1
    total = np.cumsum(later)
    begin = 0
    while begin < len(ends):
        done = total[begin] - later[begin]
        end = max(begin + 1, int(np.searchsorted(total, done + size, "right")))
        left = np.repeat(np.arange(begin, end), later[begin:end])
        first = total[begin:end] - later[begin:end] - done
        yield left, left + 1 + np.arange(len(left)) - first[left - begin]
        begin = end


def _connect(group: str, connected: str, percent: int, by_sets: bool):
    """For the blocks of a task, links (a, b) that connect those members that
    may be similar (or are, by their full sets), unless they were connected."""

    def links(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in (group, "low", "high")]).combine_chunks()
        n, part = rows.column("n_shingles").to_numpy(), rows.column("part").to_numpy()
        marks = np.frombuffer(b"".join(rows.column("marks").to_pylist()), np.uint8).reshape(-1, REGISTERS)
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()] if by_sets else []
        _, label = np.unique(rows.column(connected).to_numpy(), return_inverse=True)
        new = np.zeros(len(n), bool)
        new[:1] = True
        for name in (group, "low", "high"):
            _, code = np.unique(rows.column(name).to_numpy(), return_inverse=True)
            new[1:] |= code[1:] != code[:-1]
        cuts = np.append(np.flatnonzero(new), len(n))
        two_parts = rows.column("low").to_numpy() != rows.column("high").to_numpy()
        begins, ends = np.repeat(cuts[:-1], np.diff(cuts)), np.repeat(cuts[1:], np.diff(cuts))
        found = []
        for left, right in _pairs(ends):
            good = (label[left] != label[right]) & (~two_parts[left] | (part[left] != part[right]))
            left, right = left[good], right[good]
            good = plausible(marks[left], marks[right], n[left], n[right], percent)
            left, right = left[good], right[good]
            for own in np.split(np.arange(len(left)), np.flatnonzero(np.diff(left)) + 1):
                if not len(own):
                    continue
                at, others = left[own[0]], right[own]
                others = others[label[others] != label[at]]
                if by_sets and len(others):
                    every = np.concatenate([sets[o] for o in others])
                    place = np.minimum(np.searchsorted(sets[at], every), n[at] - 1)
                    common = np.add.reduceat((sets[at][place] == every).astype(np.int64), np.cumsum(n[others]) - n[others])
                    others = others[100 * common >= percent * (n[others] + n[at] - common)]
                near = label[begins[at] : ends[at]]
                for other in others:
                    if label[other] != label[at]:
                        found.append((at, other))
                        near[near == label[other]] = label[at]
        left, right = np.array(found, np.int64).reshape(-1, 2).T
        ids = rows.column("id")
        return pa.table({"a": ids.take(pa.array(left)), "b": ids.take(pa.array(right))})

    return links


def _shingles(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in blocks(batches):
            own = [s.tobytes() for s in shingle_sets(data, starts, size)]
            yield pa.record_batch([rows.column("id"), pa.array(own, pa.binary())], ["id", "shingles"])

    return sets


def link_texts(texts: DataFrame, key: str = "doc_id", size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Link texts whose sets of ``size``-word shingles are similar to at least
    ``percent`` (100 times the common ones by all of both), and return for each
    row: ``key``, n_shingles long, component_id (the smallest key it can reach,
    its own included) and kept boolean (whether that is its own).

    A to Z count as small letters. A null text or one without a word has no
    shingles and is linked with nothing. Equal texts are linked; so are rows
    that share a key. Rows without a key are linked with nothing, have no
    component and are kept. An empty table gives an empty result.
    """
    kind = texts.schema[key].dataType.simpleString()
    texts = texts.select(F.col(key).alias("id"), "text")
    sets = written(
        texts.mapInArrow(_summarise(size, percent), f"id {kind}, n_shingles long, set_name long, marks binary"), "shingle-sets"
    )
    # Equal sets are one from here on, named by their smallest key.
    kinds = written(
        sets.where("n_shingles > 0 and id is not null")
        .groupBy("n_shingles", "set_name")
        .agg(F.min("id").alias("id"), F.min("marks").alias("marks")),
        "kinds-of-sets",
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("marks", k * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS))),
    )
    members = kinds.where("marks is not null").select("id", F.explode(bands).alias("band"))
    order = F.struct(F.xxhash64("id").alias("by"), "id")
    buckets = members.groupBy("band").agg(F.count("*").alias("size"), F.min(order).id.alias("low"), F.max(order).id.alias("high"))
    buckets = written(buckets.where("size > 1"), "buckets")
    # Both sides of these joins grow with the corpus, so neither is for broadcasting.
    met = written(members.join(buckets.hint("merge"), "band"), "members-of-buckets")

    pairs = met.select("id", F.explode(F.array("low", "high")).alias("hub")).where("id <> hub")
    pairs = pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    for end in "ab":
        side = kinds.select(F.col("id").alias(end), F.col("marks").alias(f"marks_{end}"), F.col("n_shingles").alias(f"n_{end}"))
        pairs = pairs.join(side, end)
    links = f"a {kind}, b {kind}"
    clusters = smallest_reachable(pairs.mapInArrow(_filter_plausible(percent), links))

    # Buckets whose members are still in different clusters.
    met = met.join(clusters, met.id == clusters.node, "left").select("band", "id", "size", F.coalesce("component", "id").alias("cluster"))
    met = written(met, "members-with-clusters")
    split = met.groupBy("band").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low <> high")
    apart = met.join(written(split.select("band"), "split-buckets"), "band").join(kinds.drop("set_name"), "id")
    late = _left_over(written(apart.drop("size"), "members-apart"), "band", "cluster").groupBy("task")
    late = late.applyInArrow(_connect("band", "cluster", percent, by_sets=False), links)
    clusters = smallest_reachable(clusters.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))

    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"), F.min(order).id.alias("low"), F.max(order).id.alias("high"))
    members = members.join(sizes, "cluster")
    shingles = texts.join(members.select("id").hint("merge"), "id").mapInArrow(_shingles(size), f"id {kind}, shingles binary")
    members = written(members.join(kinds.drop("set_name"), "id").join(shingles, "id"), "clusters")
    confirmed = _parts(members, "cluster", "size").groupBy("task").applyInArrow(_connect("cluster", "id", percent, by_sets=True), links)
    reached = smallest_reachable(confirmed)
    large = members.where(F.col("size") > BLOCK_MEMBERS)
    if not large.isEmpty():
        large = large.drop("size", "low", "high").join(reached, members.id == reached.node, "left")
        large = large.withColumn("connected", F.coalesce("component", "id")).drop("node", "component")
        late = _left_over(written(large, "large-clusters"), "cluster", "connected").groupBy("task")
        late = late.applyInArrow(_connect("cluster", "connected", percent, by_sets=True), links)
        reached = smallest_reachable(reached.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))

    names = kinds.join(reached, kinds.id == reached.node, "left").select(
        "n_shingles", "set_name", F.coalesce("component", "id").alias("component_id")
    )
    found = sets.join(written(names, "components-of-sets"), ["n_shingles", "set_name"], "left")
    found = found.withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
    return found.select(
        F.col("id").alias(key), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
