"""Operators against brute-force versions on small rows the tests build."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerowx.operators.dedup import last_write_wins, latest_per_group
from aerowx.operators.intervals import point_in_interval_join
from aerowx.operators.sequences import detect_runs, running_sums, with_neighbours

T0 = dt.datetime(2025, 1, 1)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_interval_join_equals_brute_force(spark):
    rng = random.Random(7)
    intervals = []
    for i in range(300):
        lo = rng.uniform(0, 200)
        length = rng.choice([0.0, 0.5, 6.0, 12.0, 30.0, -3.0, 24 * 40])  # empty, reversed, very long
        hi = lo + length
        if i % 50 == 0:
            lo = None
        intervals.append((f"S{i % 3}", i, ts(lo) if lo is not None else None, ts(hi)))
    # bucket edges, interval bounds and ordinary points
    points = [(f"S{j % 3}", j, ts(h)) for j, h in enumerate([0, 6, 12, 18, 24, 5.999, 6.001] + [
        rng.uniform(-10, 1200) for _ in range(400)
    ])]
    points += [(s, 10_000 + k, hi) for k, (s, _, _, hi) in enumerate(intervals[:40])]
    points += [(s, 20_000 + k, lo) for k, (s, _, lo, _) in enumerate(intervals[:40]) if lo is not None]
    iv = spark.createDataFrame(intervals, "station string, iid int, lo timestamp, hi timestamp")
    pt = spark.createDataFrame(points, "station string, pid int, t timestamp")
    got = sorted(
        (r.iid, r.pid)
        for r in point_in_interval_join(iv, pt, "station", "lo", "hi", "t").select("iid", "pid").collect()
    )
    want = sorted(
        (iid, pid)
        for s1, iid, lo, hi in intervals
        for s2, pid, t in points
        if s1 == s2 and lo is not None and hi is not None and lo <= t < hi
    )
    assert got == want
    assert len(want) > 100


def _series(rng, stations=3, n=400):
    rows = []
    for s in range(stations):
        t = 0.0
        for _ in range(n):
            t += rng.choice([0.05, 0.5, 1.0, 2.9, 3.0, 3.1, 10.0, 30.0])
            rows.append((f"S{s}", ts(t), rng.random() < 0.4, rng.randint(0, 5)))
    return rows


def test_neighbours_equal_plain_window(spark):
    rows = _series(random.Random(3))
    df = spark.createDataFrame(rows, "station string, t timestamp, flag boolean, v int")
    got = with_neighbours(df, ["station"], "t", ["flag"]).select(
        "station", "t", "prev_t", "next_t", "prev_flag", "next_flag"
    )
    w = Window.partitionBy("station").orderBy("t")
    want = df.select(
        "station", "t", F.lag("t").over(w).alias("prev_t"), F.lead("t").over(w).alias("next_t"),
        F.lag("flag").over(w).alias("prev_flag"), F.lead("flag").over(w).alias("next_flag"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_sums_equal_plain_window(spark):
    rows = _series(random.Random(5))
    df = spark.createDataFrame(rows, "station string, t timestamp, flag boolean, v int")
    got = running_sums(df, ["station"], F.unix_micros("t"), {"total": F.col("v")}, F.to_date("t"))
    w = Window.partitionBy("station").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("total", F.sum("v").over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _runs_brute(rows, gap_h=3.0):
    """Episodes by a direct walk over each station's rows."""
    out = []
    by = {}
    for s, t, f, v in rows:
        by.setdefault(s, []).append((t, f, v))
    for s, seq in by.items():
        seq.sort()
        i = 0
        while i < len(seq):
            if not seq[i][1]:
                i += 1
                continue
            start = i
            j = i
            while j + 1 < len(seq) and seq[j + 1][1] and (seq[j + 1][0] - seq[j][0]) <= dt.timedelta(hours=gap_h):
                j += 1
            last_t = seq[j][0]
            if j + 1 == len(seq):
                end = None
            elif not seq[j + 1][1] and seq[j + 1][0] - last_t <= dt.timedelta(hours=gap_h):
                end = seq[j + 1][0]
            else:
                end = last_t
            out.append((s, seq[start][0], end, last_t, j - start + 1, max(x[2] for x in seq[start : j + 1])))
            i = j + 1
    return sorted(out, key=repr)


def test_detect_runs_equal_brute_force(spark):
    rows = _series(random.Random(11))
    df = spark.createDataFrame(rows, "station string, t timestamp, flag boolean, v int")
    got = detect_runs(df, ["station"], "t", "flag", 3.0, [F.max("v").alias("vmax")]).select(
        "station", "event_start", "event_end", "last_flagged_time", "observations", "vmax"
    )
    assert sorted(map(tuple, got.collect()), key=repr) == _runs_brute(rows)


def test_last_write_wins_and_latest_per_group(spark):
    rows = [
        ("A", 1, 10, 0, "old"),
        ("A", 1, 12, 0, "new"),
        ("A", 1, 12, 3, "newest"),
        ("A", 2, 5, 0, "only"),
        ("B", 1, 1, 0, "b"),
    ]
    df = spark.createDataFrame(rows, "k string, t int, landed int, pos int, text string")
    kept = last_write_wins(df, ["k", "t"], [F.col("landed").desc(), F.col("pos").desc()])
    assert sorted(r.text for r in kept.collect()) == ["b", "newest", "only"]
    latest = latest_per_group(kept, ["k"], "t")
    assert sorted((r.k, r.text) for r in latest.collect()) == [("A", "only"), ("B", "b")]


@pytest.mark.parametrize("n", [1, 2])
def test_interval_join_empty_sides(spark, n):
    iv = spark.createDataFrame([], "station string, lo timestamp, hi timestamp")
    pt = spark.createDataFrame([("S", ts(1))] * n, "station string, t timestamp")
    assert point_in_interval_join(iv, pt, "station", "lo", "hi", "t").count() == 0
