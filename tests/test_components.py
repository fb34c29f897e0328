"""Connected components against a search of each graph."""

import random

from aerowx.operators.components import smallest_reachable


def by_search(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_paths_stars_and_random_graphs(spark):
    rng = random.Random(2)
    path = [(n, n + 1) for n in range(100, 140)]
    rng.shuffle(path)
    links = path + [(200, n) for n in range(150, 260)] + [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)]
    links = [(a, b) for a, b in links if a != b]
    found = smallest_reachable(spark.createDataFrame([*links, (5, 5), links[0]], "a long, b long"))
    rows = found.collect()
    assert {r.node: r.component for r in rows} == by_search(links) and len(rows) == len(by_search(links))
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).collect() == []
