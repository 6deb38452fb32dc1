"""Connected components against a plain union of links."""

import random

import pytest

from fleetspark.llm.graph import connected_components


def expected(links):
    parent = {n: n for link in links for n in link}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for a, b in links if a != b for n in (a, b)}


def chain(n):
    order = list(range(n))
    random.Random(1).shuffle(order)
    return list(zip(order, order[1:]))


@pytest.mark.parametrize("links", [
    [(random.Random(i).randrange(400), random.Random(-i - 1).randrange(400)) for i in range(300)],
    chain(500),
    [(900, i) for i in range(300)] + [(i, -5) for i in range(0, 300, 7)] + [(4, 4), (4, 900), (4, 900)],
    [(3, 3)],
    [],
], ids=["random", "chain", "hub", "only itself", "none"])
def test_components(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long").repartition(12)).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == expected(links)
