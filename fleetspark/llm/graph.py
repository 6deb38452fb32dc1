"""Connected components of links that don't fit one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.storage import written


def smallest_connected(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1, the smallest one that the links ``x[i]``-``y[i]`` connect it to."""
    root = np.arange(n)
    while True:
        tops, ends = root[x], root[y]
        if (tops == ends).all():
            return root
        low = np.minimum(tops, ends)
        np.minimum.at(root, tops, low)
        np.minimum.at(root, ends, low)
        while (root[root] != root).any():
            root = root[root]


def _merged(batches):
    """Tie every node of a task's links to the smallest one connected to it there: one link per node and task."""
    batches = list(batches)
    if not batches:
        return
    a, b = (np.concatenate([batch.column(i).to_numpy() for batch in batches]) for i in (0, 1))
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = smallest_connected(at[:len(a)], at[len(a):], len(nodes))
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[root[tied]])], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link to another one.

    ``links`` has two long columns ``a`` and ``b``.  In each round, tasks first
    merge the links they hold.  Then the few links left of each node meet: the
    node and its other targets are tied to the smallest target, and every node
    moves on from its target to the target's own smallest one.  A link is
    ``open`` if a round changed it; once none is, all point to the smallest node
    of their component.
    """
    links = written(links.filter("a <> b").select("a", "b"), "links")
    changed = not links.isEmpty()
    while changed:
        # Written first: only a join of two plain shuffles can split the links to one very common target.
        targets = written(links.select("a", "b").mapInArrow(_merged, "a long, b long").groupBy("a").agg(
            F.sort_array(F.collect_set("b")).alias("targets")), "link-targets")
        smallest = F.col("targets")[0]
        met = targets.select(F.explode(F.expr("transform(targets, (t, i) -> if(i = 0, a, t))")).alias("node"), "a",
                             smallest.alias("b")).select(F.col("node").alias("a"), "b", (F.col("node") != F.col("a")).alias("open"))
        onward = targets.select(F.col("a").alias("b"), smallest.alias("next"))
        links = written(met.join(onward, "b", "left").select(
            "a", F.coalesce("next", "b").alias("b"), (F.col("open") | F.col("next").isNotNull()).alias("open")), "links")
        changed = not links.filter("open").isEmpty()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
