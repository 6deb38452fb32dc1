"""A regression forest whose deep trees grow in many tasks at once.

Feature values become bins once.  While a node holds more rows than one task
should, tasks add up its labels per feature and bin, and the sums choose one
split for all trees: samples of so many rows would hardly choose another.
Every node left over is a region.  Its rows are sent to tasks, each of which
draws a sample with replacement for each of its trees and grows the tree down
to the last level.  Labels are counted in fixed steps and the rows of a region
put in order, so a fit depends on neither row order nor partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetspark.operators.boosting import BLOCK_ROWS, SCALE, bin_limits, binned
from fleetspark.session import scratch_path

#: A region has at most this many rows, or this share of all rows if that is more.
REGION_ROWS, REGION_SHARE = 100_000, 1 / 64
#: The trees of a region are dealt out so that there are about this many groups to grow.
GROUPS = 128
#: The cut of a node without a split: no bin lies above it, so all rows go left.
NO_CUT = 255

_BLOCKS = "bins binary, label binary"
_GROWN = "tree int, node binary, feature binary, cut binary, leaf binary, value binary, gains array<double>"


def walk(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The place of every row among the nodes ``depth`` levels below the root, counted from the left.

    ``bins`` has a row per feature; the children of node i are 2i + 1 and 2i + 2.
    """
    rows, node = np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.int64)
    for _ in range(depth):
        node = 2 * node + 1 + (bins[feature[node], rows] > cut[node])
    return node - (2 ** depth - 1)


def best_cuts(labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the bin of one feature to split after, and how much the squared errors fall.

    ``labels`` and ``counts`` hold sums by node and bin.  No fall means no split.
    """
    left, n = labels.cumsum(1), counts.cumsum(1)
    total, all_n = left[:, -1:], n[:, -1:]
    whole = total[:, 0] ** 2 / np.maximum(all_n[:, 0], 1)
    score = left ** 2 / np.maximum(n, 1) + (total - left) ** 2 / np.maximum(all_n - n, 1)
    cut = score[:, :-1].argmax(1)
    gain = score[np.arange(len(cut)), cut] - whole
    return cut, np.where(gain > 1e-9 * whole, gain, 0.0)


def grow(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, levels: int, n_bins: int) -> dict[str, np.ndarray]:
    """One tree of at most ``levels`` levels of splits on weighted rows.

    Returns each split's level, place, feature and cut, each leaf's place on the last
    level and its mean label, and how much every feature lowered the squared errors.
    Below the root only the smaller child of a node is added up; its sibling is the rest.
    """
    drawn = np.flatnonzero(weight)
    bins, weight = bins[:, drawn], weight[drawn].astype(float)
    label = label[drawn] * weight
    node, places, gains = np.zeros(len(drawn), np.int64), np.zeros(1, np.int64), np.zeros(len(bins))
    splits, leaves, sums, counted = [], [], None, np.ones(1, bool)
    for level in range(levels + 1):
        nodes = len(places)
        best, feature, cut = np.zeros(nodes), np.zeros(nodes, np.int64), np.full(nodes, NO_CUT)
        whole, sums = sums, np.empty((len(bins) if level < levels else 0, 2, nodes, n_bins))
        rows = np.flatnonzero(counted[node])
        first, few = (np.cumsum(counted) - 1)[node[rows]] * n_bins, int(counted.sum())
        added = label[rows], weight[rows]
        for k in range(len(sums)):
            cells = first + bins[k][rows]
            for i in range(2):
                part = np.bincount(cells, added[i], few * n_bins).reshape(few, n_bins)
                sums[k, i, counted] = part
                if level:
                    sums[k, i, ~counted] = whole[k, i] - part
            found, gain = best_cuts(*sums[k])
            better = gain > best
            best[better], feature[better], cut[better] = gain[better], k, found[better]
        split = best > 0
        mean = np.bincount(node, label, nodes) / np.bincount(node, weight, nodes)
        leaves.append((places[~split] << (levels - level), mean[~split]))
        if not split.any():
            break
        splits.append((np.full(split.sum(), level), places[split], feature[split], cut[split]))
        gains += np.bincount(feature[split], best[split], len(bins))
        if not split.all():
            stays = split[node]
            bins, label, weight, node = bins[:, stays], label[stays], weight[stays], node[stays]
        right = bins[feature[node], np.arange(len(node))] > cut[node]
        node = 2 * (np.cumsum(split) - 1)[node] + right
        sums, sizes = sums[:, :, split], np.bincount(node, minlength=2 * int(split.sum())).reshape(-1, 2)
        counted = np.stack([sizes[:, 0] <= sizes[:, 1], sizes[:, 0] > sizes[:, 1]], 1).ravel()
        places = np.stack([2 * places[split], 2 * places[split] + 1], 1).ravel()
    level, place, feature, cut = (np.concatenate(c) for c in zip(*splits)) if splits else [np.zeros(0, np.int64)] * 4
    leaf, value = (np.concatenate(c) for c in zip(*leaves))
    return {"level": level, "place": place, "feature": feature, "cut": cut, "leaf": leaf, "value": value, "gains": gains}


def _read(row: dict) -> tuple[np.ndarray, np.ndarray]:
    label = np.frombuffer(row["label"], np.float64)
    return np.frombuffer(row["bins"], np.uint8).reshape(-1, len(label)), label


def _in_blocks(limits: np.ndarray):
    """Rows as blocks of bins, by feature, and of labels in steps."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def block() -> pa.RecordBatch:
            x, label = (np.concatenate(c, -1) for c in zip(*waiting))
            return pa.RecordBatch.from_pylist([{"bins": x.tobytes(), "label": label.tobytes()}],
                                              pa.schema([("bins", pa.binary()), ("label", pa.binary())]))

        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                waiting.append((binned(x, limits), np.rint(batch.column("label").to_numpy() * SCALE)))
                n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield block()
                waiting, n = [], 0
        if waiting:
            yield block()
    return blocks


def _level_sums(feature: np.ndarray, cut: np.ndarray, level: int, large: np.ndarray, n_bins: int):
    """Sums of labels and counts of the ``large`` nodes of a level, per feature and bin."""
    number = np.full(2 ** level, -1)
    number[large] = np.arange(len(large))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0.0
        for row in (r for batch in batches for r in batch.to_pylist()):
            bins, label = _read(row)
            node = number[walk(bins, feature, cut, level)]
            rows = np.flatnonzero(node >= 0)
            first, label = node[rows] * n_bins, label[rows]
            sums = sums + np.stack([[np.bincount(first + column[rows], w, len(large) * n_bins) for w in (label, None)]
                                    for column in bins]).reshape(len(bins), 2, len(large), n_bins)
        if np.ndim(sums):
            parts = sums.transpose(2, 0, 1, 3).reshape(len(large), -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts.tolist())], ["i", "sums"])
    return add


class ForestModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """The mean forecast of a forest's trees, all of which have ``depth`` levels.

    ``feature`` and ``cut`` have a row per tree and a column per node, ``value`` a column per place below
    the last level; ``limits`` are the upper limits of the features' bins.
    """

    def __init__(self, depth: int = 0, limits=(), importances=(), feature=None, cut=None, value=None):
        super().__init__()
        self.depth, self.limits, self.importances = depth, np.array(limits), np.array(importances)
        self.feature, self.cut, self.value = feature, cut, value

    @property
    def featureImportances(self) -> DenseVector:
        """How much each feature lowers the squared errors, averaged over the trees; together 1."""
        return DenseVector(self.importances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        depth, limits, feature, cut, value = self.depth, self.limits, self.feature, self.cut, self.value

        @pandas_udf("double")
        def predicted(x: pd.Series) -> pd.Series:
            if x.empty:
                return pd.Series([], dtype=float)
            bins = binned(np.stack(x.to_numpy()), limits)
            return pd.Series(sum(v[walk(bins, f, c, depth)] for f, c, v in zip(feature, cut, value)) / len(value))

        return dataset.withColumn(self.getPredictionCol(), predicted(vector_to_array(self.getFeaturesCol())))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, {
            "depth": m.depth, "limits": m.limits.tolist(), "importances": m.importances.tolist()})
        columns = {"tree": pa.array(range(len(m.value)), pa.int32())}
        for name, kind in (("feature", np.int16), ("cut", np.int16), ("value", np.float64)):
            cells = getattr(m, name)
            columns[name] = pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], pa.array(cells.astype(kind).ravel()))
        self.sparkSession.createDataFrame(pa.table(columns)).write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        about = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees = self.sparkSession.read.parquet(f"{path}/trees").toArrow().sort_by("tree")
        cells = {name: trees[name].combine_chunks().flatten().to_numpy().reshape(trees.num_rows, -1).astype(kind)
                 for name, kind in (("feature", np.int16), ("cut", np.uint8), ("value", np.float64))}
        model = ForestModel(about["depth"], about["limits"], about["importances"], **cells)
        model._resetUid(about["uid"])
        DefaultParamsReader.getAndSetParams(model, about)
        return model


def fit_forest(rows: DataFrame, num_trees: int = 100, max_depth: int = 15, n_bins: int = 32, seed: int = 42) -> ForestModel:
    """Learn ``label`` from the array ``x`` of every row; every split may use every feature."""
    spark = rows.sparkSession
    rows = rows.select("x", F.col("label").cast("double").alias("label"))
    limits = bin_limits(rows, ["x", "label"], n_bins, seed)
    path = scratch_path(spark, "forest-rows")
    rows.mapInArrow(_in_blocks(limits), _BLOCKS).write.parquet(path)
    blocks = spark.read.schema(_BLOCKS).parquet(path)

    top_feature, top_cut = np.zeros(0, np.int64), np.zeros(0, np.int64)
    gains, most, level = np.zeros((num_trees, len(limits))), math.inf, 0
    large, regions, leaves = np.zeros(1, np.int64), [], []  # regions and leaves: level and place, leaves with their value too
    while len(large):
        parts = blocks.mapInArrow(_level_sums(top_feature, top_cut, level, large, n_bins), "i int, sums array<double>")
        sums = np.stack([r.sums.toArray() for r in parts.groupBy("i").agg(
            Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("i").collect()]).reshape(len(large), len(limits), 2, n_bins)
        counts, labels = sums[:, 0, 1].sum(1), sums[:, 0, 0].sum(1)
        if level == 0:
            most = max(REGION_ROWS, counts[0] * REGION_SHARE)
        found = [best_cuts(sums[:, k, 0], sums[:, k, 1]) for k in range(len(limits))]
        gain = np.stack([g for _, g in found], 1)
        best = gain.argmax(1)
        feature, cut = np.zeros(2 ** level, np.int64), np.full(2 ** level, NO_CUT)
        following = []
        for i, place in enumerate(large.tolist()):
            if level == max_depth or gain[i, best[i]] == 0:
                leaves.append((level, place, labels[i] / counts[i] / SCALE))
            elif counts[i] <= most:
                regions.append((level, place))
            else:
                feature[place], cut[place] = best[i], found[best[i]][0][i]
                gains[:, best[i]] += gain[i, best[i]]
                following += [2 * place, 2 * place + 1]
        if following:
            top_feature, top_cut, level = np.append(top_feature, feature), np.append(top_cut, cut), level + 1
        large = np.array(following, np.int64)

    every_feature = np.zeros((num_trees, 2 ** max_depth - 1), np.int16)
    every_cut = np.full(every_feature.shape, NO_CUT, np.uint8)
    value = np.zeros((num_trees, 2 ** max_depth))
    every_feature[:, :len(top_feature)], every_cut[:, :len(top_cut)] = top_feature, top_cut
    for at, place, mean in leaves:
        value[:, place << (max_depth - at)] = mean
    if regions:
        for r in _grown(blocks, top_feature, top_cut, level, regions, num_trees, max_depth, n_bins, seed).collect():
            node, leaf = np.frombuffer(r.node, np.int32), np.frombuffer(r.leaf, np.int32)
            every_feature[r.tree, node] = np.frombuffer(r.feature, np.int16)
            every_cut[r.tree, node] = np.frombuffer(r.cut, np.uint8)
            value[r.tree, leaf] = np.frombuffer(r.value, np.float64)
            gains[r.tree] += r.gains
    shares = gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)
    return ForestModel(max_depth, limits, shares.sum(0) / max(shares.sum(), 1e-300), every_feature, every_cut, value)


def _grown(blocks: DataFrame, top_feature: np.ndarray, top_cut: np.ndarray, top: int, regions: list[tuple[int, int]],
           num_trees: int, max_depth: int, n_bins: int, seed: int) -> DataFrame:
    """The part of every tree inside every region, a row each."""
    number = np.full(2 ** top, -1)
    number[[place << (top - level) for level, place in regions]] = np.arange(len(regions))
    lots = min(num_trees, math.ceil(GROUPS / len(regions)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            bins, label = _read(row)
            region = number[walk(bins, top_feature, top_cut, top)]
            order = np.argsort(region, kind="stable")
            ends = np.searchsorted(region[order], np.arange(len(regions) + 1))
            for k, (start, end) in enumerate(zip(ends, ends[1:])):
                if start < end:
                    at = order[start:end]
                    yield pa.RecordBatch.from_pydict({
                        "lot": pa.array(range(k * lots, (k + 1) * lots), pa.int32()),
                        "bins": [bins[:, at].tobytes()] * lots, "label": [label[at].tobytes()] * lots})

    def trees(group: pa.Table) -> pa.Table:
        region, lot = divmod(group["lot"][0].as_py(), lots)
        bins, label = (np.concatenate(c, -1) for c in zip(*map(_read, group.select(["bins", "label"]).to_pylist())))
        order = np.lexsort([*bins, label])
        bins, label = bins[:, order], label[order]
        level, place = regions[region]
        out = []
        for tree in range(lot, num_trees, lots):
            weight = np.random.default_rng([seed, tree, level, place]).poisson(1.0, len(label))
            t = grow(bins, label, weight if weight.any() else np.ones(len(label)), max_depth - level, n_bins)
            node = 2 ** (level + t["level"]) - 1 + (place << t["level"]) + t["place"]
            leaf = (place << (max_depth - level)) + t["leaf"]
            out.append({"tree": tree, "node": node.astype(np.int32).tobytes(), "feature": t["feature"].astype(np.int16).tobytes(),
                        "cut": t["cut"].astype(np.uint8).tobytes(), "leaf": leaf.astype(np.int32).tobytes(),
                        "value": (t["value"] / SCALE).tobytes(), "gains": t["gains"].tolist()})
        return pa.Table.from_pylist(out, pa.schema([("tree", pa.int32()), *((c, pa.binary()) for c in ("node", "feature", "cut", "leaf", "value")),
                                                    ("gains", pa.list_(pa.float64()))]))

    # As many partitions as groups, since growing takes long for the little data sent.
    sent = blocks.mapInArrow(dealt, "lot int, bins binary, label binary").repartition(lots * len(regions), "lot")
    return sent.groupBy("lot").applyInArrow(trees, _GROWN)
