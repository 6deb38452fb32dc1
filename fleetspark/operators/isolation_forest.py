"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as a Spark estimator.

Fit: every reading gets, per tree, a hash-based uniform draw; a Bernoulli
pre-filter keeps about twice the per-tree sample, and the ``sample_size``
smallest draws per tree form that tree's sample.  Each tree then grows in
``groupBy(tree_id).applyInPandas`` on at most ``sample_size`` rows, so no task
holds more than one small sample.  The grown forest is a few hundred small
arrays (bounded by trees x 2 x sample_size nodes), collected once and shipped
to the scoring tasks.  Scoring is an Arrow-batched ``mapInPandas``.

The raw score follows the usual convention: ``-2^(-E[h]/c(m))`` minus its
``contamination`` quantile over the training rows, so negative is anomalous.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions import kernels
from fleetspark.operators.common import fitted_row
from fleetspark.operators.scaling import MinMaxRanges

FOREST_SCHEMA = ("tree_id int, feature array<int>, threshold array<double>, left array<int>, "
                 "right array<int>, size array<long>")


@dataclass
class IsolationForestModel:
    features: list[str]
    ranges: MinMaxRanges
    forest: list = field(repr=False)
    sample_size: int
    offset: float | None = None
    train_raw_min: float | None = None
    train_raw_max: float | None = None
    seed: int = spec.SEED
    contamination: float = 0.05

    def score(self, df: DataFrame, key_cols=spec.KEYS) -> DataFrame:
        """Keys plus ``score_samples`` and ``anomaly_score_raw`` for every row of ``df``."""
        import numpy as np

        feats, keys = list(self.features), list(key_cols)
        ranges = [self.ranges.ranges[c] for c in feats]
        m, offset = self.sample_size, self.offset
        # The forest has a fixed size (trees x at most 2 x sample_size nodes): ship it once per executor.
        arrays = [tuple(np.asarray(a) for a in t) for t in self.forest]
        shared = df.sparkSession.sparkContext.broadcast(arrays)
        key_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + ["score_samples double", "anomaly_score_raw double"])
        return df.select(*keys, *feats).mapInPandas(
            lambda it: kernels.score_isolation_forest(it, feats, ranges, shared.value, m, offset, keys), schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Forest as Parquet and settings as JSON: no language-specific serialised objects."""
        rows = [(i, [int(v) for v in t[0]], [float(v) for v in t[1]], [int(v) for v in t[2]],
                 [int(v) for v in t[3]], [int(v) for v in t[4]]) for i, t in enumerate(self.forest)]
        spark.createDataFrame(rows, FOREST_SCHEMA).write.mode("overwrite").parquet(f"{path}/forest")
        meta = {"features": self.features, "ranges": {c: list(self.ranges.ranges[c]) for c in self.features},
                "sample_size": self.sample_size, "offset": self.offset, "train_raw_min": self.train_raw_min,
                "train_raw_max": self.train_raw_max, "seed": self.seed, "contamination": self.contamination}
        spark.createDataFrame([(json.dumps(meta),)], "settings string").coalesce(1).write.mode(
            "overwrite").parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.parquet(f"{path}/settings").first()["settings"])
        trees = spark.read.parquet(f"{path}/forest").orderBy("tree_id").collect()
        forest = [(r["feature"], r["threshold"], r["left"], r["right"], r["size"]) for r in trees]
        ranges = MinMaxRanges({c: tuple(meta["ranges"][c]) for c in meta["features"]})
        return cls(meta["features"], ranges, forest, meta["sample_size"], meta["offset"], meta["train_raw_min"],
                   meta["train_raw_max"], meta["seed"], meta["contamination"])


class IsolationForest:
    def __init__(self, features=spec.SIGNAL_SENSORS, n_trees: int = 200, sample_size: int = 256,
                 contamination: float = 0.05, seed: int = spec.SEED, offset_accuracy: int = 100000):
        self.features = list(features)
        self.n_trees = n_trees
        self.sample_size = sample_size
        self.contamination = contamination
        self.seed = seed
        self.offset_accuracy = offset_accuracy

    def _samples(self, df: DataFrame, n: int, m: int) -> DataFrame:
        """Up to ``m`` rows per tree, chosen by the smallest per-(row, tree) hash draws.

        A row takes part in a tree with probability ``keep`` (about twice the
        needed share); one hash per row first keeps the pool of rows that can
        take part in any tree, so the per-tree draws run on a pool of about
        2 x trees x m rows however large the table is.
        """
        def draw(*parts):
            return F.xxhash64(F.lit(self.seed), *parts).cast("double") / F.lit(2.0 ** 64) + F.lit(0.5)

        trees = F.sequence(F.lit(0), F.lit(self.n_trees - 1))
        if m >= n:
            picked = df.select("*", F.explode(trees).alias("tree_id"))
            return picked.select(*self.features, "tree_id")
        keep = min(1.0, 2.0 * m / n + 20.0 / n)
        pool_share = min(1.0, 1.0 - (1.0 - keep) ** self.n_trees)
        pool = df.filter(draw(F.lit(-1), F.col(spec.UNIT), F.col(spec.CYCLE)) < F.lit(pool_share))
        within = keep / pool_share
        cand = pool.select("*", F.explode(F.filter(
            trees, lambda t: draw(t, F.col(spec.UNIT), F.col(spec.CYCLE)) < F.lit(within))).alias("tree_id"))
        cand = cand.withColumn("_u", draw(F.col("tree_id"), F.col(spec.UNIT), F.col(spec.CYCLE)))
        from pyspark.sql import Window
        ranked = cand.withColumn("_r", F.row_number().over(Window.partitionBy("tree_id").orderBy("_u")))
        return ranked.filter(F.col("_r") <= m).select(*self.features, "tree_id")

    def fit(self, readings: DataFrame) -> IsolationForestModel:
        """Fit on readings keyed by (engine_id, cycle) holding the feature columns."""
        ranges = MinMaxRanges.fit(readings, self.features)
        n = readings.count()
        m = min(self.sample_size, n)
        scaled = ranges.transform(readings.select(*spec.KEYS, *self.features), fill=0.0)
        scaled = scaled.select(*spec.KEYS, *[F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c)
                                             for c in self.features])
        samples = self._samples(scaled, n, m)
        depth = int(math.ceil(math.log2(max(m, 2))))
        feats, seed = self.features, self.seed
        grown = samples.groupBy("tree_id").applyInPandas(
            lambda pdf: kernels.grow_isolation_tree(pdf, feats, seed, depth), FOREST_SCHEMA)
        trees = grown.orderBy("tree_id").collect()
        forest = [(r["feature"], r["threshold"], r["left"], r["right"], r["size"]) for r in trees]
        model = IsolationForestModel(self.features, ranges, forest, m, None, seed=self.seed,
                                     contamination=self.contamination)
        # One scoring pass gives the offset (the contamination quantile) and the training score range.
        stats = fitted_row(model.score(readings).agg(
            F.percentile_approx("score_samples", self.contamination, self.offset_accuracy).alias("q"),
            F.min("score_samples").alias("lo"), F.max("score_samples").alias("hi")))
        model.offset = float(stats["q"])
        model.train_raw_min = float(stats["lo"]) - model.offset
        model.train_raw_max = float(stats["hi"]) - model.offset
        return model
