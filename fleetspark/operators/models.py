"""Remaining-life models.

* Reading-level regressors (forest, boosted trees, kernel regression) learn
  capped remaining life from the 14 signal sensors of every training reading.
* The window forecaster learns from 30-reading windows: each window is
  summarised (last value, mean and slope of every sensor) and fed to boosted
  trees that stop early on held-out units.

Models are saved with MLlib's own writers plus a JSON settings table, never as
language-specific serialised objects.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from fleetspark import spec
from fleetspark.functions import kernels
from fleetspark.functions.numeric import clip, round_half_even
from fleetspark.operators import segments as sg
from fleetspark.operators import sequences
from fleetspark.operators import windows as win
from fleetspark.operators.boosting import BoostedTrees, fit_boosted_trees_with_history
from fleetspark.operators.forest import fit_forest
from fleetspark.operators.scaling import MinMaxRanges
from fleetspark.session import checkpoint_root


@dataclass
class ModelSettings:
    features: list[str]
    label_cap: int = spec.MAX_RUL
    window_length: int = spec.SEQUENCE_LENGTH
    split_seed: int = spec.SEED
    extra: dict = field(default_factory=dict)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "settings string").coalesce(1) \
            .write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelSettings":
        return cls(**json.loads(spark.read.parquet(path).first()["settings"]))


def training_rows(readings: DataFrame, features=spec.SIGNAL_SENSORS, cap: int = spec.MAX_RUL) -> DataFrame:
    """Every training reading with its capped label; null features become 0.

    Rows are sorted inside their partitions so seeded sampling in the tree
    learners sees the same order on every run.
    """
    labelled = win.with_rul(readings, cap, "label")
    out = labelled.select(spec.UNIT, spec.CYCLE, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in features],
                          F.col("label").cast("double").alias("label"))
    n_parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return out.repartition(n_parts).sortWithinPartitions(spec.UNIT, spec.CYCLE)


def last_readings(readings: DataFrame, features=spec.SIGNAL_SENSORS) -> DataFrame:
    """Each unit's reading at its highest cycle, null features as 0."""
    last = readings.groupBy(spec.UNIT).agg(F.max_by(F.struct(*features), spec.CYCLE).alias("_r"))
    return last.select(spec.UNIT, *[F.coalesce(F.col(f"_r.{c}"), F.lit(0.0)).alias(c) for c in features])


def _prepare(spark: SparkSession) -> None:
    checkpoint_root(spark)


def _memory_mb(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    t = text.strip().lower().rstrip("b")
    return int(float(t[:-1]) * units[t[-1]]) if t[-1] in units else int(t) // (1024 * 1024)


def tree_memory_mb(spark: SparkSession) -> int:
    """Histogram memory per tree-learning pass: a share of one task's heap, between 64 and 2048 MB.

    Larger groups mean fewer passes over the data for deep trees; the share
    keeps concurrent tasks of one executor inside its heap.
    """
    conf = spark.sparkContext.getConf()
    local = (conf.get("spark.master", "") or "").startswith("local")
    mem = conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g")
    slots = spark.sparkContext.defaultParallelism if local else int(conf.get("spark.executor.cores", "1"))
    return int(max(64, min(2048, _memory_mb(mem) / (2 * max(slots, 1)))))


def fit_random_forest(train: DataFrame, features=spec.SIGNAL_SENSORS, num_trees: int = 100, max_depth: int = 15,
                      seed: int = spec.SEED) -> PipelineModel:
    x = F.array(*[F.col(c).cast("double") for c in features])
    model = fit_forest(train.select(x.alias("x"), "label"), num_trees, max_depth, seed=seed)
    return PipelineModel([VectorAssembler(inputCols=list(features), outputCol="features"), model])


def fit_boosted_trees(train: DataFrame, features=spec.SIGNAL_SENSORS, max_iter: int = 200, step: float = 0.1,
                      max_depth: int = 5, seed: int = spec.SEED) -> PipelineModel:
    _prepare(train.sparkSession)
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, stepSize=step,
                       maxDepth=max_depth, seed=seed, checkpointInterval=10, cacheNodeIds=False,
                       maxMemoryInMB=tree_memory_mb(train.sparkSession))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), gbt])
    return pipe.fit(train.persist())


def predict_clipped(model: PipelineModel, rows: DataFrame, cap: float = spec.MAX_RUL) -> DataFrame:
    pred = model.transform(rows)
    return pred.select(spec.UNIT, clip(F.col("prediction"), 0, cap).alias("predicted_rul"))


class FourierKernelRegression:
    """Epsilon-insensitive Gaussian-kernel regression on random Fourier features (Rahimi and Recht, 2007).

    Features are min-max scaled on the training rows and ``n_components`` random
    cosines approximate the kernel exp(-gamma |x - y|^2).  On them it minimises
    |w|^2 / 2 + c * sum(max(0, |y - f(x)| - epsilon)): every pass solves a
    quadratic bound of the loss, whose sums the tasks add up.
    """

    def __init__(self, features=spec.SIGNAL_SENSORS, gamma: float | None = None, n_components: int = 300,
                 c: float = 1.0, epsilon: float = 0.1, passes: int = 30, seed: int = spec.SEED):
        self.features = list(features)
        self.gamma = gamma if gamma is not None else 1.0 / len(self.features)
        self.n_components = n_components
        self.c, self.epsilon, self.passes = c, epsilon, passes
        self.seed = seed
        self.ranges: MinMaxRanges | None = None
        rng = np.random.default_rng(seed)
        self.weights = rng.normal(0.0, np.sqrt(2.0 * self.gamma), size=(len(self.features), n_components))
        self.phases = rng.uniform(0.0, 2.0 * np.pi, size=n_components)
        self.coef = np.zeros(n_components + 1)  # the last one is the intercept

    def _scaled(self, df: DataFrame):
        return self.ranges.transform(df, fill=0.0).withColumn("x", F.array(*[F.col(c).cast("double") for c in self.features]))

    def fit(self, train: DataFrame) -> "FourierKernelRegression":
        self.ranges = MinMaxRanges.fit(train, self.features)
        data = self._scaled(train).select("x", F.col("label").cast("double").alias("label")).persist()
        shrink = np.append(np.ones(self.n_components), 0.0)
        for _ in range(self.passes):
            weights, phases, coef, epsilon = self.weights, self.phases, self.coef, self.epsilon
            parts = data.mapInPandas(lambda it: kernels.insensitive_sums(it, weights, phases, coef, epsilon),
                                     "i int, sums array<double>")
            sums = parts.groupBy("i").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("i").collect()
            total = 2.0 * self.c * np.array([r["sums"].toArray() for r in sums])
            self.coef = np.linalg.lstsq(total[:, :-1] + np.diag(shrink), total[:, -1], rcond=None)[0]
        data.unpersist()
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        """Adds ``prediction``, not clipped."""
        weights, phases, coef = self.weights, self.phases, self.coef

        @pandas_udf("double")
        def predicted(x):
            return pd.Series(kernels.random_fourier(np.stack(x.to_numpy()), weights, phases) @ coef[:-1] + coef[-1])

        return self._scaled(rows).withColumn("prediction", predicted("x")).drop("x")

    def predict(self, rows: DataFrame, cap: float = spec.MAX_RUL) -> DataFrame:
        return self.transform(rows).select(spec.UNIT, clip(F.col("prediction"), 0, cap).alias("predicted_rul"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.ranges.save(spark, f"{path}/ranges")
        ModelSettings(self.features, extra={"gamma": self.gamma, "n_components": self.n_components, "c": self.c,
                                            "epsilon": self.epsilon, "seed": self.seed, "coef": self.coef.tolist(),
                                            "weights": self.weights.tolist(),
                                            "phases": self.phases.tolist()}).save(spark, f"{path}/settings")


# ---- window forecaster -------------------------------------------------------------

SUMMARY_KINDS = ("last", "mean", "slope")


def window_features(windows: DataFrame, n_features: int = len(spec.SIGNAL_SENSORS)) -> DataFrame:
    """Adds ``features`` to a table of window arrays: last values, means and slopes (Arrow-batched).

    Used where windows arrive as arrays (the stream's state); batch paths
    compute the same summaries with window functions instead.
    """

    @pandas_udf("array<double>")
    def summarise(w):
        return kernels.rows_series(kernels.window_summary(w, n_features))

    return windows.withColumn("features", array_to_vector(summarise(F.col("window"))))


@dataclass
class WindowForecaster:
    """Boosted trees over window summaries, with the scaling fitted on training units.

    ``history`` holds the errors of every training round; it isn't saved with the model.
    """

    ranges: MinMaxRanges
    model: BoostedTrees | None
    settings: ModelSettings
    history: list[tuple] = field(default_factory=list)

    def summaries(self, readings: DataFrame, carry=()) -> DataFrame:
        """Scaled readings (nulls as 0) summarised over each reading's window, with a ``features`` vector."""
        feats = self.settings.features
        kept = readings.select(*sg.with_block(readings, spec.UNIT, spec.CYCLE, *feats, *carry))
        scaled = self.ranges.transform(kept, fill=0.0)
        summ = sequences.window_summaries(scaled, feats, self.settings.window_length, carry)
        vec = VectorAssembler(inputCols=sequences.summary_columns(feats), outputCol="features")
        return vec.transform(summ)

    def sample_windows(self, readings: DataFrame, pad_short: bool = True, carry=()) -> DataFrame:
        """One row per window: every reading from the L-th on, and the padded last reading of a short unit."""
        length = self.settings.window_length
        summ = self.summaries(readings, carry)
        keep = F.col("_rn") >= F.lit(length)
        if pad_short:
            keep = keep | ((F.col("_n") < F.lit(length)) & (F.col("_rn") == F.col("_n")))
        return summ.filter(keep)

    def last_window_rows(self, readings: DataFrame) -> DataFrame:
        """The window ending at each unit's last reading."""
        return self.summaries(readings).filter(F.col("_rn") == F.col("_n"))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Adds predicted_rul (clipped to [0, cap], 3 places) to rows holding ``features``."""
        pred = round_half_even(clip(F.col("prediction"), 0, self.settings.label_cap), 3)
        return self.model.transform(rows).withColumn("predicted_rul", pred).drop("prediction")

    def predict_windows(self, windows: DataFrame) -> DataFrame:
        """Adds predicted_rul to a table of window arrays (scaled values, oldest first)."""
        return self.predict(window_features(windows, len(self.settings.features))).drop("features")

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.save(spark, f"{path}/trees")
        self.ranges.save(spark, f"{path}/ranges")
        self.settings.save(spark, f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WindowForecaster":
        return cls(MinMaxRanges.load(spark, f"{path}/ranges"), BoostedTrees.load(spark, f"{path}/trees"),
                   ModelSettings.load(spark, f"{path}/settings"))


def fit_window_forecaster(train_readings: DataFrame, split: DataFrame, features=spec.SIGNAL_SENSORS,
                          length: int = spec.SEQUENCE_LENGTH, cap: int = spec.MAX_RUL, seed: int = spec.SEED):
    """Fit on windows of training units, stopping early on the held-out units' loss.

    ``split`` holds (engine_id, split) with 'train' or 'validation'.  Windows
    are summarised on the fly, never stored.  Returns the forecaster, the
    scored held-out windows and the (persisted) training table.
    """
    spark = train_readings.sparkSession
    train_units = split.filter(F.col("split") == "train").select(spec.UNIT)
    ranges = MinMaxRanges.fit(train_readings.join(train_units, spec.UNIT, "left_semi"), features)
    settings = ModelSettings(list(features), cap, length, seed, extra={"summary": list(SUMMARY_KINDS)})
    fc = WindowForecaster(ranges, None, settings)
    windows = fc.sample_windows(train_readings).join(split, spec.UNIT, "inner")
    data = windows.select(
        spec.UNIT, spec.CYCLE, "features", (F.col("split") == "validation").alias("is_validation"),
        F.least(F.col("_last") - F.col(spec.CYCLE), F.lit(cap)).cast("double").alias("label"))
    # Spread evenly, as a long unit's windows need not stay together.
    data = data.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).persist()
    fc.model, fc.history = fit_boosted_trees_with_history(data, [spec.UNIT, spec.CYCLE], seed=seed)
    scored = fc.predict(data.filter(F.col("is_validation")))
    return fc, scored, data
