"""Properties of the fitted models: detectors, splits, forecasters and persistence."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions import kernels
from fleetspark.operators import models as mdl
from fleetspark.operators.isolation_forest import IsolationForest, IsolationForestModel
from fleetspark.plans import forecasting
from fleetspark.sources.tables import readings

S = list(spec.SIGNAL_SENSORS)


@pytest.fixture(scope="module")
def blob(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(1500):
        x = rng.normal(0, 1, size=len(S))
        if i < 15:
            x = x + 8.0  # planted outliers
        rows.append((i // 50, i, *map(float, x)))
    return spark.createDataFrame(rows, "engine_id long, cycle long, " + ", ".join(f"{c} double" for c in S))


def test_isolation_forest_flags_planted_outliers(spark, blob):
    model = IsolationForest(S, n_trees=60, seed=3).fit(blob)
    scored = model.score(blob).toPandas().sort_values("anomaly_score_raw")
    assert set(scored["cycle"].head(15)) == set(range(15))
    rate = (scored["anomaly_score_raw"] < 0).mean()
    assert 0.045 <= rate <= 0.055
    again = IsolationForest(S, n_trees=60, seed=3).fit(blob.repartition(5)).score(blob).toPandas()
    merged = scored.merge(again, on=["engine_id", "cycle"])
    assert np.allclose(merged["anomaly_score_raw_x"], merged["anomaly_score_raw_y"])


def test_every_row_reaches_its_leaf():
    # The root splits feature 0 at 0.5; its right child splits feature 1 at 0.2.
    tree = ([0, -1, 1, -1, -1], [0.5, 0, 0.2, 0, 0], [1, -1, 3, -1, -1], [2, -1, 4, -1, -1], [6, 2, 4, 1, 3])
    rows = np.array([[0.1, 0.9], [0.5, 0.1], [0.7, 0.2]])
    lengths = kernels.forest_path_lengths(rows, [kernels.walkable_tree(tree)])
    assert lengths.tolist() == [1 + 1, 2 + 0, 2 + kernels.average_path([3])[0]]


def test_isolation_forest_round_trip(spark, blob):
    model = IsolationForest(S, n_trees=20, seed=5).fit(blob)
    path = tempfile.mkdtemp(prefix="iforest-")
    model.save(spark, path)
    back = IsolationForestModel.load(spark, path)
    a = model.score(blob).orderBy("cycle").collect()
    b = back.score(blob).orderBy("cycle").collect()
    assert a == b and back.offset == model.offset and back.features == S


def test_holdout_split(spark):
    units = spark.range(1, 23).withColumnRenamed("id", "engine_id")
    a = forecasting.holdout_split(units, seed=42)
    b = forecasting.holdout_split(units.repartition(4).orderBy(F.rand(1)), seed=42)
    assert a.filter("split = 'validation'").count() == 5
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    with pytest.raises(ValueError):
        forecasting.holdout_split(spark.range(1, 2).withColumnRenamed("id", "engine_id"))


@pytest.fixture(scope="module")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_window_forecaster_beats_the_mean(spark):
    # Ten units are too few to learn from; the sf0.01 tables hold about ninety.
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    fc, scored, data, split = forecasting.train_window_forecaster(spark, tables)
    pdf = scored.select("label", "predicted_rul").toPandas()
    train_mean = data.filter("not is_validation").agg(F.avg("label")).first()[0]
    rmse = float(np.sqrt(((pdf["predicted_rul"] - pdf["label"]) ** 2).mean()))
    base = float(np.sqrt(((train_mean - pdf["label"]) ** 2).mean()))
    assert rmse < base
    held = {r[0] for r in split.filter("split = 'validation'").collect()}
    assert set(scored.select("engine_id").distinct().toPandas()["engine_id"]) <= held


def test_forest_save_and_reload(spark, small_tables):
    train = mdl.training_rows(readings(spark, small_tables, "train_cycles", columns=S))
    model = mdl.fit_random_forest(train, num_trees=5, max_depth=4)
    path = tempfile.mkdtemp(prefix="forest-")
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel

    loaded = PipelineModel.load(path)
    last = mdl.last_readings(readings(spark, small_tables, "test_cycles", columns=S))
    a = mdl.predict_clipped(model, last).orderBy("engine_id").collect()
    b = mdl.predict_clipped(loaded, last).orderBy("engine_id").collect()
    assert a == b and all(0 <= r["predicted_rul"] <= 125 for r in a)


def test_kernel_regression_beats_the_mean(spark, small_tables):
    train = mdl.training_rows(readings(spark, small_tables, "train_cycles", columns=S))
    model = mdl.FourierKernelRegression(n_components=100).fit(train)
    pred = model.transform(train).select("label", "prediction").toPandas()
    rmse = float(np.sqrt(((pred["prediction"] - pred["label"]) ** 2).mean()))
    base = float(pred["label"].std(ddof=0))
    assert rmse < base


def test_kernel_regression_minimises_the_insensitive_loss(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 1, 400)
    y = 20 * np.sin(3 * x) + np.where(np.arange(400) % 10 == 0, 50.0, 0.0)  # every tenth label is far off
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))],
                               "engine_id long, v double, label double")
    model = mdl.FourierKernelRegression(["v"], n_components=20, passes=40).fit(df)
    z = np.column_stack([np.sqrt(2 / 20) * np.cos(((x - x.min()) / np.ptp(x))[:, None] @ model.weights + model.phases), np.ones(400)])

    def objective(coef):
        return (coef[:-1] ** 2).sum() / 2 + np.maximum(np.abs(y - z @ coef) - 0.1, 0).sum()

    best = objective(model.coef)
    squares = np.linalg.lstsq(z, y, rcond=None)[0]
    assert best < objective(squares)
    for scale in (0.1, 1.0, 5.0):
        for _ in range(50):
            assert objective(model.coef + rng.normal(0, scale, 21)) > best * 0.999


def test_positions_follow_the_order_over_many_ranges(spark):
    from fleetspark.operators.common import with_position

    df = spark.range(0, 5000, 1, 16).select(((F.col("id") * 37) % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    got = [tuple(r) for r in with_position(df, [F.desc("g"), F.col("k")], "n", start=5).orderBy("n").collect()]
    want = sorted(((r.k, r.g) for r in df.collect()), key=lambda r: (-r[1], r[0]))
    assert got == [(k, g, i + 5) for i, (k, g) in enumerate(want)]
    assert with_position(df.limit(0), [F.col("k")]).count() == 0
