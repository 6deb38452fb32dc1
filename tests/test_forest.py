"""The regression forest: its passes over the data, exact splits, regions and repeatability."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.operators import forest
from fleetspark.operators.models import fit_random_forest
from fleetspark.plans import forecasting


@pytest.fixture(scope="module")
def steps(spark):
    """A made-up noisy step function of two of three features."""
    rng = np.random.default_rng(4)
    x = rng.uniform(-1, 1, (3000, 3))
    y = np.rint(40 * (x[:, 0] > 0.2) + 30 * (x[:, 1] > -0.4) + rng.normal(0, 3, 3000))
    df = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, label double").cache()
    df.count()
    return df


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(df):
    return df.select(F.array("a", "b", "c").alias("x"), "label")


def test_deep_trees_take_no_more_passes_than_shallow_ones(spark, steps):
    jobs = []
    for depth in (3, 12):
        spark.sparkContext.setJobGroup(f"forest of depth {depth}", "")
        fit_random_forest(steps, ["a", "b", "c"], num_trees=4, max_depth=depth)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest of depth {depth}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_a_full_tree_tells_all_rows_apart():
    rng = np.random.default_rng(1)
    bins = np.unique(rng.integers(0, 8, (400, 3)), axis=0).T.astype(np.uint8)
    label = rng.permutation(bins.shape[1]).astype(float)
    levels = 14
    t = forest.grow(bins, label, np.ones(len(label)), levels, 8)
    feature, cut, value = np.zeros(2 ** levels - 1, int), np.full(2 ** levels - 1, forest.NO_CUT), np.zeros(2 ** levels)
    node = 2 ** t["level"] - 1 + t["place"]
    feature[node], cut[node], value[t["leaf"]] = t["feature"], t["cut"], t["value"]
    assert np.array_equal(value[forest.walk(bins, feature, cut, levels)], label)
    assert np.isclose(t["gains"].sum(), ((label - label.mean()) ** 2).sum())


@pytest.mark.parametrize("region", [100_000, 400])
def test_forest_learns_alike_from_any_order(steps, monkeypatch, region):
    monkeypatch.setattr(forest, "REGION_ROWS", region)
    fits = [forest.fit_forest(_rows(df), num_trees=6, max_depth=6) for df in (steps, steps.repartition(5).orderBy(F.rand(3)))]
    for name in ("feature", "cut", "value"):
        assert np.array_equal(getattr(fits[0], name), getattr(fits[1], name))
    assert len({v.tobytes() for v in fits[0].value}) == 6  # every tree has a sample of its own
    scored = fits[0].transform(steps.withColumn("features", array_to_vector(F.array("a", "b", "c"))))
    assert scored.agg(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0] < 16
    importances = fits[0].featureImportances.toArray()
    assert np.isclose(importances.sum(), 1) and importances[2] < 0.05


def test_sensor_importance_lists_the_five_best(spark, tables):
    ranked = forecasting.sensor_importance(spark, tables).orderBy("rank").collect()
    shares = [r.importance for r in ranked]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    assert shares == sorted(shares, reverse=True) and 0 <= shares[-1] and sum(shares) <= 1
    assert len({r.sensor for r in ranked} & set(spec.SIGNAL_SENSORS)) == 5


def test_reloaded_forest_forecasts_the_same(spark, tables):
    rows = forecasting.model_save_and_reload(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/test_cycles.parquet").select("engine_id").distinct().count()
    assert all(r.predicted_before == r.predicted_after and (r.feature_count, r.label_cap) == (14, 125) for r in rows)
