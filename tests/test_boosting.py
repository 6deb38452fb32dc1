"""Boosted trees with their training history: exactness, early stopping, storage and the history job."""

import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from fleetspark.plans import forecasting


@pytest.fixture(scope="module")
def curve(spark):
    """A made-up noisy step function of two of three features; a quarter of the rows is held out."""
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, (4000, 3))
    y = 40 * (x[:, 0] > 0.2) + 20 * x[:, 1] + rng.normal(0, 3, 4000)
    df = spark.createDataFrame([(i, [float(v) for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x array<double>, label double")
    return df.select("id", "label", array_to_vector("x").alias("features"), (F.col("id") % 4 == 0).alias("is_validation"))


def test_training_history_job(spark):
    rows = forecasting.training_history(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.loss >= r.mae ** 2 and r.val_loss >= r.val_mae ** 2 for r in rows)
    assert rows[-1].loss <= rows[0].loss and min(r.val_loss for r in rows) < rows[0].val_loss


def test_drawn_share_is_exact_and_repeatable(spark):
    rows = spark.range(1003).select((F.col("id") % 7).alias("engine_id"), F.col("id").alias("cycle"))
    drawn = [{r.cycle for r in df.filter(forecasting.smallest_share(df, ["engine_id", "cycle"], 0.2)).collect()}
             for df in (rows, rows.repartition(9).orderBy(F.rand(1)))]
    assert len(drawn[0]) == 201 and drawn[0] == drawn[1]
    assert rows.limit(0).filter(forecasting.smallest_share(rows.limit(0), ["cycle"], 0.2)).count() == 0


def test_random_windows_look_easier_than_new_units(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = {r.split: r for r in forecasting.split_leakage_check(spark, tables).collect()}
    assert set(rows) == {"window", "unit"} and rows["window"].windows == rows["unit"].windows
    assert rows["window"].samples == -(-rows["window"].windows // 5)
    assert rows["window"].rmse < rows["unit"].rmse
