"""Operating-regime jobs over the training histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark import spec
from fleetspark.operators import regimes
from fleetspark.session import scratch_path
from fleetspark.sources.sinks import write_table
from fleetspark.sources.tables import readings


def operating_regime_clusters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each training reading's regime among six k-means clusters of the settings, with its centroid.

    The centroids are saved under ``out_dir`` for reuse on test data.
    """
    train = readings(spark, tables_dir, "train_cycles", columns=spec.SETTINGS)
    model = regimes.fit_regimes(train)
    model.save(spark, f"{out_dir or scratch_path(spark, 'regimes')}/centroids")
    return model.assign(train).select(spec.UNIT, spec.CYCLE, "op_regime", "c1", "c2", "c3")


def regime_normalize_sensors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Signal sensors standardised within their operating regime.

    Centroids and per-regime statistics are written under ``out_dir`` for reuse on test data.
    """
    out_dir = out_dir or scratch_path(spark, "regime-stats")
    train = readings(spark, tables_dir, "train_cycles", columns=spec.SETTINGS + spec.SIGNAL_SENSORS)
    model = regimes.fit_regimes(train)
    model.save(spark, f"{out_dir}/centroids")
    assigned = model.assign(train)
    write_table(regimes.regime_stats(assigned), f"{out_dir}/stats")
    return regimes.regime_normalize(assigned, spark.read.parquet(f"{out_dir}/stats"))
