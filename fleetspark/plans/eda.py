"""The profiling run: every profile report of the histories, written as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.plans import features, forecasting, profile
from fleetspark.session import scratch_path
from fleetspark.sources.sinks import write_table

REPORTS = {
    "dataset_summary": profile.dataset_summary,
    "sensor_describe": profile.sensor_describe,
    "low_variance_columns": profile.low_variance_columns,
    "sensor_correlation_matrix": profile.sensor_correlation_matrix,
    "target_correlation": profile.target_correlation,
    "unit_summary": profile.unit_summary,
    "lifespan_histogram": profile.lifespan_histogram,
    "cycle_bands": profile.cycle_bands,
    "health_state_counts": profile.health_state_counts,
    "sensor_box_stats": profile.sensor_box_stats,
    "life_percent_curves": features.life_percent_curves,
}


def eda_profile_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    with_importance: bool = True) -> DataFrame:
    """Write every profile report under ``out_dir``; returns one row per report with its path and size."""
    out_dir = out_dir or scratch_path(spark, "profile")
    reports = dict(REPORTS)
    if with_importance:
        reports["sensor_importance"] = forecasting.sensor_importance
    rows = []
    for name, job in reports.items():
        path = write_table(job(spark, tables_dir), f"{out_dir}/{name}")
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows long").withColumn(
        "written_at", F.current_timestamp())
