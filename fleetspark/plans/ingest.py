"""Ingest jobs for uploaded text files: typed readings and remaining-life labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.session import scratch_path
from fleetspark.sources import raw_text
from fleetspark.sources.sinks import write_table
from fleetspark.sources.tables import read_table


def ingest_raw_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed per-cycle readings of the uploaded train and test files.

    Readings, quarantined lines and per-file counts are written under ``out_dir``.
    """
    paths = run_ingest(spark, tables_dir, out_dir or scratch_path(spark, "ingest"))
    return spark.read.parquet(paths["readings"])


def ingest_raw_truth(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One remaining-life label per (test file, unit number), by line position, with quarantined lines written."""
    paths = run_ingest(spark, tables_dir, out_dir or scratch_path(spark, "ingest"))
    return spark.read.parquet(paths["truth"])


def ingest_file_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per uploaded file, how many lines were read, skipped (blank or header) and set aside.

    Covers reading files and truth files (``kind`` is ``readings`` or
    ``truth``), so an upload whose lines were mostly quarantined is visible.
    """
    paths = run_ingest(spark, tables_dir, out_dir or scratch_path(spark, "ingest"))
    return spark.read.parquet(paths["file_counts"])


def run_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write readings, labels, quarantined lines and per-file counts under ``out_dir``."""
    lines = read_table(spark, tables_dir, "raw_lines")
    readings, bad, counts = raw_text.parse_readings(lines)
    labels, bad_truth = raw_text.parse_truth(lines)
    counts = (counts.withColumn("kind", F.lit("readings"))
              .unionByName(raw_text.truth_counts(lines).withColumn("kind", F.lit("truth")))
              .select("file_name", "kind", "good_lines", "skipped_lines", "bad_lines"))
    outputs = {
        "readings": readings, "reading_quarantine": bad, "file_counts": counts,
        "truth": labels, "truth_quarantine": bad_truth,
    }
    return {name: write_table(df, f"{out_dir}/{name}") for name, df in outputs.items()}
