"""Shared storage for corpus jobs: written intermediate tables and byte-level file access from tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspark.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    This cuts the lineage: later steps read finished files, so a lost executor
    costs a re-read, never the work behind the table.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared checkpoint root, as a URI tasks can open."""
    path = scratch_path(spark, name)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def open_filesystem(uri: str):
    """The Arrow file system and inner path of a URI; works on the driver and inside tasks."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)
