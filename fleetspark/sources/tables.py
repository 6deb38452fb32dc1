"""Reading the fleet tables.

Tables are Parquet files named ``<table>.parquet`` inside one folder.  Readers
declare the columns they need so Catalyst prunes the scan to them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.functions.numeric import finite


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_readings(df: DataFrame, keys: Sequence[str] = spec.KEYS) -> DataFrame:
    """One row per (unit, cycle), distributed by unit and cycle block.

    Rows that share the key are exact copies, so which copy survives does not
    matter.  The rows are hashed on (engine_id, ``_blk``), the block of cycles
    that per-unit positions are built from, so the de-duplication and the
    positioning that follows share one shuffle, and a very long unit is spread
    over many blocks.  ``_blk`` stays on the rows for that reason.
    """
    from fleetspark.operators.segments import block_of

    staged = df.withColumn("_blk", block_of(F.col(spec.CYCLE)))
    return staged.repartition(spec.UNIT, "_blk").dropDuplicates([*keys, "_blk"])


def finite_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn NaN and infinities into nulls in the given columns, in one projection."""
    cols = set(columns)
    return df.select(*[(finite(c).alias(c) if c in cols else F.col(c)) for c in df.columns])


def readings(
    spark: SparkSession,
    tables_dir: str,
    name: str = "train_cycles",
    columns: Sequence[str] | None = None,
    dedupe: bool = True,
    clean: bool = True,
) -> DataFrame:
    """Readings of a history table, keyed by (engine_id, cycle).

    ``columns`` limits the scan to the keys plus these measurements.  Repeated
    rows are dropped and non-finite values become null unless asked otherwise.
    """
    df = read_table(spark, tables_dir, name)
    wanted = list(spec.KEYS) + [c for c in (columns if columns is not None else spec.MEASUREMENTS)
                                if c not in spec.KEYS]
    df = df.select(*wanted)
    if dedupe:
        df = distinct_readings(df)
    if clean:
        df = finite_columns(df, [c for c in wanted if c not in spec.KEYS])
    return df


def without_block(df: DataFrame) -> DataFrame:
    """Drop the cycle-block helper column where a job's output must not show it."""
    return df.drop("_blk")


def truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True remaining life of test units: (engine_id, rul)."""
    return read_table(spark, tables_dir, "test_truth").select(spec.UNIT, "rul")


def read_csv_table(spark: SparkSession, path: str, columns: dict[str, str], strict: bool = True) -> DataFrame:
    """Chosen columns (name to type) of comma-separated files with a header, wherever they stand in the file.

    Strict reading fails when the files are missing, hold no rows or lack a
    column.  Lenient reading leaves out columns the files lack, and gives a
    table without rows when there is nothing to read.  NaN is read as null.
    """
    try:
        raw = spark.read.option("header", True).csv(path)
    except AnalysisException as e:
        if strict or e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in columns.items()))
    lacking = [c for c in columns if c not in raw.columns]
    if strict and (lacking or raw.isEmpty()):
        raise ValueError(f"{path} lacks columns {lacking}" if lacking else f"{path} holds no rows")
    cells = {c: F.col(f"`{c}`").cast(t) for c, t in columns.items() if c not in lacking}
    return raw.select(*[(F.when(~F.isnan(v), v) if columns[c] == "double" else v).alias(c) for c, v in cells.items()])
