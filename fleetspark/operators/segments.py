"""Row positions and fixed-size segments of each unit, so one very long unit is
spread over many tasks instead of landing in one.

Positions: readings are grouped into blocks of ``block_cycles`` consecutive
cycle numbers (a block holds at most that many rows, since a cycle appears
once per unit).  A small table of per-block counts gives each block's first
position with a window over blocks; a row's position is that offset plus its
rank inside the block.  No task ever sorts more than one block.

Segments: positions are cut into segments of ``segment_rows`` rows.  A window
function whose frame reaches ``halo`` rows back is evaluated per segment; the
last ``halo`` rows of each segment are copied into the next one (and dropped
after), so every row still sees its full frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import spec

BLOCK_CYCLES = 1 << 16
SEGMENT_ROWS = 1 << 16


def with_block(df: DataFrame, *cols) -> list:
    """``cols`` plus the cycle-block column when the rows carry one (to keep their distribution)."""
    return [*cols, "_blk"] if "_blk" in df.columns else list(cols)


def block_of(cycle: Column, block_cycles: int = BLOCK_CYCLES) -> Column:
    return F.floor(cycle / F.lit(block_cycles)).cast("long")


def positions(df: DataFrame, block_cycles: int | None = None) -> DataFrame:
    """Adds ``_p`` (0-based position in the unit, by cycle), ``_n`` (readings in the unit) and
    ``_lo`` / ``_hi`` (the unit's lowest and highest cycle).

    Expects one row per (engine_id, cycle).  Rows that already carry ``_blk``
    (as de-duplicated readings do) keep it, and with it their distribution.
    """
    if "_blk" in df.columns and block_cycles is None:
        staged = df
    else:
        staged = df.withColumn("_blk", block_of(F.col(spec.CYCLE), block_cycles or BLOCK_CYCLES))
    counts = staged.groupBy(spec.UNIT, "_blk").agg(F.count("*").alias("_c"), F.min(spec.CYCLE).alias("_bl"),
                                                    F.max(spec.CYCLE).alias("_bh"))
    by_block = Window.partitionBy(spec.UNIT).orderBy("_blk")
    unit = Window.partitionBy(spec.UNIT)
    offsets = counts.select(
        spec.UNIT, "_blk",
        F.coalesce(F.sum("_c").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off0"),
        F.sum("_c").over(unit).alias("_n"), F.min("_bl").over(unit).alias("_lo"), F.max("_bh").over(unit).alias("_hi"))
    joined = staged.join(offsets, [spec.UNIT, "_blk"], "inner")
    rank = F.row_number().over(Window.partitionBy(spec.UNIT, "_blk").orderBy(spec.CYCLE))
    return joined.withColumn("_p", (F.col("_off0") + rank - 1).cast("long")).drop("_off0", "_blk")


def segmented(positioned: DataFrame, halo: int, segment_rows: int | None = None) -> DataFrame:
    """Adds ``_seg`` and ``_halo``: rows near a segment's end are also copied, flagged, into the next segment."""
    segment_rows = segment_rows or SEGMENT_ROWS
    if halo >= segment_rows:
        raise ValueError("the halo must be shorter than a segment")
    seg = F.floor(F.col("_p") / F.lit(segment_rows)).cast("long")
    near_end = (F.col("_p") - seg * F.lit(segment_rows)) >= F.lit(segment_rows - halo)
    own = F.struct(seg.alias("s"), F.lit(False).alias("h"))
    copy = F.struct((seg + 1).alias("s"), F.lit(True).alias("h"))
    targets = F.when(near_end & F.lit(halo > 0), F.array(own, copy)).otherwise(F.array(own))
    out = (positioned.withColumn("_t", F.explode(targets))
           .withColumn("_seg", F.col("_t.s")).withColumn("_halo", F.col("_t.h")).drop("_t"))
    return spread(out, spec.UNIT, "_seg")


def by_length(df: DataFrame, halo: int) -> tuple[DataFrame, DataFrame]:
    """Readings of units within one cycle block, and those of longer units, cut into segments with ``halo`` rows.

    De-duplicated readings lie together by unit and block, so a unit within
    one block is complete where it is: it stays there as one segment, and only
    longer units are shuffled again.  Both parts carry ``_p``, ``_n``, ``_hi``,
    ``_seg`` and ``_halo``, and windows over ``in_segment`` suit both.  Expects
    one row per (engine_id, cycle); rows without a unit or cycle are left out.
    """
    staged = df if "_blk" in df.columns else df.withColumn("_blk", block_of(F.col(spec.CYCLE), BLOCK_CYCLES))
    unit = Window.partitionBy(spec.UNIT)
    before = unit.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = staged.groupBy(spec.UNIT, "_blk").agg(F.count("*").alias("_c"), F.max(spec.CYCLE).alias("_bh")).select(
        spec.UNIT, "_blk", "_c", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off0"),
        F.sum("_c").over(unit).alias("_n"), F.max("_bh").over(unit).alias("_hi"))
    longer = blocks.filter(F.col("_n") > F.col("_c")).drop("_c")
    placed = staged.filter(F.col(spec.UNIT).isNotNull() & F.col("_blk").isNotNull())

    rank = F.row_number().over(Window.partitionBy(spec.UNIT, "_blk").orderBy(spec.CYCLE))
    cut = placed.join(longer, [spec.UNIT, "_blk"]).withColumn("_p", F.col("_off0") + rank - 1).drop("_off0", "_blk")

    rows = in_segment()
    every = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole = placed.join(longer, [spec.UNIT, "_blk"], "left_anti").withColumnRenamed("_blk", "_seg").withColumns({
        "_p": F.row_number().over(rows).cast("long") - 1, "_n": F.count("*").over(every),
        "_hi": F.max(spec.CYCLE).over(every), "_halo": F.lit(False)})
    return whole, segmented(cut, halo)


def in_segment() -> Window:
    """Rows of one segment of one unit, by cycle."""
    return Window.partitionBy(spec.UNIT, "_seg").orderBy(spec.CYCLE)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash the rows on ``keys`` into the session's shuffle partition count.

    The window stages that follow are CPU-heavy for their input size, so the
    partition count is fixed instead of letting adaptive execution merge
    small-looking partitions into a few long tasks.  The window reuses this
    distribution, so it adds no shuffle of its own.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def seg_window() -> Window:
    """Rows of one segment of one unit, in position order."""
    return Window.partitionBy(spec.UNIT, "_seg").orderBy("_p")


def unit_bounds(df: DataFrame) -> DataFrame:
    """Adds ``_lo`` and ``_hi``, the unit's lowest and highest cycle.

    They are looked up by unit and cycle block, so a long unit's readings are
    spread over its blocks instead of meeting in one task.
    """
    staged = df if "_blk" in df.columns else df.withColumn("_blk", block_of(F.col(spec.CYCLE)))
    unit = Window.partitionBy(spec.UNIT)
    blocks = staged.groupBy(spec.UNIT, "_blk").agg(F.min(spec.CYCLE).alias("_bl"), F.max(spec.CYCLE).alias("_bh")).select(
        spec.UNIT, "_blk", F.min("_bl").over(unit).alias("_lo"), F.max("_bh").over(unit).alias("_hi"))
    return staged.join(blocks, [spec.UNIT, "_blk"], "inner").select(*df.columns, "_lo", "_hi")
