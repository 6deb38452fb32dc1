"""Per-unit time-series features built from window functions.

Rows of a unit are ordered by cycle and neighbours are defined by row
position, so missing cycles do not matter.  Inputs hold one row per
(engine_id, cycle) with non-finite values already turned into nulls.

No feature sorts a whole unit in one task: positions come from cycle blocks
(``segments.positions``), bounded frames run per segment with halo rows from
the previous segment, running totals carry across segments through a small
per-segment table, per-unit constants are aggregates joined back, and
within-unit ranks come from counts of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.operators import segments as sg


def _keys() -> list[Column]:
    return [F.col(spec.UNIT), F.col(spec.CYCLE)]


def rul_labels(df: DataFrame, cap: int = spec.MAX_RUL) -> DataFrame:
    """rul_uncapped = last cycle - cycle and rul = min(rul_uncapped, cap)."""
    unc = F.col("_hi") - F.col(spec.CYCLE)
    return sg.unit_bounds(df.select(*sg.with_block(df, *_keys()))).select(
        *_keys(), F.least(unc, F.lit(cap)).cast("long").alias("rul"), unc.cast("long").alias("rul_uncapped"))


def with_rul(df: DataFrame, cap: int = spec.MAX_RUL, name: str = "rul") -> DataFrame:
    """Add the capped remaining-life label to every reading."""
    out = sg.unit_bounds(df).drop("_lo")
    return out.withColumn(name, F.least(F.col("_hi") - F.col(spec.CYCLE), F.lit(cap)).cast("long")).drop("_hi")


def _framed(df: DataFrame, halo: int) -> DataFrame:
    return sg.segmented(sg.positions(df), halo)


def _own(df: DataFrame) -> DataFrame:
    """Drop the halo copies once the frames are computed."""
    return df.filter(~F.col("_halo"))


def rolling_stats(df: DataFrame, columns: Sequence[str], window: int = 5) -> DataFrame:
    """Trailing mean and sample std over the current row and the ``window - 1`` before it."""
    frame = sg.seg_window().rowsBetween(-(window - 1), 0)
    out = []
    for c in columns:
        out.append(F.avg(c).over(frame).alias(f"{c}_roll_mean_{window}"))
        out.append(F.coalesce(F.stddev_samp(c).over(frame), F.lit(0.0)).alias(f"{c}_roll_std_{window}"))
    return _own(_framed(df, window - 1).select(*_keys(), "_halo", *out)).drop("_halo")


def lag_features(df: DataFrame, columns: Sequence[str], lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Value k rows earlier, back-filled from the next non-null lag later in the unit.

    A unit within one cycle block is lagged and back-filled where its readings
    lie; only longer units are cut into segments.
    """
    whole, cut = sg.by_length(df, max(lags))
    latest_first = Window.partitionBy(spec.UNIT, "_seg").orderBy(F.desc(spec.CYCLE))
    names = {f"{c}_lag_{k}": (c, k) for c in columns for k in lags}
    lagged = whole.select(*_keys(), "_seg", *[F.lead(c, k).over(latest_first).alias(name) for name, (c, k) in names.items()])
    later = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    filled = lagged.select(*_keys(), *[F.last(name, ignorenulls=True).over(later).alias(name) for name in names])
    return filled.unionByName(_lags_across_segments(cut, columns, lags))


def _lags_across_segments(framed: DataFrame, columns: Sequence[str], lags: Sequence[int]) -> DataFrame:
    """Back-filled lags of units cut into segments.

    The back-filled lag at position p is the first non-null value at a position
    in [max(p - k, 0), n - 1 - k]; a unit of k rows or fewer has none.  The
    forward search runs per segment (a running ``last`` in descending order)
    and continues into later segments through a one-row-per-segment table.
    """
    desc = Window.partitionBy(spec.UNIT, "_seg").orderBy(F.desc(spec.CYCLE)).rowsBetween(Window.unboundedPreceding, 0)
    # A unit's last readings are no one's lag.  Left out here, the table below needs the same columns as the rows
    # themselves, and both are made from one shuffle.
    is_lag = F.col("_p") < F.col("_n") - F.lit(min(lags))
    nxt = {c: F.last(F.when(is_lag & F.col(c).isNotNull(), F.struct(F.col("_p").alias("p"), F.col(c).alias("x"))),
                     ignorenulls=True).over(desc) for c in columns}
    staged = framed.select(*_keys(), "_p", "_n", "_seg", "_halo", *[nxt[c].alias(f"_f_{c}") for c in columns])
    # First non-null value of every later segment, carried back to each segment.
    own = staged.filter(~F.col("_halo"))
    seg_first = own.groupBy(spec.UNIT, "_seg").agg(
        *[F.min_by(F.col(f"_f_{c}"), F.when(F.col(f"_f_{c}").isNotNull(), F.col("_p"))).alias(f"_s_{c}")
          for c in columns])
    later = Window.partitionBy(spec.UNIT).orderBy(F.col("_seg").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_first.select(spec.UNIT, "_seg", *[F.last(f"_s_{c}", ignorenulls=True).over(later).alias(f"_c_{c}")
                                                  for c in columns])
    full = staged.join(carry, [spec.UNIT, "_seg"], "left").select(
        *_keys(), "_p", "_n", "_seg", "_halo",
        *[F.coalesce(F.col(f"_f_{c}"), F.col(f"_c_{c}")).alias(f"_f_{c}") for c in columns])
    w = sg.in_segment()
    first_row = w.rowsBetween(Window.unboundedPreceding, 0)
    out = []
    for c in columns:
        for k in lags:
            found = F.when(F.col("_p") >= F.lit(k), F.lag(f"_f_{c}", k).over(w)).otherwise(
                F.first(f"_f_{c}").over(first_row))
            value = F.when((F.col("_n") > F.lit(k)) & (found["p"] <= F.col("_n") - F.lit(1 + k)), found["x"])
            out.append(value.alias(f"{c}_lag_{k}"))
    return _own(full.select(*_keys(), "_halo", *out)).drop("_halo")


def baseline_deviation(df: DataFrame, columns: Sequence[str], first_cycles: int = 5) -> DataFrame:
    """|x - baseline|, the baseline being the unit's mean at cycles <= first cycle + (first_cycles - 1).

    The early readings are a few per unit, so their aggregate is tiny; it is
    looked up by unit and cycle block, which spreads a long unit over tasks.
    """
    if "_blk" not in df.columns:
        df = df.withColumn("_blk", sg.block_of(F.col(spec.CYCLE)))
    lo = sg.unit_bounds(df.select(*sg.with_block(df, *_keys(), *columns)))
    early = lo.filter(F.col(spec.CYCLE) <= F.col("_lo") + F.lit(first_cycles - 1))
    base = early.groupBy(spec.UNIT).agg(*[F.avg(c).alias(f"_b_{c}") for c in columns])
    blocks = lo.select(spec.UNIT, "_blk").distinct().join(base, spec.UNIT)
    joined = lo.join(blocks, [spec.UNIT, "_blk"], "left")
    return joined.select(*_keys(), *[F.abs(F.col(c) - F.col(f"_b_{c}")).alias(f"{c}_dev_from_init")
                                     for c in columns])


def trend_slopes(df: DataFrame, columns: Sequence[str], window: int = 10) -> DataFrame:
    """Least-squares slope of the last ``window`` rows against row position; 0 below two values."""
    frame = sg.seg_window().rowsBetween(-(window - 1), 0)
    pos = F.col("_p").cast("double")
    out = [F.coalesce(F.regr_slope(F.col(c), pos).over(frame), F.lit(0.0)).alias(f"{c}_trend_slope_{window}")
           for c in columns]
    return _own(_framed(df, window - 1).select(*_keys(), "_halo", *out)).drop("_halo")


def expanding_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Running mean and sample std from the unit's first row to the current one.

    Each segment keeps Spark's running mean and variance; the count, mean and
    squared deviations of all earlier segments come from a one-row-per-segment
    table and are merged with the pairwise update of Chan et al., so a long
    unit never sits in one task and a constant series keeps a std of exactly 0.
    """
    framed = _framed(df, 0)
    run = sg.seg_window().rowsBetween(Window.unboundedPreceding, 0)
    running = framed.join(earlier_totals(framed, columns), [spec.UNIT, "_seg"], "inner").withColumns(
        {f"_{name}_{c}": f(c).over(run) for c in columns for name, f in (("n1", F.count), ("mean1", F.avg), ("var1", F.var_pop))})
    out = []
    for c in columns:
        mean, std = merged_totals(c, *[F.col(f"_{name}_{c}") for name in ("n1", "mean1", "var1")])
        out += [mean.alias(f"{c}_engine_cumean"), std.alias(f"{c}_engine_custd")]
    return running.select(*_keys(), *out)


def earlier_totals(framed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per segment: count, mean and squared deviations of all earlier segments of its unit."""
    seg_tot = framed.groupBy(spec.UNIT, "_seg").agg(
        *[F.count(c).alias(f"_k_{c}") for c in columns], *[F.avg(c).alias(f"_m_{c}") for c in columns],
        *[(F.coalesce(F.var_pop(c), F.lit(0.0)) * F.count(c)).alias(f"_q_{c}") for c in columns])
    by_seg = Window.partitionBy(spec.UNIT).orderBy("_seg")
    whole = by_seg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_seg.rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for c in columns:
        ref = F.coalesce(F.first(f"_m_{c}", ignorenulls=True).over(whole), F.lit(0.0))
        dev = F.coalesce(F.col(f"_m_{c}") - ref, F.lit(0.0))
        n0 = F.coalesce(F.sum(f"_k_{c}").over(before), F.lit(0))
        s0 = F.coalesce(F.sum(F.col(f"_k_{c}") * dev).over(before), F.lit(0.0))
        q0 = F.coalesce(F.sum(F.col(f"_q_{c}") + F.col(f"_k_{c}") * dev * dev).over(before), F.lit(0.0))
        carried += [n0.alias(f"_n0_{c}"), F.when(n0 > 0, ref + s0 / n0).alias(f"_mean0_{c}"),
                    F.when(n0 > 0, F.greatest(q0 - s0 * s0 / n0, F.lit(0.0))).alias(f"_m20_{c}")]
    return seg_tot.select(spec.UNIT, "_seg", *carried)


def merged_totals(c: str, n1: Column, mean1: Column, var1: Column) -> tuple[Column, Column]:
    """Mean and sample std over the earlier segments' totals and a segment's own count, mean and variance so far."""
    n0, m20 = F.coalesce(F.col(f"_n0_{c}"), F.lit(0)), F.coalesce(F.col(f"_m20_{c}"), F.lit(0.0))
    n = n0 + n1
    delta = F.coalesce(mean1 - F.col(f"_mean0_{c}"), F.lit(0.0))
    mean = F.when(n0 == 0, mean1).otherwise(F.col(f"_mean0_{c}") + delta * n1 / n)
    m2 = m20 + F.coalesce(var1, F.lit(0.0)) * n1 + F.when(n0 > 0, delta * delta * n0 * n1 / n).otherwise(F.lit(0.0))
    return mean, F.when(n >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - F.lit(1)))).otherwise(F.lit(0.0))


def unit_percentile_rank(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Average rank of the value among the unit's non-null values (ties share the mean rank), over n.

    Ranks come from counts of distinct values, not from sorting a unit: the
    readings are unpivoted, counted per (unit, sensor, value) with a partial
    aggregate, the much smaller table of distinct values gets running counts,
    and each reading looks its value up again.  A value held by c readings
    with ``le`` readings at or below it has average rank ``le - (c - 1)/2``.
    """
    cells = df.select(*_keys(), F.explode(F.array(*[
        F.struct(F.lit(c).alias("sensor"), F.col(c).cast("double").alias("x")) for c in columns])).alias("_v"))
    cells = cells.select(*_keys(), "_v.sensor", "_v.x")
    values = cells.filter(F.col("x").isNotNull()).groupBy(spec.UNIT, "sensor", "x").agg(F.count("*").alias("_c"))
    per_sensor = Window.partitionBy(spec.UNIT, "sensor")
    upto = per_sensor.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranks = values.select(spec.UNIT, "sensor", "x", (
        (F.sum("_c").over(upto) - (F.col("_c") - F.lit(1)) / F.lit(2.0)) / F.sum("_c").over(per_sensor)
    ).alias("_r"))
    looked_up = cells.join(ranks, [spec.UNIT, "sensor", "x"], "left")
    return looked_up.groupBy(spec.UNIT, spec.CYCLE).agg(*[
        F.max(F.when(F.col("sensor") == c, F.col("_r"))).alias(f"{c}_engine_rank") for c in columns])


def cycle_features(df: DataFrame) -> DataFrame:
    """Life-stage features from the cycle and the unit's last cycle (they look ahead)."""
    base = sg.unit_bounds(df.select(*sg.with_block(df, *_keys())))
    return base.select(*_keys(), *[v.alias(name) for name, v in cycle_columns().items()])


def cycle_columns() -> dict[str, Column]:
    """The life-stage features of rows that know their unit's last cycle (``_hi``)."""
    hi = F.when(F.col("_hi") == 0, F.lit(1)).otherwise(F.col("_hi")).cast("double")
    cycle = F.col(spec.CYCLE).cast("double")
    norm = cycle / hi
    stage = (F.when(norm <= 0.25, 0).when(norm <= 0.5, 1).when(norm <= 0.75, 2).otherwise(3))
    return {"cycle_norm": norm, "remaining_life_frac": F.lit(1.0) - norm,
            "cycle_squared": (F.col(spec.CYCLE) * F.col(spec.CYCLE)).cast("long"), "cycle_log": F.log1p(cycle),
            "cycle_bin_encoded": stage.cast("int"),
            "late_life_flag": F.when(cycle >= F.lit(0.7) * hi, 1).otherwise(0).cast("int")}


def life_percent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every reading against its percentage of the unit's life (cycle / last cycle * 100)."""
    base = sg.unit_bounds(df.select(*sg.with_block(df, *_keys(), *columns)))
    pct = F.col(spec.CYCLE).cast("double") / F.col("_hi").cast("double") * F.lit(100.0)
    return base.select(*_keys(), pct.alias("life_pct"), *[F.col(c) for c in columns])


# Positions per block of the moving-average computation.  A block must be
# longer than the span where weights vanish in double precision (b^n < 1e-17:
# 97 rows at span 5, 392 at span 20), and short enough that 1/b^n stays finite.
EMA_BLOCK = 512


def exponential_moving_averages(df: DataFrame, columns: Sequence[str],
                                spans: Sequence[int] = (5, 10, 20), block: int = EMA_BLOCK) -> DataFrame:
    """Weight-normalised exponential averages over each unit's whole history.

    ``ema_t = sum b^(t-j) x_j / sum b^(t-j)`` over non-null x_j at positions
    j <= t, with ``b = 1 - 2/(span + 1)``; a null still ages older values.

    Computed natively, without a per-unit Python loop: positions are cut into
    blocks of ``block`` rows.  Inside a block, a running sum of ``b^-(offset) x``
    rescaled by ``b^offset`` gives the block's own part; the previous block's
    closing sums, joined from a one-row-per-block table, add the rest.  Blocks
    further back weigh less than ``b^block``, below double precision, unless all
    values since are null: then the last average known is carried on, since
    ageing scales both sums alike.
    """
    for s in spans:
        b = 1.0 - 2.0 / (s + 1.0)
        if b ** (-(block - 1)) > 1e250 or b ** block > 1e-17:
            raise ValueError(f"block size {block} does not suit span {s}")
    pos = sg.positions(df)
    pos = pos.withColumn("_blk", F.floor(F.col("_p") / F.lit(block)).cast("long"))
    rates = {s: 1.0 - 2.0 / (s + 1.0) for s in spans}

    def weighted(rows: DataFrame) -> DataFrame:
        """Per-span weights depend only on the offset in the block: compute them once per row, after any shuffle."""
        rows = rows.withColumn("_off", (F.col("_p") - F.col("_blk") * F.lit(block)).cast("double"))
        return rows.withColumns({f"_w{s}": F.pow(F.lit(1.0 / b), F.col("_off")) for s, b in rates.items()})

    terms = {}
    for c in columns:
        present = F.col(c).isNotNull()
        for s in spans:
            w = F.col(f"_w{s}")
            terms[f"_n_{c}_{s}"] = F.sum(F.when(present, w * F.col(c)).otherwise(F.lit(0.0)))
            terms[f"_d_{c}_{s}"] = F.sum(F.when(present, w).otherwise(F.lit(0.0)))
    in_block = Window.partitionBy(spec.UNIT, "_blk").orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    local = weighted(sg.spread(pos, spec.UNIT, "_blk")).select(
        *_keys(), "_blk", "_off", *[v.over(in_block).alias(n) for n, v in terms.items()])
    so_far = Window.partitionBy(spec.UNIT).orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    known = [F.last(F.when(F.col(f"_d_{c}_{s}") > 0, F.col(f"_n_{c}_{s}") / F.col(f"_d_{c}_{s}")), ignorenulls=True)
             .over(so_far).alias(f"_known_{c}_{s}") for c in columns for s in spans]
    # Summed where the readings already are, so they are sent to their blocks only once.  Only full blocks have a next one.
    totals = weighted(pos).groupBy(spec.UNIT, "_blk").agg(F.count("*").alias("_rows"), *[v.alias(n) for n, v in terms.items()])
    closing = totals.filter(F.col("_rows") == F.lit(block)).select(
        spec.UNIT, (F.col("_blk") + 1).alias("_blk"), *[F.col(n).alias(f"_prev{n}") for n in terms], *known)
    full = local.join(closing, [spec.UNIT, "_blk"], "left")
    full = full.withColumns({f"_h{s}": F.pow(F.lit(b), F.col("_off")) for s, b in rates.items()})
    full = full.withColumns({f"_b{s}": F.pow(F.lit(b), F.col("_off") + F.lit(float(block))) for s, b in rates.items()})
    out = []
    for c in columns:
        for s in spans:
            here, back = F.col(f"_h{s}"), F.col(f"_b{s}")
            num = here * F.col(f"_n_{c}_{s}") + back * F.coalesce(F.col(f"_prev_n_{c}_{s}"), F.lit(0.0))
            den = here * F.col(f"_d_{c}_{s}") + back * F.coalesce(F.col(f"_prev_d_{c}_{s}"), F.lit(0.0))
            out.append(F.when(den > 0, num / den).otherwise(F.col(f"_known_{c}_{s}")).alias(f"{c}_ema_{s}"))
    return full.select(*_keys(), *out)
