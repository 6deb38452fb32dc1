"""Fleet-wide profile statistics of settings and sensors.

Each statistic family is one wide aggregate over the readings (one scan, a
map-side partial step, a tiny final merge); only the small result is reshaped
into one row per column.  Exact quartiles use Spark's ``percentile``, whose
state grows with the number of distinct values (sensor readings have a fixed
resolution); ``percentile_approx`` is the bounded-memory option.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.operators.common import attach_stats, fitted_row


def _stack(one_row: DataFrame, names: Sequence[str], fields: Sequence[str], key: str = "column_name") -> DataFrame:
    """Turn a one-row result with columns ``{name}__{field}`` into one row per name."""
    structs = [F.struct(F.lit(n).alias(key), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names]
    return one_row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def describe(df: DataFrame, columns: Sequence[str] = spec.MEASUREMENTS) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of every column."""
    aggs = []
    for c in columns:
        q = F.percentile(F.col(c), [0.25, 0.5, 0.75])
        aggs += [F.count(c).cast("long").alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).cast("double").alias(f"{c}__min"),
                 q.alias(f"{c}__q"), F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    long = _stack(wide, columns, ["count", "mean", "std", "min", "q", "max"])
    return long.select("column_name", "count", "mean", "std", "min",
                       F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def approx_quantiles(df: DataFrame, columns: Sequence[str] = spec.MEASUREMENTS,
                     accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quartiles (rank error about 1/accuracy of the count)."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).cast("long").alias(f"{c}__count"),
                 F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    long = _stack(df.agg(*aggs), columns, ["count", "q"])
    return long.select("column_name", "count", F.col("q")[0].cast("double").alias("p25"),
                       F.col("q")[1].cast("double").alias("p50"), F.col("q")[2].cast("double").alias("p75"))


def low_variance(df: DataFrame, columns: Sequence[str] = spec.MEASUREMENTS,
                 threshold: float = 1e-4) -> DataFrame:
    """Columns whose sample std is below ``threshold`` or undefined (fewer than two values)."""
    wide = df.agg(*[F.stddev_samp(c).alias(f"{c}__std") for c in columns])
    long = _stack(wide, columns, ["std"])
    return long.filter(F.col("std").isNull() | (F.col("std") < F.lit(threshold)))


def pairwise_sums(df: DataFrame, columns: Sequence[str]):
    """Pairwise-complete count, sums, sums of squares and cross sums of ``columns``.

    Each task reduces its rows to four k x k matrices with NumPy; Spark then
    adds the per-task matrices element-wise in a grouped aggregate.  Only the
    k x k totals reach the driver, whatever the row count.
    """
    import numpy as np

    from fleetspark.functions.kernels import pairwise_moments

    cols = list(columns)
    k = len(cols)
    centers_row = fitted_row(df.agg(*[F.avg(c).alias(c) for c in cols]))
    centers = [float(centers_row[c]) if centers_row[c] is not None else 0.0 for c in cols]
    schema = "n array<double>, s array<double>, ss array<double>, sab array<double>"
    partial = df.select(*cols).mapInPandas(
        lambda it: pairwise_moments(it, cols, centers), schema)
    cells = partial.select(F.posexplode(F.arrays_zip("n", "s", "ss", "sab")).alias("pos", "v"))
    totals = cells.groupBy("pos").agg(*[F.sum(f"v.{f}").alias(f) for f in ("n", "s", "ss", "sab")]).collect()
    mats = {f: np.zeros(k * k) for f in ("n", "s", "ss", "sab")}
    for r in totals:
        for f in mats:
            mats[f][r["pos"]] = r[f]
    return {f: m.reshape(k, k) for f, m in mats.items()}, centers


def correlation_matrix(df: DataFrame, columns: Sequence[str] = spec.SIGNAL_SENSORS) -> DataFrame:
    """Pearson r of every ordered pair over readings where both values are present.

    Means and standard deviations are those of exactly the rows where both
    are present.  r is null below two rows or when either side is constant.
    """
    import math

    cols = list(columns)
    m, centers = pairwise_sums(df, cols)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            n = m["n"][i, j]
            r = None
            if n >= 2:
                sa, sb = m["s"][i, j], m["s"][j, i]
                va = (m["ss"][i, j] - sa * sa / n) / (n - 1)
                vb = (m["ss"][j, i] - sb * sb / n) / (n - 1)
                tol_a = 1e-20 * max(1.0, centers[i] ** 2)
                tol_b = 1e-20 * max(1.0, centers[j] ** 2)
                if va > tol_a and vb > tol_b:
                    if i == j:
                        r = 1.0
                    else:
                        cov = (m["sab"][i, j] - sa * sb / n) / (n - 1)
                        r = float(max(-1.0, min(1.0, cov / math.sqrt(va * vb))))
            rows.append((a, b, None if r is None else float(r)))
    return df.sparkSession.createDataFrame(rows, "sensor_a string, sensor_b string, r double")


def target_correlation(df: DataFrame, target: str, columns: Sequence[str] = spec.SIGNAL_SENSORS) -> DataFrame:
    """Pearson r of each column with ``target`` over rows where the column is present, ranked ascending."""
    aggs = []
    for c in columns:
        t = F.when(F.col(c).isNotNull(), F.col(target).cast("double"))
        aggs += [F.covar_samp(F.col(c), t).alias(f"{c}__cov"), F.stddev_samp(c).alias(f"{c}__sa"),
                 F.stddev_samp(t).alias(f"{c}__sb")]
    wide = df.agg(*aggs)
    structs = []
    for c in columns:
        ok = (F.col(f"{c}__sa") > 0) & (F.col(f"{c}__sb") > 0)
        r = F.when(ok, F.least(F.greatest(F.try_divide(F.col(f"{c}__cov"), F.col(f"{c}__sa") * F.col(f"{c}__sb")),
                                          F.lit(-1.0)), F.lit(1.0)))
        structs.append(F.struct(F.lit(c).alias("sensor"), r.alias("r")))
    long = wide.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
    # One row per sensor: a handful of rows, so a global window is fine here.
    order = Window.orderBy(F.col("r").asc_nulls_last(), F.col("sensor"))
    return long.withColumn("rank", F.row_number().over(order).cast("int"))


def unit_summary(df: DataFrame) -> DataFrame:
    """Per unit: highest cycle, distinct readings and the fleet's mean lifespan."""
    per_unit = df.groupBy(spec.UNIT).agg(F.max(spec.CYCLE).cast("long").alias("total_cycles"),
                                         F.count("*").cast("long").alias("n_records"))
    fleet = per_unit.agg(F.avg("total_cycles").alias("avg_cycle"))
    return attach_stats(per_unit, fleet)


def histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``col`` between its min and max, empty bins included.

    A bin holds bin_lo <= x < bin_hi; the maximum falls in the last bin.
    """
    spark = values.sparkSession
    st = fitted_row(values.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi")))
    lo, hi = st["lo"], st["hi"]
    if lo is None:
        lo, hi = 0.0, 0.0
    width = (hi - lo) / bins if hi != lo else 1.0
    x = F.col(col).cast("double")
    guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    # Correct the float guess so the bin agrees with the bin_lo/bin_hi comparisons.
    edge_lo = F.lit(lo) + guess.cast("double") * F.lit(width)
    edge_hi = F.lit(lo) + (guess + 1).cast("double") * F.lit(width)
    b = F.when(x < edge_lo, guess - 1).when(x >= edge_hi, guess + 1).otherwise(guess)
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
    counts = values.filter(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count("*").cast("long").alias("units"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select("bin", (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("bin_lo"),
                         (F.lit(lo) + (F.col("bin") + 1).cast("double") * F.lit(width)).alias("bin_hi"))
    return (frame.join(counts, "bin", "left").select("bin", "bin_lo", "bin_hi",
                                                     F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"))
            .orderBy("bin"))


def cycle_bands(df: DataFrame, columns: Sequence[str] = spec.SIGNAL_SENSORS) -> DataFrame:
    """Fleet mean and sample std of each sensor at each cycle number, with 1- and 2-sigma bands.

    The aggregate runs by cycle over the wide rows; only the (much smaller)
    per-cycle result is unpivoted to one row per (cycle, sensor).
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).cast("long").alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std")]
    per_cycle = df.groupBy(spec.CYCLE).agg(*aggs)
    structs = [F.struct(F.lit(c).alias("sensor"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__std").alias("std")) for c in columns]
    long = per_cycle.select(spec.CYCLE, F.explode(F.array(*structs)).alias("_s")).select(spec.CYCLE, "_s.*")
    long = long.filter(F.col("n") > 0)
    m, s = F.col("mean"), F.col("std")
    return long.select(spec.CYCLE, "sensor", "n", "mean", "std", (m - s).alias("lo1"), (m + s).alias("hi1"),
                       (m - F.lit(2.0) * s).alias("lo2"), (m + F.lit(2.0) * s).alias("hi2"))


HEALTH_STATES = (("Critical", 0, 30), ("Warning", 30, 60), ("Fair", 60, 90), ("Healthy", 90, 125))


def health_state(rul: Column) -> Column:
    """State of a capped remaining life: Critical [0, 30], then (30, 60], (60, 90], (90, 125]."""
    return (F.when((rul >= 0) & (rul <= 30), "Critical").when((rul > 30) & (rul <= 60), "Warning")
            .when((rul > 60) & (rul <= 90), "Fair").when((rul > 90) & (rul <= 125), "Healthy"))


def states_frame(spark: SparkSession, names: Sequence[str], col: str) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{col} string, _order int")


def health_state_counts(labelled: DataFrame) -> DataFrame:
    """Readings and units per health state; a unit counts by its reading at its highest cycle."""
    st = labelled.withColumn("state", health_state(F.col("rul")))
    readings = st.groupBy("state").agg(F.count("*").cast("long").alias("readings"))
    units = (st.groupBy(spec.UNIT).agg(F.max_by("state", spec.CYCLE).alias("state"))
             .groupBy("state").agg(F.count("*").cast("long").alias("units")))
    frame = states_frame(labelled.sparkSession, [s[0] for s in HEALTH_STATES], "state")
    return (frame.join(readings, "state", "left").join(units, "state", "left")
            .select("state", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("units"), "_order")
            .orderBy("_order").drop("_order"))


def box_stats(df: DataFrame, columns: Sequence[str] = spec.SIGNAL_SENSORS) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each min-max scaled column.

    Three passes, each a global aggregate: the ranges, the quartiles of the
    scaled values, then whiskers and outliers against the fences.
    """
    rng = fitted_row(df.agg(*[F.min(c).alias(f"{c}__lo") for c in columns],
                            *[F.max(c).alias(f"{c}__hi") for c in columns]))

    def scaled(c):
        lo, hi = rng[f"{c}__lo"], rng[f"{c}__hi"]
        if lo is None:
            return F.lit(None).cast("double")
        div = (hi - lo) if hi != lo else 1.0
        return (F.col(c) - F.lit(lo)) / F.lit(div)

    sc = df.select(*[scaled(c).alias(c) for c in columns])
    q = fitted_row(sc.agg(*[F.percentile(F.col(c), [0.25, 0.5, 0.75]).alias(c) for c in columns]))
    aggs = []
    for c in columns:
        qs = q[c]
        if qs is None:
            aggs += [F.lit(None).cast("double").alias(f"{c}__wlo"), F.lit(None).cast("double").alias(f"{c}__whi"),
                     F.lit(0).cast("long").alias(f"{c}__out")]
            continue
        iqr = qs[2] - qs[0]
        lo_f, hi_f = qs[0] - 1.5 * iqr, qs[2] + 1.5 * iqr
        x = F.col(c)
        aggs += [F.min(F.when(x >= F.lit(lo_f), x)).alias(f"{c}__wlo"),
                 F.max(F.when(x <= F.lit(hi_f), x)).alias(f"{c}__whi"),
                 F.count_if((x < F.lit(lo_f)) | (x > F.lit(hi_f))).cast("long").alias(f"{c}__out")]
    wide = sc.agg(*aggs)
    structs = []
    for c in columns:
        qs = q[c] or [None, None, None]
        lit = [F.lit(v).cast("double") for v in qs]
        iqr = (F.lit(qs[2] - qs[0]) if qs[0] is not None else F.lit(None)).cast("double")
        structs.append(F.struct(F.lit(c).alias("sensor"), lit[0].alias("q1"), lit[1].alias("median"),
                                lit[2].alias("q3"), iqr.alias("iqr"), F.col(f"{c}__wlo").alias("whisker_lo"),
                                F.col(f"{c}__whi").alias("whisker_hi"), F.col(f"{c}__out").alias("outliers")))
    return wide.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")
