"""Statistical outlier flags per sensor: z-score and interquartile fences.

Fit is one global aggregate (fleet statistics, a few numbers per sensor that
come back as literals); apply is a narrow projection of the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark import spec
from fleetspark.operators.common import fitted_row


def zscore_flags(df: DataFrame, columns: Sequence[str] = spec.SIGNAL_SENSORS, threshold: float = 3.0) -> DataFrame:
    """``{c}_anomaly``: |x - mean| / std > threshold with whole-table statistics; false for nulls."""
    st = fitted_row(df.agg(*[F.avg(c).alias(f"{c}__m") for c in columns],
                           *[F.stddev_samp(c).alias(f"{c}__s") for c in columns]))
    out = []
    for c in columns:
        m, s = st[f"{c}__m"], st[f"{c}__s"]
        if s is None or s == 0 or m is None:
            flag = F.lit(False)
        else:
            flag = F.coalesce(F.abs(F.col(c) - F.lit(m)) / F.lit(s) > F.lit(threshold), F.lit(False))
        out.append(flag.alias(f"{c}_anomaly"))
    return df.select(spec.UNIT, spec.CYCLE, *out)


def iqr_fences(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None,
               k: float = 1.5) -> dict[str, tuple[float, float] | None]:
    """Lower and upper fences q1 - k*iqr and q3 + k*iqr per column.

    Exact quartiles interpolate linearly; with ``approx_accuracy`` they come
    from ``percentile_approx`` with a rank error of about 1/accuracy.
    """
    if approx_accuracy is None:
        aggs = [F.percentile(F.col(c), [0.25, 0.75]).alias(c) for c in columns]
    else:
        aggs = [F.percentile_approx(F.col(c), [0.25, 0.75], approx_accuracy).alias(c) for c in columns]
    q = fitted_row(df.agg(*aggs))
    fences = {}
    for c in columns:
        if q[c] is None or q[c][0] is None:
            fences[c] = None
            continue
        q1, q3 = float(q[c][0]), float(q[c][1])
        iqr = q3 - q1
        fences[c] = (q1 - k * iqr, q3 + k * iqr)
    return fences


def iqr_flags(df: DataFrame, columns: Sequence[str] = spec.SIGNAL_SENSORS,
              approx_accuracy: int | None = None) -> DataFrame:
    """``{c}_anomaly``: x strictly outside the interquartile fences; false for nulls."""
    fences = iqr_fences(df, columns, approx_accuracy)
    out = []
    for c in columns:
        f = fences[c]
        if f is None:
            flag = F.lit(False)
        else:
            flag = F.coalesce((F.col(c) < F.lit(f[0])) | (F.col(c) > F.lit(f[1])), F.lit(False))
        out.append(flag.alias(f"{c}_anomaly"))
    return df.select(spec.UNIT, spec.CYCLE, *out)
