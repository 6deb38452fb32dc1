"""Null-safe numeric helpers used by every job.

Spark compares NaN as larger than any number and ``least(NULL, 125)`` is 125,
so readings are made finite-or-null once, and clipping keeps nulls null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column | str) -> Column:
    """The value when it is a finite number, else null (NaN and +-infinity)."""
    c = F.col(c) if isinstance(c, str) else c
    bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c.cast("double"))


def finite_or_zero(c: Column | str) -> Column:
    """The value when finite, else 0.0 (null, NaN and both infinities)."""
    return F.coalesce(finite(c), F.lit(0.0))


def round_half_even(c: Column, places: int) -> Column:
    """Round a double half to even on its binary value, like NumPy's ``round``."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clip(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip into [lo, hi]; a null input stays null."""
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(out)
