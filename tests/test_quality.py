"""Validation report: counts, warnings only for dirty cells, failure for empty tables or missing columns."""

import pytest

from fleetspark import spec
from fleetspark.plans import quality


def _table(spark, rows, drop=()):
    cols = [c for c in spec.REQUIRED_COLUMNS if c not in drop]
    schema = ", ".join(f"{c} {'long' if c in spec.KEYS else 'double'}" for c in cols)
    return spark.createDataFrame([tuple(r[i] for i, c in enumerate(spec.REQUIRED_COLUMNS) if c not in drop)
                                  for r in rows], schema)


def _row(unit, cycle, value):
    return (unit, cycle, *([value] * len(spec.MEASUREMENTS)))


def test_counts_and_pass(spark):
    rows = [_row(1, 1, 1.0), _row(1, 1, 1.0), _row(1, 2, float("nan")), _row(2, 1, float("inf")), _row(2, 2, None)]
    r = quality.quality_row(_table(spark, rows), "t").first()
    n = len(spec.MEASUREMENTS)
    assert (r["row_count"], r["unit_count"], r["duplicate_keys"]) == (5, 2, 1)
    assert (r["null_cells"], r["infinite_cells"], r["passed"]) == (2 * n, n, True)
    quality.enforce(quality.quality_row(_table(spark, rows), "t"))


def test_empty_or_missing_column_fails(spark):
    empty = quality.quality_row(_table(spark, []), "empty")
    assert empty.first()["passed"] is False
    missing = quality.quality_row(_table(spark, [_row(1, 1, 1.0)], drop=("sensor_7",)), "missing")
    assert missing.first()["passed"] is False
    with pytest.raises(quality.TableValidationError):
        quality.enforce(missing)
