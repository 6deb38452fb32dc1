"""Small hand-made tables with known answers."""

import pytest

from fleetspark import spec
from fleetspark.plans.quality import quality_row
from fleetspark.sources.raw_text import parse_readings


def test_infinite_cells_count_beside_missing_ones(spark):
    width = len(spec.MEASUREMENTS)
    rows = [(1, 1, float("inf"), None, *[0.0] * (width - 2)), (1, 2, float("-inf"), float("inf"), *[0.0] * (width - 2))]
    schema = "engine_id long, cycle long, " + ", ".join(f"{c} double" for c in spec.MEASUREMENTS)
    row = quality_row(spark.createDataFrame(rows, schema), "made up").first()
    assert (row.infinite_cells, row.null_cells) == (3, 1)


def test_rejected_lines_stay_whole(spark):
    # A made-up line of junk, as uploads hold them.
    junk = "x" * 5000
    lines = spark.createDataFrame([("train_B00001.txt", 1, junk, None)],
                                  "file_name string, line_no long, line string, uploaded_at timestamp")
    assert [r.line for r in parse_readings(lines)[1].collect()] == [junk]
