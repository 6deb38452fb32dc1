"""Text ingestion against a plain-Python parser of the same rules."""

import math
import os
import re

import pandas as pd

from fleetspark.sources import raw_text

NUMBER = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _whole(t):
    return bool(NUMBER.match(t)) and float(t) == math.floor(float(t))


def brute_readings(lines: pd.DataFrame):
    out = {}
    for r in lines.sort_values(["file_name", "line_no"]).itertuples():
        if not (r.file_name.startswith("train_") or r.file_name.startswith("test_")):
            continue
        text = r.line.strip()
        if text == "" or text.startswith("#"):
            continue
        toks = text.split()
        low = [t.lower() for t in toks]
        if len(toks) != 26 or not all(NUMBER.match(t) or t in ("nan", "n/a") for t in low):
            continue
        if not (_whole(toks[0]) and _whole(toks[1])):
            continue
        key = (r.file_name, int(float(toks[0])), int(float(toks[1])))
        vals = [None if t in ("nan", "n/a") else float(t) for t in low[2:]]
        out.setdefault(key, vals)
    return out


def test_readings_match_plain_parser(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "raw_lines.parquet")
    lines = spark.read.parquet(path)
    good, bad, counts = raw_text.parse_readings(lines)
    want = brute_readings(lines.toPandas())
    got = {(r["file_name"], r["unit_no"], r["cycle"]): [r[c] for c in good.columns[4:]] for r in good.collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert all((a is None and b is None) or (a is not None and b is not None and math.isclose(a, b))
                   for a, b in zip(got[k], v)), k
    c = counts.agg({"good_lines": "sum", "bad_lines": "sum", "skipped_lines": "sum"}).first()
    assert sum(c) == lines.filter("file_name like 'train_%' or file_name like 'test_%'").count()
    assert bad.filter("reason is null").count() == 0


def test_made_up_lines(spark):
    # Made-up upload lines covering blanks, headers, tabs, exponents, null tokens and bad fields.
    good_line = "1 2 " + " ".join(["1.5"] * 23) + " 2.5e1"
    rows = [("test_B00009.txt", 1, "# header"), ("test_B00009.txt", 2, "  \t "),
            ("test_B00009.txt", 3, good_line + " \r"), ("test_B00009.txt", 4, good_line.replace(" ", "\t")),
            ("test_B00009.txt", 5, good_line.replace("1.5", "NaN", 1)), ("test_B00009.txt", 6, good_line + " 9"),
            ("test_B00009.txt", 7, good_line.replace("1.5", "-", 1)), ("test_B00009.txt", 8, "x" * 3000),
            ("rul_B00009.txt", 1, "112 "), ("rul_B00009.txt", 2, ""), ("rul_B00009.txt", 3, "abc"),
            ("rul_B00009.txt", 4, "98")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    good, bad, counts = raw_text.parse_readings(lines)
    assert good.count() == 1
    assert good.first()["sensor_21"] == 25.0
    # Lines 3-5 are good and share one key; 6-8 are bad.
    assert bad.count() == 3
    c = counts.first()
    assert (c["good_lines"], c["skipped_lines"], c["bad_lines"]) == (3, 2, 3)
    labels, qbad = raw_text.parse_truth(lines)
    assert sorted((r["test_file"], r["unit_no"], r["rul"]) for r in labels.collect()) == [
        ("test_B00009.txt", 1, 112), ("test_B00009.txt", 3, 98)]
    assert qbad.first()["unit_no"] == 2


def test_block_numbering_equals_plain_ranks(spark):
    # Line numbers with gaps, spread over several files and many tiny blocks.
    rows = [("a.txt", n) for n in (1, 2, 3, 7, 8, 9, 10, 22, 23, 40)] + [("b.txt", n) for n in (5, 6, 100)] + [
        ("c.txt", 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long")
    got = {(r["file_name"], r["line_no"]): r["unit_no"] for r in raw_text.number_lines(lines, 3).collect()}
    want = {}
    for f in ("a.txt", "b.txt", "c.txt"):
        for k, n in enumerate(sorted(n for g, n in rows if g == f), start=1):
            want[(f, n)] = k
    assert got == want


def test_truth_labels_match_plain_parser(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "raw_lines.parquet"))
    pdf = lines.toPandas().drop_duplicates(["file_name", "line_no"])
    want = set()
    for f, g in pdf[pdf.file_name.str.match(r"^rul_B[0-9]+\.txt$")].groupby("file_name"):
        texts = [t.strip() for t in g.sort_values("line_no").line if t.strip() != ""]
        for k, t in enumerate(texts, start=1):
            if _whole(t):
                want.add((f.replace("rul_", "test_", 1), k, int(float(t))))
    labels, _ = raw_text.parse_truth(lines)
    got = {(r["test_file"], r["unit_no"], r["rul"]) for r in labels.collect()}
    assert got == want


def test_file_counts_match_plain_parser(spark, odd_dir):
    from fleetspark.plans import ingest

    pdf = spark.read.parquet(os.path.join(odd_dir, "raw_lines.parquet")).toPandas().drop_duplicates(
        ["file_name", "line_no"])
    want = {}
    for f, g in pdf.groupby("file_name"):
        texts = [t.strip() for t in g.line]
        if re.match(r"^rul_B[0-9]+\.txt$", f):
            good = sum(1 for t in texts if t and _whole(t))
            skipped = sum(1 for t in texts if not t)
            want[(f, "truth")] = (good, skipped, len(texts) - good - skipped)
        elif f.startswith("train_") or f.startswith("test_"):
            skipped = sum(1 for t in texts if not t or t.startswith("#"))
            good = sum(1 for t in texts if t and not t.startswith("#") and len(t.split()) == 26
                       and all(NUMBER.match(x) or x in ("nan", "n/a") for x in t.lower().split())
                       and _whole(t.split()[0]) and _whole(t.split()[1]))
            want[(f, "readings")] = (good, skipped, len(texts) - good - skipped)
    got = {(r["file_name"], r["kind"]): (r["good_lines"], r["skipped_lines"], r["bad_lines"])
           for r in ingest.ingest_file_counts(spark, odd_dir).collect()}
    assert got == want
