"""Corpus jobs against brute-force versions on small made-up texts with odd rows."""

import gzip
import hashlib
import io
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import (bpe, decontaminate, exact_dedup, line_dedup, quality, repeated_bytes,
                            token_counts, web_archives)

SCHEMA = "doc_id long, text string, runs string, score string, token_ids string, row long, key string"


def made_up_texts():
    """Invented prose with copies, near copies, shared passages, repeats, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage = "\n".join(text(30) for _ in range(5))
    base = text(200)
    near = [base.replace(base.split()[k], "changed", 1) for k in (3, 50, 120)]
    return [base, base, *near, base.replace(" ", "\n"), f"{text(60)}\n{passage}\n{text(40)}", f"{text(9)}\n{passage}",
            "to be " * 300, "To Be " * 300, *[text(n) for n in (1, 3, 5, 90, 400)], "one two", "One\ttwo", "", "", None,
            " \n ", "<|endoftext|> it's 1234  日本 \u0085x <|endoftext|>", "a\n\n\n\nb"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, *["x"] * 3, i, "k") for i, t in enumerate(made_up_texts())]
    rows += [(3, rows[3][1], None, None, None, None, None), (None, "no id at all", *[None] * 5)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_repeated_strings_match_brute_force(docs, pairs, empty):
    texts = [t.encode() for _, t in pairs]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = Counter()
    for (i, _), t in zip(pairs, texts):
        gone = {j for k in range(len(t) - 399) if seen[t[k:k + 400]] > 1 for j in range(k, k + 400)}
        want[i, len(t), bytes(b for j, b in enumerate(t) if j not in gone)] += 1
    got = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_window_hashes_settle_large_groups_alike(docs, monkeypatch):
    want = repeated_bytes.remove_repeated_bytes(docs).select("doc_id", F.sha2("kept", 256)).collect()
    monkeypatch.setattr(repeated_bytes, "MERGED_PASSAGES", 0)
    assert sorted(map(str, repeated_bytes.remove_repeated_bytes(docs).select("doc_id", F.sha2("kept", 256)).collect())) == \
        sorted(map(str, want))


def test_equal_texts_share_one_that_stays(docs, pairs, empty):
    rows = exact_dedup.equal_text_groups(docs, bucket_bytes=500).collect()
    reduced = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t)
    groups = Counter(reduced(t) for _, t in pairs)
    assert len(rows) == len(pairs) and sum(r.kept for r in rows) == len(groups)
    digests = {hashlib.sha256(k.encode()).hexdigest(): n for k, n in groups.items()}
    assert all(digests[r.text_sha256] == r.group_size for r in rows)
    assert exact_dedup.equal_text_groups(empty).count() == 0


def test_repeated_line_windows_go_except_the_first(docs, spark, empty):
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).filter("doc_id is not null").collect()}
    texts = made_up_texts()
    assert rows[6].text == texts[6] and rows[7].text == texts[7].split("\n")[0] and rows[7].n_removed == 5
    assert rows[22].text == texts[22] and rows[19].text is None
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_repeated_short_texts_go_except_the_first(spark):
    texts = ["one line", "one line", "two\nlines", " two\nlines ", "two", "one line\ntwo\nlines", "", "", "\n", "\n", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(line_dedup.remove_repeated_lines(docs).collect(), key=lambda r: r.doc_id)
    assert [r.text for r in rows] == ["one line", "", "two\nlines", "", *texts[4:]]
    assert [r.n_removed for r in rows] == [0, 1, 0, 2, *[0] * 7]


def test_leaks_survive_substitutions(spark, docs, empty):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omikron".split()
    changed = [*words[:4], "other", *words[5:9], "other", *words[10:]]
    texts = [(1, "intro " + " ".join(changed) + " end"), (2, " ".join(words[:6]) + " stops here"), (3, None)]
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "short")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert [tuple(r) for r in found] == [(1, 7, 1, 13)]
    assert decontaminate.find_leaks(empty, items).count() == decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_encoding_equals_the_library(docs, pairs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect():
        assert r.token_ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == tokenizer.decode(r.token_ids, skip_special_tokens=False) == (r.text or "")


def test_token_files_give_back_every_length(spark):
    lengths = [0, 1, 7, 0, 0, 25, 3]
    encoded = spark.createDataFrame([(i, list(range(n))) for i, n in enumerate(lengths)], "doc_id long, token_ids array<int>")
    places = token_counts.write_token_files(encoded.coalesce(2), 999)
    counts = token_counts.count_document_tokens(places, 999, block_tokens=4)
    assert {r.doc_id: r.n_tokens for r in places.join(counts, ["path", "ordinal"]).collect()} == dict(enumerate(lengths))


def test_archives_give_back_every_page(spark):
    pages = [(5, "u", "<p>é</p>"), (2, "v", "<p>é</p>"), (3, None, None), (9, "w", ""), (None, "x", "y"), (2, "v", "<p>é</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = web_archives.read_web_archives(web_archives.write_web_archives(df)).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows) == Counter([
        (5, "revisit", 2, 9), (2, "response", None, 9), (2, "response", None, 9), (3, "response", None, 0),
        (9, "revisit", 3, 0), (None, "response", None, 1)])


def test_wide_zip_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("a", b"x" * 50)
        z.writestr("b", gzip.compress(b"payload"))
    source = pa.BufferReader(out.getvalue())
    members = web_archives.zip_members(source)
    assert source.read_at(members["a"].size, members["a"].start) == b"x" * 50
    assert gzip.decompress(source.read_at(members["b"].size, members["b"].start)) == b"payload"


def test_quality_of_held_out_texts(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = quality.document_quality(spark, tables).filter("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
