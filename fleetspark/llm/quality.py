"""Score the quality of texts by their labelled neighbours in a latent-semantic space.

A text's terms are trigrams of character classes (letter case, digits, blanks,
each punctuation mark), hashed words, and words that repeat the one or two
before them.  Weighted term frequencies of a bounded sample of labelled texts
give the latent space (truncated singular value decomposition).  The sample's
vectors are small and fixed in size, so every task gets them; blocked matrix
products compare all documents with all of them exactly, and the nearest ones
vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.arrow_text import Words, flat_bytes, mix, slices
from fleetspark.sources.tables import read_table

#: The most labelled texts learned from; more are sampled by the hash of their id.
SAMPLE = 6000
DIMENSIONS = 64
NEIGHBOURS = 15
ACCEPTED = 0.7

_CLASS_TERMS, _WORD_TERMS = 1536, 510
TERMS = _CLASS_TERMS + _WORD_TERMS + 2


def _byte_classes() -> np.ndarray:
    """0 lower case and non-ASCII, 1 upper case, 2 digits, 3 control, then each other ASCII character."""
    classes = np.zeros(256, np.int32)
    classes[:32] = 3
    others = [b for b in range(32, 127) if not chr(b).isalnum()] + [10]
    classes[others] = 4 + np.arange(len(others))
    classes[[b for b in range(128) if chr(b).isupper()]] = 1
    classes[[b for b in range(128) if chr(b).isdigit()]] = 2
    return classes


def term_frequencies(column: pa.Array) -> np.ndarray:
    """A row per text: the square roots of its relative term frequencies, by kind of term."""
    data, offsets = flat_bytes(column)
    n, words = len(column), Words(data, offsets)
    classes = _byte_classes()[data]
    trigram = mix(((classes[:-2] * 64 + classes[1:-1]) * 64 + classes[2:]).astype(np.uint64)) % np.uint64(_CLASS_TERMS)
    text = np.repeat(np.arange(n), np.diff(offsets))
    inside = text[:-2] == text[2:]
    by_class = np.bincount(text[:-2][inside] * _CLASS_TERMS + trigram[inside].astype(np.int64), minlength=n * _CLASS_TERMS)
    owner, h = words.owners(), words.hashes
    by_word = np.bincount(owner * _WORD_TERMS + (h % np.uint64(_WORD_TERMS)).astype(np.int64), minlength=n * _WORD_TERMS)
    repeats = [np.bincount(owner[k:][(h[k:] == h[:-k]) & (owner[k:] == owner[:-k])], minlength=n) for k in (1, 2)]
    parts = [by_class.reshape(n, -1), by_word.reshape(n, -1), np.stack(repeats, 1)]
    totals = [np.diff(offsets), np.diff(words.bounds), np.diff(words.bounds)]
    return np.hstack([np.sqrt(p / np.maximum(t, 1)[:, None]) for p, t in zip(parts, totals)]).astype(np.float32)


@dataclass
class QualityModel:
    """Labelled vectors of unit length, the projection into their space, and their labels (0 to 1)."""

    weights: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, frequencies: np.ndarray) -> np.ndarray:
        latent = frequencies @ self.weights
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, frequencies: np.ndarray) -> np.ndarray:
        """The similarity-weighted mean label of the nearest neighbours; 1 where nothing was learned."""
        if not len(self.labels):
            return np.ones(len(frequencies))
        latent, k = self.project(frequencies), min(NEIGHBOURS, len(self.labels))
        out = np.empty(len(latent))
        for at in range(0, len(latent), 512):
            cosine = latent[at:at + 512] @ self.vectors.T
            near = np.argpartition(cosine, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 1e-6).astype(np.float64) ** 8
            out[at:at + 512] = (weight * self.labels[near]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def _latent_space(x: np.ndarray) -> np.ndarray:
    """Term weights times the leading right singular vectors, by subspace iteration."""
    weight = np.log((len(x) + 1) / ((x > 0).sum(0) + 1)) + 0.2
    x = x * weight.astype(np.float32)
    basis = np.random.default_rng(7).normal(size=(x.shape[1], DIMENSIONS + 16)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    _, _, turn = np.linalg.svd(x @ basis, full_matrices=False)
    return (weight[:, None] * (basis @ turn.T[:, :DIMENSIONS])).astype(np.float32)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from at most ``sample`` labelled texts; ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    Null labels are left out; several labels of one document count as their mean.
    """
    chosen = (labels.filter("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.avg("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = term_frequencies(part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"),
                                                  pa.array([r.tobytes() for r in rows], pa.binary())],
                                                 ["doc_id", "label", "terms"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(vectors, f"doc_id {kind}, label double, terms binary").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r.doc_id)
    if not rows:
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    x = np.frombuffer(b"".join(r.terms for r in rows), np.float16).reshape(len(rows), TERMS).astype(np.float32)
    model = QualityModel(_latent_space(x), np.zeros(0), np.array([r.label for r in rows]))
    model.vectors = model.project(x)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, from the text alone), replacing a column of that name.

    Null texts are scored as empty ones.
    """
    names = [c for c in docs.columns if c != "score"]
    # Plain arrays, as workers may have no copy of this library to load its classes from.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.vectors, model.labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = QualityModel(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], pa.array(
                    model.score(term_frequencies(part.column("text"))), pa.float64())], [*names, "score"])

    return docs.select(*names).mapInArrow(score, docs.select(*names).withColumn("score", F.lit(0.0)).schema)


def _held_out() -> Column:
    """A fixed quarter of the documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learned_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with their quality score, learned from the labels outside the held-out quarter."""
    labels = read_table(spark, tables_dir, "labels").filter(~_held_out())
    return score_quality(docs, fit_quality_model(read_table(spark, tables_dir, "documents"), labels))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, whether its label was held out, and the decision."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return learned_quality(spark, docs, tables_dir).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
