"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run``
writes it as Parquet under the shared checkpoint root and the next stage reads
it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import bpe, decontaminate, line_dedup, quality, shingle_join
from fleetspark.llm.storage import written
from fleetspark.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose text scores below the accepted quality."""
    scored = quality.learned_quality(spark, docs, tables_dir)
    return scored.filter(F.col("score") >= quality.ACCEPTED).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later occurrences of repeated three-line passages; documents left without text go, ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_repeated_lines(docs).filter(F.length(F.trim("text")) > 0)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of fully repeated rows."""
    groups = shingle_join.near_duplicate_groups(docs)
    dropped = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    rows = docs.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return rows.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.remove_leaking_documents(docs, read_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, by the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), tokenizer)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
