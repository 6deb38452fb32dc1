"""Byte-level BPE encoding and decoding of a corpus through a distinct-word table.

BPE never merges across words, so a word always gets the same ids.  Tasks split
their texts into words, give each distinct word one slot in a table, encode the
table's new words once, and join the ids back to the texts by position.
Decoding joins ids with the vocabulary's pieces, a table as small as the
vocabulary.  The word table belongs to one task and is emptied at a fixed size:
the number of different words grows with the corpus without end, so no table of
all words is sent to every task.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.arrow_text import flat_bytes, ragged_take, slices
from fleetspark.sources.tables import read_table

#: How byte-level BPE cuts text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters whose classes are the same in all Unicode versions in use; other texts take the tokenizer's own splitter.
STABLE = "[\x00-ͯΑ-Ρα-ωА-я‐-‧€]*"
TABLE_WORDS = 400_000


class WordTable:
    """Distinct words and their ids; texts come back as ids through the slots of their words."""

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.word = regex.compile(WORD)
        self.stable = regex.compile(STABLE)
        self.clear()

    def clear(self) -> None:
        self.slots = defaultdict(count().__next__)
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _split(self, text: str) -> list[str]:
        if self.stable.fullmatch(text):
            return self.word.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def words(self, text: str) -> list[str]:
        """The words of a text; strings of special tokens are words of their own."""
        if self.special is None or not self.special.search(text):
            return self._split(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) if part for w in ([part] if i % 2 else self._split(part))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of each text."""
        if len(self.slots) > TABLE_WORDS:
            self.clear()
        slots, ends = [], [0]
        for text in texts:
            slots += map(self.slots.__getitem__, self.words(text or ""))
            ends.append(len(slots))
        new = list(self.slots)[len(self.lengths):]
        if new:
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, encoded), np.int64, len(encoded))])
            self.ids = np.concatenate([self.ids, np.fromiter((i for e in encoded for i in e), np.int32)])
        starts = np.cumsum(self.lengths) - self.lengths
        slots = np.array(slots, np.int64)
        lengths = self.lengths[slots]
        offsets = np.concatenate([[0], np.cumsum(lengths)])[ends]
        return self.ids[ragged_take(starts[slots], lengths)], offsets


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = batch.schema.names
    return pa.RecordBatch.from_arrays([*[batch.column(n) for n in names if n != name], values],
                                      [*[n for n in names if n != name], name])


def _schema_with(df: DataFrame, name: str, kind: str):
    return df.drop(name).withColumn(name, F.lit(None).cast(kind)).schema


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int): the ids of the whole ``text``, no special tokens added.

    Equal to encoding each text with the tokenizers library, which turns the
    strings of special tokens into those tokens.  Null and empty texts get an
    empty array.  An existing ``token_ids`` column is replaced.  The file must
    be readable at the same path on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        table = WordTable(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = table.encode(part.column("text").to_pylist())
                yield _with_column(part, "token_ids", pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())))

    return docs.mapInArrow(encode, _schema_with(docs, "token_ids", "array<int>"))


def piece_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes behind every id.  Vocabulary strings write each byte as one printable character:
    printable Latin-1 bytes as themselves, the others as the characters from U+0100 on, in order."""
    from tokenizers import Tokenizer

    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return pieces


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded`` (string): the text behind ``token_ids``, special tokens included.

    Bytes that form no valid UTF-8 become U+FFFD.  A null or empty array gives
    an empty text; an id outside the vocabulary is an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_bytes(tokenizer_file)
        lengths = np.array([len(p) for p in pieces])
        starts, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(pieces), np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                column = part.column("token_ids")
                ids = column.flatten().to_numpy(zero_copy_only=False)
                sizes = np.array([len(x) if x.is_valid else 0 for x in column], np.int64)
                taken = lengths[ids]
                ends = np.concatenate([[0], np.cumsum(taken)])[np.concatenate([[0], np.cumsum(sizes)])]
                text = data[ragged_take(starts[ids], taken)].tobytes()
                yield _with_column(part, "decoded", pa.array(
                    [text[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string()))

    return encoded.mapInArrow(decode, _schema_with(encoded, "decoded", "string"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and decoded text.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_documents(encode_documents(docs, path).drop("text"), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
