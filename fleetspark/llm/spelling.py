"""Group the spelling variants of a corpus by rotated words.

Every word gets an end mark and is rotated to start behind each of its
characters in turn.  The rotation that ends in a character holds everything
around it, so its other characters are a prefix shared by

- all words with a different character in that place, and
- the word without the character, whose own full rotation is that prefix.

Rotations are dealt to tasks by ranges of these prefixes and sorted there; each
run of equal prefixes holds at most one word for every letter, however common
the words are.  Neighbours are counted and ranked from the run as a whole, never
as pairs, so the work grows with the letters of the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.storage import written
from fleetspark.sources.tables import read_table

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "$"
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A variant's standard form is at least this many times as frequent.
FORM_RATIO = 5
#: One in this many different words of a document loses a character.
TYPO_RATE = 199


def word_counts(docs: DataFrame, typo_rate: int | None = None) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs, with A-Z lower-cased.

    With ``typo_rate``, words whose checksum with the document's id is a
    multiple of it lose one character first; that plants known variants.
    A null id counts as an empty one; null texts have no words.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    if typo_rate:
        h = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "word"))
        at = (h % F.length("word")).cast("int")
        shortened = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(h % typo_rate == 0, shortened).otherwise(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """Every word under the prefixes it shares with its neighbours.

    ``role`` tells how it can meet the word without the skipped character:
    ``shorter`` is that word itself, ``longer`` holds the character.  Taking any
    of several equal characters in a row gives the same shorter word, so only
    the first of them is marked ``longer``; the others only meet ``other`` words
    of their own length.
    """
    marked = F.concat("word", F.lit(END))
    behind = lambda i: F.concat(F.substring(marked, i + 1, F.length(marked)), F.substring(marked, F.lit(1), i - 1))
    repeats = lambda i: (i > 1) & (F.substring("word", i, F.lit(1)) == F.substring("word", i - 1, F.lit(1)))
    skipped = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.struct(
        behind(i).alias("prefix"), F.when(repeats(i), "other").otherwise("longer").alias("role")))
    whole = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.struct(
        F.concat(F.substring(marked, i + 1, F.length(marked)), F.substring(marked, F.lit(1), i)).alias("prefix"),
        F.lit("shorter").alias("role")))
    return words.select("word", "n", F.inline(F.concat(skipped, whole)))


def _neighbours_in_run(run: Column, me: Column) -> Column:
    """The other words of a run that are one edit away from ``me``."""
    meets = lambda x: ((x["role"] != "shorter") & (me["role"] != "shorter")
                       | (x["role"] == "longer") | (me["role"] == "longer"))
    return F.filter(run, lambda x: (x["word"] != me["word"]) & meets(x))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` and ``best`` (a struct of ``n`` and ``word``) for each distinct word.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced
    character; ``best`` is the most frequent of them, the first in code-point
    order among equals, and null where there is none.
    """
    rotated = _rotations(words).repartitionByRange("prefix").sortWithinPartitions("prefix")
    runs = rotated.groupBy("prefix").agg(F.collect_list(F.struct("word", "n", "role")).alias("run")).filter(F.size("run") > 1)
    seen = runs.select("run", F.explode("run").alias("me"))
    near = _neighbours_in_run(F.col("run"), F.col("me"))
    # The largest count wins, then the smallest word: both are smallest with the count negated.
    first = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("n"), x["word"].alias("word"))))
    found = (seen.select(F.col("me.word").alias("word"), near.alias("near")).filter(F.size("near") > 0)
             .groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(first).alias("best")))
    return words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best").isNotNull(), F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word"))).alias("best"))


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each row of distinct ``word`` with count ``n``.

    ``form`` is the most frequent word one edit away if it is at least ``ratio``
    times as frequent, else null; ``root`` is where following the forms ends.
    Other columns are ignored.
    """
    near = near_words(words.select("word", "n"))
    is_form = F.col("best.n") >= ratio * F.col("n")
    formed = written(near.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", "n_near",
                                 F.when(is_form, F.col("best.n")).alias("form_n")), "word-forms")
    # Counts grow along the forms, so there are no circles; every round doubles the steps taken.
    steps = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    moved = not steps.isEmpty()
    while moved:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "word-roots")
        moved = not steps.filter("moved").isEmpty()
        steps = steps.select("word", "root")
    return formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                     "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequent longer words of all documents, with planted typos, grouped under their standard forms."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = word_counts(docs, TYPO_RATE).filter((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT))
    return spelling_variants(written(counts, "frequent-words"))
