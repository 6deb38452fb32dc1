"""Groups of similar documents, spelling variants and the conversation trie against brute-force versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetspark.llm import chosen_path, prefix_trie, spelling

LOWER = str.maketrans(spelling.UPPER, spelling.LOWER)


def groups_by_brute_force(pairs):
    """Expected rows of similar_document_groups for (doc_id, text) pairs."""
    def shingles(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
        return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}

    sets, part = [shingles(t) for _, t in pairs], list(range(len(pairs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and part[i] != part[j] and 100 * len(a & b) >= 85 * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    lowest = {p: min((d for (d, _), q in zip(pairs, part) if q == p and d is not None), default=None) for p in part}
    return Counter((d, len(s), lowest[p], d == lowest[p]) for (d, _), s, p in zip(pairs, sets, part))


def changed(words, n, rng):
    words = list(words)
    for k in rng.sample(range(len(words)), n):
        words[k] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def near_texts():
    """Invented texts: near copies of two originals around the threshold, exact copies, short and empty ones."""
    rng = random.Random(3)
    texts = []
    for size, copies in ((150, 60), (400, 40)):
        original = [f"w{rng.randrange(3000)}" for _ in range(size)]
        texts += [changed(original, rng.randrange(size // 25), rng) for _ in range(copies)]
    texts += [texts[3].upper(), texts[3], texts[3].replace(" ", "\n"), "one two", "One\ttwo", "one", "", "", None, " \n ",
              " ".join(f"long{k % 70000}" for k in range(90000))]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return [*rows, (7, texts[7]), (None, texts[60]), (None, "nobody else says this")]


@pytest.mark.parametrize("node_documents", [500, 8], ids=["small nodes", "large nodes"])
def test_similar_documents_match_brute_force(spark, near_texts, monkeypatch, node_documents):
    monkeypatch.setattr(chosen_path, "NODE_DOCUMENTS", node_documents)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in near_texts], "doc_id long, text string, row string, node long")
    assert Counter(map(tuple, chosen_path.similar_document_groups(docs.repartition(3)).collect())) == groups_by_brute_force(near_texts)


def test_no_documents_give_no_groups(spark):
    assert chosen_path.similar_document_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def variants_by_brute_force(counts, ratio):
    near = defaultdict(set)
    for a in counts:
        for i in range(len(a)):
            if a[:i] + a[i + 1:] in counts:
                near[a].add(a[:i] + a[i + 1:])
                near[a[:i] + a[i + 1:]].add(a)
        near[a] |= {b for b in counts if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("aabcé") for _ in range(rng.randint(1, 6))) for _ in range(900)}
    counts = {w: int(10 ** rng.uniform(0, 4)) for w in words}
    df = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    rows = spelling.spelling_variants(df, ratio=3).collect()
    assert len(rows) == len(words) and set(map(tuple, rows)) == variants_by_brute_force(counts, 3)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_word_counts_with_planted_typos(spark):
    texts = [(1, "Été, ÉTÉ x9y naïve-Naïve"), (None, "word\nword"), (3, None), (4, ""), (1, "a " * 50000)]
    want = Counter()
    for doc_id, text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            want[word if h % 3 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.word: r.n for r in spelling.word_counts(docs, typo_rate=3).collect()} == want
    assert spelling.word_counts(docs.limit(0)).count() == 0


def trie_by_brute_force(rows):
    """Expected nodes for (conv_id, turn, role, text) rows, rebuilt with the head of the first conversation of each ten."""
    stored = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(turns)] for c, turns in stored.items()}
    rebuilt = {c: stored.get(c - c % 10, [])[:c % 4] + turns[c % 4:] for c, turns in stored.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[tuple(rebuilt[c][:d])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(saved[p] for p in children[path])
    ends = {p: ",".join(str(c) for c in m if len(rebuilt[c]) == len(p)) for p, m in members.items()}
    return Counter((m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
                    hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


def test_conversation_trie_matches_brute_force(spark):
    # Made-up chat turns: few different ones, so that openings repeat; some are null, repeated or out of order.
    rng = random.Random(6)
    rows = [(c, t if rng.random() < 0.95 else None, rng.choice(["user", "assistant", None]), rng.choice(["hi", "yes", "né\n", "", None]))
            for c in range(-20, 130) for t in range(rng.randint(0, 5) if c % 10 else 3)]
    rows += [(57, t, "user", f"turn {t % 50}") for t in range(3000)] + [(157, t, "user", f"turn {t % 50}") for t in range(3000)]
    rows += rows[:20] + [(None, 1, "user", "lost"), (400, 1, None, None)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, at int, node string")
    conv = F.col("conv_id")
    trie = lambda t: prefix_trie.conversation_trie(t, conv - F.pmod(conv, F.lit(10)), F.pmod(conv, F.lit(4)), 3)
    assert Counter(map(tuple, trie(turns.repartition(5)).collect())) == trie_by_brute_force(rows)
    assert trie(turns.limit(0)).count() == 0


def test_registered_jobs_read_whole_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pairs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = chosen_path.documents_by_similar_text(spark, tables)
    assert Counter(r.doc_id for r in got.collect()) == Counter(d for d, _ in pairs)
