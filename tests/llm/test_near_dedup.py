"""Classes equal those from comparing all pairs of documents by their best alignment."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from texts import DOCUMENT, ODD_TEXTS, rows, sentence
from tripmart.llm import near_dedup
from tripmart.llm.common import hashed_words


def sequence(text):
    return (text or "").split()


def alignment(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def brute_similar(a, b):
    return bool(a) and 9 * alignment(a, b) >= 4 * (len(a) + len(b))


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        i = rng.randrange(len(words))
        words[i:i + rng.randrange(2)] = [sentence(rng, 1)] * rng.randrange(1, 3)
    return " ".join(words)


def test_alignment():
    rng = random.Random(3)
    found = Counter()
    for _ in range(600):
        a = sentence(rng, rng.randrange(1, 60))
        b = edited(rng, a, rng.randrange(9))
        if rng.random() < 0.3:
            words = b.split()
            b = " ".join(words[len(words) // 8:] + words[:len(words) // 8])
        x, y = (["the" if w < "lo" else w for w in sequence(t)] for t in (a, b))
        code = {s: k for k, s in enumerate({*x, *y})}
        as_codes = [np.array([code[s] for s in q], np.uint64) for q in (x, y)]
        assert near_dedup.similar(*as_codes) == brute_similar(x, y)
        found[brute_similar(x, y)] += 1
    assert min(found.values()) > 100


def test_alignment_of_long_texts_in_blocks():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 500, 12_000)
    b = np.delete(a, rng.integers(0, len(a), 700))
    b = np.insert(b, rng.integers(0, len(b), 500), rng.integers(0, 500, 500))
    assert near_dedup.aligned_words(a, b, 900) == alignment(a.tolist(), b.tolist())


def test_short_similar_texts_share_a_sketch():
    rng = random.Random(8)
    pairs = []
    while len(pairs) < 3000:
        a = sentence(rng, rng.randrange(4, near_dedup.SHORT + 1))
        b = edited(rng, a, rng.randrange(1, 4))
        if len(b.split()) <= near_dedup.SHORT and brute_similar(sequence(a), sequence(b)):
            pairs.append((a, b))
    hashed, sizes = near_dedup.all_sketches(hashed_words(pa.array([t for p in pairs for t in p])))
    found = np.split(hashed, np.cumsum(sizes)[:-1])
    assert sum(not len(np.intersect1d(a, b)) for a, b in zip(found[::2], found[1::2], strict=True)) == 0


def test_most_real_copies_share_a_sketch(data_dir, spark):
    """All pairs of different documents that are similar by their words, against those with a common sketch."""
    texts = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").distinct().toPandas()["text"]
    words = hashed_words(pa.array(texts.tolist(), pa.string()))
    own = [words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    holders = {}
    for i, hashes in enumerate(own):
        for h in np.unique(hashes).tolist():
            holders.setdefault(h, []).append(i)
    # Similar texts share four fifths of their words, so also some of those that few texts have.
    pairs = {(i, j) for held in holders.values() if len(held) < 50 for k, j in enumerate(held) for i in held[:k]}
    pairs = [(i, j) for i, j in pairs if near_dedup.similar(own[i], own[j])]
    hashed, sizes = near_dedup.all_sketches(words)
    found = np.split(hashed, np.cumsum(sizes)[:-1])
    assert len(pairs) > 50
    assert sum(len(np.intersect1d(found[i], found[j])) > 0 for i, j in pairs) >= 0.95 * len(pairs)


def test_classes_equal_all_pairs(spark):
    rng = random.Random(21)
    base = [sentence(rng, n) for n in (1, 3, 6, 40, 80, 80, 120, 200)]
    texts = [*ODD_TEXTS, *base, *base[:5]]
    texts += [edited(rng, rng.choice(base[3:]), rng.randrange(7)) for _ in range(110)]
    texts += [f"{base[3]} {sentence(rng, 90)}" for _ in range(20)]
    sequences = [sequence(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and brute_similar(sequences[i], sequences[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    docs = spark.createDataFrame([*((*r, "x") for r in rows(texts)), (*rows(texts)[30], "x")], DOCUMENT + ", root string")
    out = near_dedup.near_classes(spark, docs).collect()
    assert {r.doc_id: r.class_id for r in out} == dict(enumerate(root))
    kept = near_dedup.without_near_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_no_documents(spark):
    assert near_dedup.near_classes(spark, spark.createDataFrame([], DOCUMENT)).count() == 0
