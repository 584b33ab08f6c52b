"""Ranked search against scores of all pairs in plain Python."""

from __future__ import annotations

import math
import random
import re

import pytest
from texts import DOCUMENT, ODD_TEXTS, documents, rows, sentence

from tripmart.llm import lexical_search as search

ITEM = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in found]


def expected(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    words = [(i, terms(t)) for i, t, *_ in docs]
    n_docs, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in w for _, w in words) + 1)))
                   for t in set(terms(text))}
        scored = []
        for i, w in words:
            m = 50 + 50 * len(w) * n_docs // total
            score = sum(v * (10**9 * w.count(t) // (1000 * w.count(t) + 20 * m)) for t, v in weights.items())
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("top", "per_pass", "pairs"), [(50, 1000, 1 << 22), (4, 3, 100)])
def test_all_pairs(spark, monkeypatch, top, per_pass, pairs):
    """Random texts, many copies of one, copies in other order, and items with odd or no words."""
    monkeypatch.setattr(search, "TOP", top)
    monkeypatch.setattr(search, "ITEMS", per_pass)
    monkeypatch.setattr(search, "PAIRS", pairs)
    rng = random.Random(top)
    texts = [sentence(rng, rng.randrange(5, 60)) for _ in range(60)]
    texts += [texts[3]] * 30 + [" ".join(reversed(t.split())).upper() for t in texts[:20]] + list(ODD_TEXTS)
    docs = rows(texts)
    rng.shuffle(docs)
    docs += [(None, texts[0], "en", "web", 9)]
    items = [(i, sentence(rng, 12)) for i in range(6)]
    items += [(6, texts[3]), (7, texts[3]), (8, None), (9, " - "), (10, "É l'ŒUVRE œuvre"), (11, "neverseen")]
    found = search.ranked_documents(spark, spark.createDataFrame(docs, DOCUMENT), spark.createDataFrame(items, ITEM))
    assert sorted(tuple(r) for r in found.collect()) == expected(docs, items, top)


def test_empty_tables_and_clashing_columns(spark):
    items = spark.createDataFrame([(1, "one two"), (1, "one two")], ITEM)
    assert search.ranked_documents(spark, spark.createDataFrame([], DOCUMENT), items).count() == 0
    docs = documents(spark, ["one", "two two", "three"]).selectExpr("*", "1 AS n", "2 AS terms", "3 AS row", "4 AS item_id")
    assert search.ranked_documents(spark, docs, items.limit(0)).count() == 0
    found = search.ranked_documents(spark, docs, items.selectExpr("*", "7 AS row", "8 AS doc_id")).collect()
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in found) == [(1, 1, 1), (1, 1, 1), (1, 2, 0), (1, 2, 0)]


def test_long_text_in_pieces():
    text = "Some-words, again & again " * 60_000
    assert search.term_counts(text) == {b"some": 60_000, b"words": 60_000, b"again": 120_000}
