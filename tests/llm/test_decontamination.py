"""Winnowed matches equal a search of every document for every benchmark span."""

from __future__ import annotations

import hashlib
import random
import re

from texts import ODD_TEXTS, documents, sentence
from tripmart.llm.decontamination import find_contamination


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(texts, items):
    out = []
    spans = {}
    for item, text in items:
        w = words_of(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            spans.setdefault(tuple(w[i:i + n]), set()).add(item)
    for i, text in enumerate(texts):
        w, hit, found = words_of(text), set(), set()
        for n in range(1, 11):
            for a in range(len(w) - n + 1):
                if owners := spans.get(tuple(w[a:a + n])):
                    hit.update(range(a, a + n))
                    found |= owners - {None}
        listed = ",".join(sorted(map(str, found)))
        out.append((i, len(w), len(hit), len(found), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, rng.choice((10, 12, 30)))) for i in range(12)]
    items += [(12, "short item of five words"), (13, "Zwölf"), (None, sentence(rng, 15)), (14, None), (15, ""),
              (2, items[2][1]), (16, items[3][1].upper())]
    texts = [*ODD_TEXTS, "a short  ITEM of\nfive, words!", "short item of five", "zwölf", "ZwÖlf zwölf Zwölf"]
    for _ in range(150):
        w = words_of(rng.choice(items)[1])
        a = rng.randrange(max(1, len(w) - 8))
        part = w[a:a + rng.choice((9, 10, 11, 25))]
        texts.append(f"{sentence(rng, rng.randrange(30))} {' '.join(part).title()}, {sentence(rng, rng.randrange(9))}")
    texts += [" ".join(w for _, t in items for w in words_of(t)) * 3] * 2
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = find_contamination(spark, documents(spark, texts), bench).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == brute(texts, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in find_contamination(spark, documents(spark, ["a b"]), none).collect()] == [False]
    assert find_contamination(spark, documents(spark, []), none).count() == 0
