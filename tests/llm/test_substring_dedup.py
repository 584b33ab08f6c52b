"""Removed words equal those found by looking every span up among all earlier ones."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from texts import DOCUMENT, ODD_TEXTS, rows, sentence
from tripmart.llm import substring_dedup
from tripmart.llm.common import hashed_words, keep
from tripmart.llm.substring_dedup import automata, locate, remove_repeated_passages


def brute(texts):
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = set()
        for i in range(len(words) - 19):
            span = tuple(words[i:i + 20])
            if span in seen:
                covered.update(range(i, i + 20))
            seen.add(span)
        out.append((len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(17)
    passages = [sentence(rng, n) for n in (19, 20, 21, 30, 60, 90)]
    texts = [*ODD_TEXTS, "x y z " * 40, "a b \x00 é\x1c " * 30]
    for _ in range(260):
        parts = []
        for _ in range(rng.randrange(4)):
            words = rng.choice(passages).split()
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "edit"
            a = rng.randrange(12)
            parts += [sentence(rng, rng.randrange(12)), rng.choice((" ", "\n", " \t")).join(words[a:])]
        texts.append(" ".join(parts))
    texts += texts[20:30]
    data = rows(texts)
    docs = spark.createDataFrame([*data, data[25]], DOCUMENT).repartition(3)
    out = remove_repeated_passages(spark, docs).collect()
    assert len(out) == len(data) + 1
    expected = brute(texts)
    assert sum(e[1] for e in expected) > 5000
    for r in out:
        assert tuple(r)[1:] == expected[r.doc_id], r.doc_id


def test_no_documents(spark):
    assert remove_repeated_passages(spark, spark.createDataFrame([], DOCUMENT)).count() == 0


def test_texts_of_phrases_that_occur_once_are_not_stored(spark, monkeypatch):
    stored = []

    def counted(spark, df, name):
        df = keep(spark, df, name)
        stored.append(df.count())
        return df

    monkeypatch.setattr(substring_dedup, "keep", counted)
    rng = random.Random(4)
    shared = sentence(rng, 30)
    texts = [sentence(rng, 200), f"{sentence(rng, 200)} {shared}", f"{shared} {sentence(rng, 200)}"]
    docs = spark.createDataFrame([(i % 2, t) for i, t in enumerate(texts)], "block int, text string")
    found = {r.block: {p.decode().strip() for p in map(bytes, r.phrases)} for r in substring_dedup.recurring_phrases(spark, docs).collect()}
    assert found[0] == found[1] and all(p in shared for p in found[0])
    assert stored == [len(found[0]), 2]


def test_only_the_automata_find_places():
    """Phrases are found in any text by their words alone, and nothing is found without automata."""
    phrase = b"b c d e f g "
    words = hashed_words(pa.array(["b c d e f g " + "x " * 20, "a  b\nc d\te f g " * 3 + "b c d e f gg", None, "b c d e f g"]))
    phrases = pa.array([phrase, b"x y x y x y "], pa.binary())
    assert np.flatnonzero(locate(words, automata(phrases))).tolist() == [0, 27, 34, 41]
    assert not locate(words, automata(phrases.slice(2))).any()


def test_phrases_of_several_automata_are_found_alike(monkeypatch):
    rng = random.Random(3)
    text = sentence(rng, 60)
    words = hashed_words(pa.array([text]))
    phrases = pa.array([(" ".join(text.split()[i:i + 6]) + " ").encode() for i in (0, 7, 8, 54)], pa.binary())
    whole = locate(words, automata(phrases))
    monkeypatch.setattr(substring_dedup, "AUTOMATON_PHRASES", 3)
    assert len(list(automata(phrases))) == 2
    assert np.flatnonzero(whole).tolist() == np.flatnonzero(locate(words, automata(phrases))).tolist() == [0, 7, 8, 54]
