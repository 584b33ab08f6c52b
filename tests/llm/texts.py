"""Made-up rows for the corpus tests: random texts, copies, edits and odd values."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta", "vo") for b in ("", "n", "ri", "sto", "le", "mu", "d")]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "\n\n", "one", "É À l'œuvre\x1c ß　 x", "a " * 300, "Ka\nKa\nka"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def rows(texts: list, first: int = 0) -> list[tuple]:
    return [(first + i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)]


def documents(spark, texts: list):
    return spark.createDataFrame(rows(texts), DOCUMENT)
