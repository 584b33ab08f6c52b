"""Counts equal plain Python, and the estimated verdicts agree with labels that no rule saw."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from texts import ODD_TEXTS, documents, sentence
from tripmart.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_counts():
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "a\x00b \x00", "x\n x\nx\n\nx", "a b c a b c a", "| é|é <b>", "\x1c \n\x1c"]
    texts += ["".join(rng.choice("ab \n#é") for _ in range(rng.randrange(80))) for _ in range(800)]
    counts = quality.measure(pa.array(texts))
    assert list(zip(*(counts[c].tolist() for c in quality.COUNTS[:5]), strict=True)) == [plain(t) for t in texts]


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = quality.judge(spark, docs).join(labels, "doc_id").where("NOT base_failed").select("kept", "quality").collect()
    clean = [r.kept for r in rows if r.quality == 1]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(clean) / len(clean) > 0.995
    assert sum(junk) / len(junk) < 0.05


def test_clean_corpus_and_odd_rows(spark):
    rng = random.Random(6)
    texts = [*ODD_TEXTS, *(sentence(rng, 80) for _ in range(60)), " ".join("WORD!!" + "|" * 9 for _ in range(60))]
    out = quality.judge(spark, documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in out] == [False] * len(ODD_TEXTS) + [True] * 60 + [False]
    assert quality.judge(spark, documents(spark, [])).count() == 0
