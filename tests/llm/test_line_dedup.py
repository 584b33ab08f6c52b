"""Repeated lines equal those that comparing all pairs of lines finds."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from texts import DOCUMENT, ODD_TEXTS, rows, sentence
from tripmart.llm import line_dedup
from tripmart.llm.line_dedup import (
    SMALL_GROUP, by_size, line_classes, line_report, line_sets, near_repeats, rarity, repeated_lines, sketched,
    without_repeated_lines,
)


def brute(texts):
    seen, out = [], {}
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if words:
                if any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                    out.setdefault(i, []).append(k)
                seen.append(words)
    return out


def edited(rng, line):
    words = line.split()
    for _ in range(rng.randrange(4)):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


def test_equals_all_pairs(spark):
    rng = random.Random(12)
    base = [sentence(rng, rng.choice((1, 3, 4, 5, 6, 9, 10, 20, 35))) for _ in range(60)]
    texts = [*ODD_TEXTS, "\n\nKa\n \nnew line here\nKa ka"]
    texts += ["\n".join(edited(rng, rng.choice(base)) for _ in range(rng.randrange(8))) for _ in range(250)]
    data = [(*r, 1) for r in rows(texts)]
    docs = spark.createDataFrame([*data, data[40], data[40]], DOCUMENT + ", print long")
    found = {r.doc_id: r.repeated for r in repeated_lines(spark, docs).collect() if r.repeated}
    expected = brute(texts)
    assert found == expected
    out = without_repeated_lines(spark, docs)
    filled = {i: sum(bool(x.strip()) for x in (t or "").split("\n")) for i, t in enumerate(texts)}
    emptied = {i for i, gone in expected.items() if len(gone) == filled[i]}
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.select("doc_id").collect()} == set(range(len(texts))) - emptied
    for r in out.collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = "\n".join(x for k, x in enumerate(lines) if k not in expected.get(r.doc_id, []))
        assert (r.text or "") == kept


def test_many_lines_share_their_rarest_words(spark):
    rng = random.Random(5)
    words = [sentence(rng, 1) + str(i) for i in range(14)]
    texts = [" ".join(rng.sample(words, rng.randrange(5, 9))) for _ in range(300)]
    docs = spark.createDataFrame(rows(texts), DOCUMENT)
    assert {r.doc_id: r.repeated for r in repeated_lines(spark, docs).collect() if r.repeated} == brute(texts)


def test_four_words_match_five_that_contain_them(spark):
    texts = ["ka lo mi ne", "ka lo ru mi ne", "ta vo kan lon min", "vo kan lon min", "nen run tan", "nen run tan von"]
    docs = spark.createDataFrame(rows(texts), DOCUMENT)
    assert {r.doc_id: r.repeated for r in repeated_lines(spark, docs).collect() if r.repeated} == {1: [0], 3: [0]}


def test_different_words_never_count_as_one(spark):
    """These made-up words agree in the first 32 bits of their hashes."""
    docs = spark.createDataFrame(rows(["order164707", "order336568"]), DOCUMENT)
    assert without_repeated_lines(spark, docs).count() == 2


def test_large_groups_stay_out_of_the_shuffle_by_word(spark):
    index = [(7, i, 5, i, 0) for i in range(SMALL_GROUP + 1)] + [(8, i, 5, i, 1) for i in range(SMALL_GROUP)]
    small, members = by_size(spark, spark.createDataFrame(index, "word int, id long, n int, parity long, at int"))
    assert sorted(r.id for r in small.where("word = 8").collect()) == list(range(SMALL_GROUP))
    assert small.where("word <> 8").isEmpty()
    assert sorted((r.word, r.lead.id, r.x.id) for r in members.collect()) == [(7, 0, i) for i in range(1, SMALL_GROUP + 1)]
    assert "Window" not in members._jdf.queryExecution().toString()


def test_copies_of_a_line_are_not_all_compared_with_each_other(spark, monkeypatch):
    """A line that matches the earliest candidate needs no other one."""
    compared = []
    whole = line_dedup._matches

    def counted(spark, pairs, *others):
        compared.append(pairs.count())
        return whole(spark, pairs, *others)

    monkeypatch.setattr(line_dedup, "_matches", counted)
    rng = random.Random(8)
    line = sentence(rng, 40)
    docs = spark.createDataFrame(rows([f"{line} edit{i}" for i in range(120)]), DOCUMENT).withColumn("print", F.lit(0).cast("long"))
    ranks, repeating = rarity(docs)
    lines = line_sets(docs, ranks).cache()
    assert near_repeats(spark, lines, line_classes(spark, lines), repeating).count() == 119
    assert sum(compared) == 119


def test_sketches_rule_out_half_similar_lines_and_no_match(spark):
    rng = random.Random(3)
    sets = []
    for _ in range(50):
        words = rng.sample(range(-2**31, 2**31), 140)
        sets += [words[:80], words[4:84], words[30:110]]  # 8 and 60 words apart from the first
    found = {r.id: r for r in sketched(spark.createDataFrame(list(enumerate(sets)), "id long, words array<int>")).collect()}
    for i in range(0, len(sets), 3):
        first, match, other = found[i], found[i + 1], found[i + 2]
        bits = [sum(((a ^ b) % 2**64).bit_count() for a, b in zip(first.sketch, x.sketch)) for x in (match, other)]
        assert (first.n, match.n) == (80, 80)
        assert bits[0] <= 8 and 9 * bits[1] > 160


def test_report_names_documents_without_words(spark, tmp_path):
    texts = ["ka lo", None, "", " \n\t", "mi\nka lo"]
    docs = spark.createDataFrame([*rows(texts), (None, None, "en", "web", None)], DOCUMENT)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_lines, r.n_removed, r.repeated) for r in line_report(spark, str(tmp_path)).collect()}
    none = (0, 0, [])
    assert found == {0: (1, 0, []), 1: none, 2: none, 3: none, 4: (2, 1, [1]), None: none}


def test_no_documents(spark):
    assert repeated_lines(spark, spark.createDataFrame([], DOCUMENT)).count() == 0
