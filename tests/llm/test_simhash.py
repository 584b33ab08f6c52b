"""SimHash components against all pairs in plain Python."""

from __future__ import annotations

import random

import pytest
import xxhash
from texts import DOCUMENT, ODD_TEXTS, documents, rows, sentence

from tripmart.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = bytes((text or "").encode()).lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(prints: list[int]) -> list[int]:
    """The first place that links of 3 bits or fewer lead to."""
    root = list(range(len(prints)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(prints))]


def test_documents_match_plain_python(spark):
    rng = random.Random(5)
    texts = list(ODD_TEXTS) + ["Two words", "two\vWORDS", "one two three"]
    for _ in range(25):
        words = sentence(rng, 150).split()
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    texts += texts[-3:]
    prints = [plain_fingerprint(t) for t in texts]
    expected = {(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components(prints), strict=True))}
    found = simhash.near_components(spark, documents(spark, texts))
    assert {tuple(r) for r in found.collect()} == expected
    assert len({c for *_, c in expected}) < len(texts) - 10


@pytest.mark.parametrize("crowd", [2, 256])
def test_links_match_all_pairs(spark, monkeypatch, crowd):
    """Random numbers and crowds around some of them, with up to 7 changed bits."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(crowd)
    prints = {0, 2**64 - 1}
    for _ in range(30):
        centre = rng.getrandbits(64)
        for _ in range(12):
            changed = centre
            for bit in rng.sample(range(64), rng.randrange(8)):
                changed ^= 1 << bit
            prints.add(changed)
    prints = [p - 2**64 if p >= 2**63 else p for p in prints]
    roots = dict(simhash.linked(spark, spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect())
    expected = components([p % 2**64 for p in prints])
    groups: dict[int, set[int]] = {}
    for p, c in zip(prints, expected, strict=True):
        groups.setdefault(c, set()).add(p)
    found: dict[int, set[int]] = {}
    for p in prints:
        found.setdefault(roots.get(p, p), set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups.values()))


def test_filed_rows_do_not_pass_the_driver(spark, capsys):
    simhash._links_between(spark.range(9).selectExpr("id AS fingerprint", "id AS root")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_odd_tables(spark):
    assert simhash.near_components(spark, spark.createDataFrame([], DOCUMENT)).count() == 0
    twice = spark.createDataFrame([(None, "a b c d", "en", "x", 7), (3, "a b c d", "en", "x", 7)] + rows(["a b c d"], 3),
                                  DOCUMENT).selectExpr("*", "1 AS root", "2 AS node", "3 AS fingerprint", "4 AS start")
    found = simhash.near_components(spark, twice).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in found), key=str) == [(3, 3), (3, 3), (None, 3)]


def test_long_text_in_pieces():
    text = ("Word%d " * 40_000 % tuple(range(40_000)) * 4).encode()
    assert len(text) > 1 << 20
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text.decode())
