"""Packed sequences hold every piece once, without gaps, and come close to the least number."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from texts import ODD_TEXTS, documents, sentence
from tripmart.llm import packing


def check(out, total):
    held = defaultdict(list)
    for r in out:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert sum(r.length for r in out) == total
    return len(held)


def test_documents(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "ka " * 4095, "ka " * 4096, "ka " * 10000, *(sentence(rng, 150) for _ in range(60))]
    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = [[*direct.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    out = packing.pack(spark, packing.cut_documents(documents(spark, texts))).collect()
    check(out, sum(map(len, ids)))
    for r in out:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == r.piece * 4096 and len(part) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert sorted((r.doc_id, r.piece) for r in out) == [
        (d, p) for d, i in enumerate(ids) for p in range(-(-len(i) // 4096))]


def test_count_is_near_the_bound(spark):
    rng = random.Random(4)
    data = [(i, rng.choice((rng.randrange(1, 300), rng.randrange(300, 2500), rng.randrange(2000, 4097))))
            for i in range(9000)]
    out = packing.pack(spark, spark.createDataFrame(data, "doc_id long, length long")).collect()
    total = sum(n for _, n in data)
    large = sum(n > 2048 for _, n in data)
    assert check(out, total) <= 1.01 * max(large, -(-total // 4096)) + 1


def test_crossover_beats_plain_best_fit():
    # Longest first needs five sequences here; four hold everything exactly.
    lengths = [n * 4096 // 16 for n in (10, 8, 7, 6, 6, 5, 4, 4, 3, 3, 3, 2, 2, 1)]
    assert sum(lengths) == 4 * 4096
    assert len(packing.place_best(lengths, [], list(range(14)))) == 5
    assert min(len(packing.evolve(lengths, [], str(k))) for k in range(packing.ISLANDS)) == 4


def test_no_documents(spark):
    assert packing.pack(spark, packing.cut_documents(documents(spark, []))).count() == 0
