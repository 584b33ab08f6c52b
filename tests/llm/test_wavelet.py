"""Token shards round-trip exactly, and the succinct reads equal plain searches."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from texts import DOCUMENT, ODD_TEXTS, rows, sentence
from tripmart.llm import tokens, wavelet


def whole(text, end=2):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


def test_word_lookup_equals_whole_texts():
    rng = random.Random(5)
    letters = "aBcdE éÉßñ İσΣς.,'!?*$- \n\t\x0b\x0c\r\x1c\x85 　́漢字12٣😀|<>_"
    texts = [*ODD_TEXTS, "It's we'll, X'S <|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b", sentence(rng, 300)]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(1500)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    direct = Tokenizer.from_file(path)
    ids, starts = tokens.token_ids(tokens.tokenizer_json()).encode(pa.array(texts), 2)
    for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
        assert ids[a:b].tolist() == [*direct.encode(text or "", add_special_tokens=False).ids, 2], repr(text)


@pytest.mark.parametrize("n", [0, 1, 7, 512, 513, 3000])
def test_matrix(n):
    ids = np.random.default_rng(n).integers(0, 40, n) * 1237
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids).to_bytes())
    assert matrix.decode().tolist() == ids.tolist()
    for i in range(0, n, 41):
        assert matrix.access(i) == ids[i]
        assert matrix.rank(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
        assert matrix.select(int(ids[i]), matrix.rank(int(ids[i]), i)) == i
    assert matrix.rank(1, n) == 0 and matrix.rank(2**20, n) == 0
    for bad in (lambda: matrix.access(n), lambda: matrix.select(1, 0)):
        with pytest.raises(IndexError):
            bad()


def test_documents_round_trip(spark, tmp_path):
    rng = random.Random(8)
    data = rows([*ODD_TEXTS, *(sentence(rng, rng.randrange(60)) for _ in range(300))])
    data = [*data, data[20], data[20]]
    rng.shuffle(data)
    spark.createDataFrame(data, DOCUMENT).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    out = wavelet.tokenized_documents(spark, str(tmp_path)).orderBy("start").collect()
    at = 0
    assert [r.doc_id for r in out] == sorted(r[0] for r in data)
    text = {r[0]: r[1] for r in data}
    for r in out:
        ids = np.array(whole(text[r.doc_id]), "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    assert wavelet.tokenized_documents(spark, str(tmp_path)).count() == 0
