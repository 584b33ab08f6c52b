"""The stages take effect one after the other, and documents keep their columns."""

from __future__ import annotations

import random

import corpus_pipeline
from texts import DOCUMENT, ODD_TEXTS, rows, sentence


def lines(rng, n):
    return "\n".join(sentence(rng, 12) for _ in range(n))


def test_planted_cases(spark, tmp_path):
    rng = random.Random(30)
    clean = [lines(rng, 8) for _ in range(40)]
    item = sentence(rng, 25)
    near = clean[3].split(" ")
    near[20] = "changed"
    junk = " ".join("LOUD!!" for _ in range(90))
    texts = [*clean, clean[0], " ".join(near), junk, f"{lines(rng, 6)}\n{item}", *ODD_TEXTS]
    data = [(*r, "x") for r in [*rows(texts), rows(texts)[5], (None, lines(rng, 9), None, None, None)]]
    # Rows without an id are judged by their own texts.
    other = sentence(rng, 25)
    data += [(None, t, None, None, None, "x") for t in (junk + "!", f"{lines(rng, 6)}\n{other}")]
    columns = [f"{c} string" for c in ("_id", "_print", "_rows", "it", "id", "print")]
    data = [(*r, *"abcdef") for r in data]
    spark.createDataFrame(data, f"{DOCUMENT}, row string, {', '.join(columns)}").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, other)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        docs.write.parquet(path := f"{tmp_path}/{stage.__name__}")
        docs = spark.read.parquet(path)
    ids = sorted(r.doc_id for r in docs.collect() if r.doc_id is not None and r.text)
    assert ids == list(range(40))
    assert sum(r.doc_id is None for r in docs.collect()) == 1
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} >= {*range(40), None}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
