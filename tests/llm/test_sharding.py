"""Shards follow the key and the tree alone, and growth moves rows only into the new shard."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from texts import DOCUMENT, ODD_TEXTS, rows
from tripmart.llm import sharding


@pytest.fixture(scope="module")
def placed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shards"))
    data = rows([*ODD_TEXTS, *(f"text {i}" for i in range(8000))])
    data += [(None, "no id", None, None, 5)] * 2 + [data[9]] * 3
    spark.createDataFrame(data, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    return data, sharding.shard_documents(spark, folder).collect()


def test_sizes_slots_and_growth(placed):
    data, out = placed
    assert len(out) == len(data)
    text = {r[0]: r[1] or "" for r in data}
    for r in out:
        assert r.size == len(text[r.doc_id].encode()) + 16
        assert r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
        assert r.grown_shard in (r.shard, sharding.SHARDS)
    count = Counter(r.shard for r in out)
    assert set(count) == set(range(sharding.SHARDS))
    assert min(count.values()) > 130 and max(count.values()) < 280
    assert 110 < sum(r.grown_shard == sharding.SHARDS for r in out) < 290
    for shard, n in count.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))


def test_weights_and_confined_movement(spark):
    leaf = sharding.Leaf
    tree = [leaf("a", "a1", 0), leaf("a", "a1", 1, 3.0), leaf("b", "b1", 2, 2.0), leaf("b", "b2", 3, 2.0)]
    docs = spark.range(16000).withColumnRenamed("id", "doc_id")
    before = {r[0]: r[1] for r in sharding.place(docs, tree).collect()}
    count = Counter(before.values())
    for node in tree:
        assert abs(count[node.shard] / 16000 - node.weight / 8) < 0.02
    # The weights inside region a change but not their sum: region b keeps every row.
    changed = [leaf("a", "a1", 0, 3.0), leaf("a", "a1", 1), *tree[2:]]
    after = {r[0]: r[1] for r in sharding.place(docs, changed).collect()}
    assert all(before[k] == after[k] for k in before if before[k] >= 2 or after[k] >= 2)
    assert any(before[k] != after[k] for k in before)


def test_empty_and_clashing_columns(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    assert sharding.with_slot(sharding.place(empty, sharding.even_tree())).count() == 0
    odd = spark.createDataFrame([(1, "x", 7)], "doc_id long, text string, region long")
    assert sharding.place(odd, sharding.even_tree()).columns == ["doc_id", "text", "region", "shard"]


def test_written_shards(spark, tmp_path):
    docs = sharding.place(spark.range(100).withColumnRenamed("id", "doc_id"), sharding.even_tree(4))
    sharding.write_shards(docs, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100
