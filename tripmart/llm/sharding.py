"""Hierarchical weighted hash tree: spread documents over regions, racks and shards.

Each document draws a number for every region and takes the region with the least draw, then does the
same for the racks of that region and the shards of that rack. A draw is exponential with the weight
of everything below the node as its rate, so nodes win in proportion to their weights. A draw depends
on the key, the node's name and its weight alone. When weights change, rows move only into or out of
the subtrees that changed; a shard added in a region of its own takes rows and moves none between others.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import running_start

SHARDS = 40
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 2
# Bytes that a stored document takes besides its text.
ROW_OVERHEAD = 16
# Ids in one block; blocks are numbered on their own.
BLOCK_IDS = 1 << 16


@dataclass(frozen=True)
class Leaf:
    """A shard with its place in the tree."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int = SHARDS) -> list[Leaf]:
    """Shards of equal weight, dealt to racks and regions in order."""
    racks = [i // SHARDS_PER_RACK for i in range(shards)]
    return [Leaf(f"region{k // RACKS_PER_REGION}", f"rack{k}", i) for i, k in enumerate(racks)]


def grown_tree(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """The tree with one more shard, in a new region, so that rows move only into the new shard."""
    shard = max(leaf.shard for leaf in tree) + 1
    return [*tree, Leaf(f"region-of-{shard}", f"rack-of-{shard}", shard, weight)]


def _quoted(value: object) -> str:
    return str(value) if isinstance(value, int) else "'" + str(value).replace("'", "\\'") + "'"


def _winner(key: str, nodes: dict, level: str) -> str:
    """SQL for the node with the least draw; nodes: weights by name."""
    if len(nodes) == 1:
        return _quoted(next(iter(nodes)))
    draws = [f"struct(-ln((shiftrightunsigned(xxhash64({key}, {_quoted(f'{level}:{name}')}), 11) + 0.5D) / {2**53}D)"
             f" / {float(weight)}D AS draw, {_quoted(name)} AS node)" for name, weight in nodes.items()]
    return f"least({', '.join(draws)}).node"


def place(docs: DataFrame, tree: list[Leaf], key: str = "doc_id", into: str = "shard") -> DataFrame:
    """Add the column `into`: the shard of each row by its key. Rows with a null key share one shard."""
    weights: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    for leaf in tree:
        if leaf.weight > 0:
            weights[leaf.region][leaf.rack][leaf.shard] += leaf.weight
    total = lambda node: sum(map(total, node.values())) if isinstance(node, dict) else node
    key = f"`{key}`"
    region = _winner(key, {name: total(racks) for name, racks in weights.items()}, "region")
    rack = " ".join(f"WHEN {_quoted(name)} THEN {_winner(key, {k: total(v) for k, v in racks.items()}, 'rack')}"
                    for name, racks in weights.items())
    shard = " ".join(f"WHEN {_quoted(f'{name}/{k}')} THEN {_winner(key, shards, 'shard')}"
                     for name, racks in weights.items() for k, shards in racks.items())
    return (docs.withColumn("_region", F.expr(region))
            .withColumn("_rack", F.expr(f"CASE _region {rack} END"))
            .withColumn(into, F.expr(f"CASE concat(_region, '/', _rack) {shard} END").cast("int"))
            .drop("_region", "_rack"))


def with_slot(placed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add `slot`: gapless numbers from 0 within each shard, by key.

    Blocks of ids are numbered on their own and moved by the counts of the blocks before them."""
    block = F.coalesce(F.floor(F.col(key) / BLOCK_IDS), F.lit(-(2**62)))
    return running_start(placed.withColumn("_block", block).withColumn("_one", F.lit(1)),
                         ["shard"], "_block", [key], "_one", "slot").drop("_block", "_one")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder for each shard; a large shard gets several files."""
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in 40 shards, and show where each would be with one shard more.

    A null text counts as no bytes; its checksum is that of empty text. Repeated ids share a shard and
    get a slot each. Returns doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    tree = even_tree()
    placed = place(place(docs, tree), grown_tree(tree), into="grown_shard")
    return with_slot(placed).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                                    "shard", "slot", "grown_shard")
