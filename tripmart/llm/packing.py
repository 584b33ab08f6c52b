"""Pack tokenised documents into as few training sequences as possible with a grouping genetic algorithm.

Documents are cut only where they exceed a sequence. The pieces are dealt into blocks by hash, and
several islands evolve packings of each block. A child takes whole well-filled sequences from one
parent, drops the other parent's sequences that repeat a piece, and places the displaced pieces where
they fit best. Between epochs each block's elites migrate to its other islands. What remains in
half-empty sequences is then packed once more across blocks.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.common import keep, map_batches, slices, with_row
from tripmart.llm.tokens import token_ids, tokenizer_json

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces in a block, on average, and blocks whose open sequences are packed together afterwards.
BLOCK_PIECES = 2048
JOINED_BLOCKS = 16
# A sequence filled less than this is open: its pieces are packed again across blocks.
CLOSED_SHARE = 0.95
ISLANDS = 2
EPOCHS = 2
POPULATION = 6
CHILDREN = 24

Packing = list[list[int]]


def cut_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise whole texts, end each with END_ID and cut it into pieces of at most SEQUENCE_TOKENS:
    doc_id, piece, start, length, ids_crc32. A null text is empty and gives the end id alone."""
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(model.value)
        for batch in slices(batches):
            ids, edges = encoder.encode(batch.column("text"), END_ID)
            sizes = np.diff(edges)
            pieces = -(-sizes // SEQUENCE_TOKENS)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * SEQUENCE_TOKENS
            length = np.minimum(sizes[owner] - start, SEQUENCE_TOKENS)
            begin = edges[owner] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(length), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), step,
                       "doc_id long, piece int, start long, length long, ids_crc32 long")


def place_best(lengths: list[int], packing: Packing, items: list[int]) -> Packing:
    """Put each item, longest first, into the sequence with the least room that holds it, or a new one."""
    rooms = sorted((SEQUENCE_TOKENS - sum(lengths[i] for i in held), k) for k, held in enumerate(packing))
    packing = [list(held) for held in packing]
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        at = bisect_left(rooms, (lengths[i], -1))
        if at < len(rooms):
            room, k = rooms.pop(at)
        else:
            room, k = SEQUENCE_TOKENS, len(packing)
            packing.append([])
        packing[k].append(i)
        insort(rooms, (room - lengths[i], k))
    return packing


def quality(lengths: list[int], packing: Packing) -> tuple[int, int]:
    """Fewer sequences are better, then fuller full ones; less is better."""
    return len(packing), -sum(sum(lengths[i] for i in held) ** 2 for held in packing)


def cross(lengths: list[int], one: Packing, other: Packing, rng: random.Random) -> Packing:
    """Inject about half of the other parent's fuller sequences into the first parent."""
    fuller = sorted(other, key=lambda held: sum(lengths[i] for i in held), reverse=True)[:max(1, len(other) * 2 // 3)]
    injected = [held for held in fuller if rng.random() < 0.5] or fuller[:1]
    taken = {i for held in injected for i in held}
    whole = [held for held in one if taken.isdisjoint(held)]
    displaced = [i for held in one if not taken.isdisjoint(held) for i in held if i not in taken]
    return place_best(lengths, injected + whole, displaced)


def evolve(lengths: list[int], elites: list[Packing], seed: str) -> Packing:
    """One epoch of an island: the best packing found, at once if it is provably the least."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // SEQUENCE_TOKENS)
    everything = list(range(len(lengths)))
    population = sorted([*elites, place_best(lengths, [], everything)], key=lambda p: quality(lengths, p))
    if len(population[0]) <= least:
        return population[0]
    while len(population) < POPULATION:
        first = rng.sample(everything, len(everything) // 4)
        start = place_best(lengths, [], first)
        chosen = set(first)
        population.append(place_best(lengths, start, [i for i in everything if i not in chosen]))
    scored = sorted(((quality(lengths, p), k, p) for k, p in enumerate(population)))
    for k in range(CHILDREN):
        (_, _, one), (_, _, other) = rng.sample(scored, 2)
        child = cross(lengths, one, other, rng)
        insort(scored, (quality(lengths, child), POPULATION + k, child))
        scored.pop()
        if scored[0][0][0] <= least:
            break
    return scored[0][2]


def _epoch(blocks: DataFrame, epoch: int) -> DataFrame:
    """Evolve every island of every block from its elites: block, island, n_sequences, places."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                elites = []
                for places in row["elites"]:
                    held: dict[int, list[int]] = {}
                    for i, k in enumerate(places):
                        held.setdefault(k, []).append(i)
                    elites.append(list(held.values()))
                packing = evolve(row["lengths"], elites, f"{row['block']}/{row['island']}/{epoch}")
                places = np.zeros(len(row["lengths"]), np.int32)
                for k, items in enumerate(packing):
                    places[items] = k
                out.append({"block": row["block"], "island": row["island"], "n_sequences": len(packing),
                            "places": places.tolist()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("block", pa.int64()), ("island", pa.int32()), ("n_sequences", pa.int32()),
                ("places", pa.list_(pa.int32()))]))

    islands = blocks.withColumn("island", F.explode(F.expr(f"sequence(0, {ISLANDS - 1})")))
    return map_batches(islands.repartition("block", "island"), step,
                       "block long, island int, n_sequences int, places array<int>")


def pack_blocks(spark: SparkSession, pieces: DataFrame, level: int) -> DataFrame:
    """Pack the pieces of each `block`. `held` is a sequence that a piece is in so far, or null; such a
    packing joins the first population. Adds sequence_id, offset and filled."""
    columns = [c for c in pieces.columns if c != "block"]
    blocks = keep(spark, pieces.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias("items")), "pack-blocks")
    lengths = F.col("items.length").alias("lengths")
    so_far = F.expr("transform(items.held, h -> cast(array_position(array_distinct(items.held), h) AS int))")
    no_elites = F.array().cast("array<array<int>>")
    seeds = F.when(F.exists("items.held", F.isnull), no_elites).otherwise(F.array(so_far))
    found = keep(spark, _epoch(blocks.select("block", lengths, seeds.alias("elites")), 0), "pack-islands")
    for epoch in range(1, EPOCHS):
        elites = found.groupBy("block").agg(F.collect_list("places").alias("elites"))
        found = keep(spark, _epoch(blocks.select("block", lengths).join(elites, "block"), epoch), "pack-islands")
    best = found.groupBy("block").agg(F.min(F.struct("n_sequences", "island", "places")).alias("best"))
    packed = (blocks.join(best, "block")
              .select("block", F.expr("inline(arrays_zip(items, best.places))"))
              .select("block", "items.*", ((F.col("block") * (1 << 20) + F.col("places")) * 4 + level)
                      .alias("sequence_id")))
    sequence = Window.partitionBy("sequence_id")
    before = sequence.orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (packed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .withColumn("filled", F.sum("length").over(sequence)))


def pack(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """Give each piece (with its `length`) a sequence_id and an offset; the pieces keep their columns."""
    columns = pieces.columns
    pieces = with_row(keep(spark, pieces, "pieces"))
    full = pieces.where(F.col("length") == SEQUENCE_TOKENS)
    short = pieces.where(F.col("length") < SEQUENCE_TOKENS)
    blocks = max(1, -(-short.count() // BLOCK_PIECES))
    dealt = short.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).withColumn(
        "held", F.lit(None).cast("long"))
    packed = keep(spark, pack_blocks(spark, dealt, 0), "packed")
    closed = F.col("filled") >= CLOSED_SHARE * SEQUENCE_TOKENS
    again = (packed.where(~closed).withColumn("held", F.col("sequence_id"))
             .withColumn("block", F.floor(F.col("block") / JOINED_BLOCKS)).drop("sequence_id", "offset", "filled"))
    out = [*columns, "sequence_id", "offset"]
    return (packed.where(closed).select(out)
            .unionByName(pack_blocks(spark, again, 1).select(out))
            .unionByName(full.select(*columns, (F.col("row") * 4 + 2).alias("sequence_id"),
                                     F.lit(0).cast("long").alias("offset"))))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(spark, cut_documents(spark.read.parquet(f"{folder}/documents.parquet")))
