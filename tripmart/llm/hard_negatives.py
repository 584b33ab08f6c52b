"""Hard negatives by threshold joins with pruned scores.

For each anchor, the first rows of its own label are its positives. A positive's window holds the rows of other
labels that score nearly as high, and its first rows are the hard negatives.

Both searches join a block of anchors with all rows, but only for scores from a limit on. The anchors' index
leaves out their last dimensions as far as these alone cannot reach the limit, by the norm of that suffix. Scores
are summed up over the indexed dimensions; a pair goes on only while its score and the product of the remaining
norms can reach the limit. Limits start high, and anchors whose windows did not fill are searched again with
lower ones, down to the window's end. Each task keeps the first rows of each window only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.common import keep, map_batches

# Rows that are taken from each window, and positives of each anchor.
WANTED = 5
# A component x counts as floor(SCALE * x), so scores are whole numbers and exact.
SCALE = 256
# A window reaches down to this percentage of its positive's score.
LEAST_PERCENT = 80
# Anchors that are joined at a time, and rows in a batch. They bound the driver's and a task's memory.
ANCHORS = 8192
ROWS = 512
# Dimensions between two looks at the remaining norms.
STRIDE = 8
# Limits for positives, as shares of the score of an anchor with itself; after them there is none.
SHARES = [0.8, 0.4, 0.2]
# Limits for negatives, as shares of the way from a window's end to its top.
DEPTHS = [0.5, 0.0]


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of `width` numbers; shorter ones end with zeros, longer ones are cut."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out[:, :width]


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of what is left of each vector after 0, 1, 2, ... strides, a little above the exact values."""
    squares = np.square(vectors, dtype=np.float64)
    parts = np.add.reduceat(squares, np.arange(0, vectors.shape[1], STRIDE), axis=1)
    left = np.cumsum(parts[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([left, np.zeros((len(vectors), 1))])) * (1 + 1e-9)


@dataclass
class Anchors:
    """A block of anchors. Dimensions with the largest values come first, so that suffixes are small."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Anchors:
        column = table.column("vector").combine_chunks()
        vectors = matrix(column, max(1, column.value_lengths().to_numpy(zero_copy_only=False).max(initial=0)))
        order = np.argsort(-np.square(vectors, dtype=np.float64).sum(axis=0), kind="stable")
        return cls(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), vectors[:, order], order)

    def rows(self, column: pa.ListArray) -> np.ndarray:
        return matrix(column, len(self.order))[:, self.order]


def reaching(anchors: np.ndarray, limits: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs whose inner product reaches the anchor's limit: numbers of anchors, of rows, and scores."""
    theirs, ours = suffix_norms(rows), suffix_norms(anchors)
    if ours.max(initial=0) * theirs.max(initial=0) < 2**53:  # floats are exact up to there, and faster
        anchors, rows = anchors.astype(np.float64), rows.astype(np.float64)
    # Strides in each anchor's index: what follows them cannot reach the limit alone, whatever the row.
    indexed = (ours * theirs[:, 0].max(initial=0) >= limits[:, None])[:, :-1].sum(axis=1)
    order = np.argsort(-indexed, kind="stable")
    partial = np.zeros((len(anchors), len(rows)), anchors.dtype)
    for k in range(indexed.max(initial=0)):
        held, part = order[:np.count_nonzero(indexed > k)], slice(k * STRIDE, (k + 1) * STRIDE)
        partial[:len(held)] += anchors[held, part] @ rows[:, part].T
    place, row = np.nonzero(partial + ours[order, indexed[order], None] * theirs[:, indexed[order]].T
                            >= limits[order, None])
    anchor, score = order[place], partial[place, row]
    for k in range(indexed.min(initial=ours.shape[1]), ours.shape[1] - 1):
        more, part = indexed[anchor] <= k, slice(k * STRIDE, (k + 1) * STRIDE)
        score[more] += (anchors[anchor[more], part] * rows[row[more], part]).sum(axis=1)
        # An anchor that has not come to its suffix yet keeps the bound it was let through with.
        able = ~more | (score + ours[anchor, k + 1] * theirs[row, k + 1] >= limits[anchor])
        anchor, row, score = anchor[able], row[able], score[able]
    return anchor, row, score.astype(np.int64)


def first_rows(found: np.ndarray) -> np.ndarray:
    """The first WANTED rows of each window, by score and then by vec_id."""
    found = found[np.lexsort((found["vec_id"], -found["score"], found["slot"], found["anchor"]))]
    window = found["anchor"] * (WANTED + 1) + found["slot"]
    begins = np.flatnonzero(np.diff(window, prepend=-1))
    rank = np.arange(len(found)) - np.repeat(begins, np.diff(np.append(begins, len(found))))
    return found[rank < WANTED]


_FOUND = np.dtype([("anchor", np.int64), ("slot", np.int64), ("vec_id", np.int64), ("score", np.int64)])


def _search(rows: DataFrame, anchors: Anchors, same_label: bool, low: np.ndarray, high: np.ndarray,
            limits: np.ndarray) -> DataFrame:
    """The first rows of each window (a column of `low` and `high`) with scores from the anchor's limit on."""
    searched = np.flatnonzero(limits < np.inf)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(0, _FOUND)
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            anchor, row, score = reaching(anchors.vectors[searched], limits[searched], anchors.rows(batch.column("vector")))
            anchor = searched[anchor]
            fits = ((anchors.labels[anchor] == labels[row]) == same_label) & (anchors.ids[anchor] != ids[row])
            anchor, row, score = anchor[fits], row[fits], score[fits]
            for slot in range(low.shape[1]):
                inside = (low[anchor, slot] <= score) & (score <= high[anchor, slot])
                new = np.zeros(np.count_nonzero(inside), _FOUND)
                new["anchor"], new["slot"] = anchor[inside], slot
                new["vec_id"], new["score"] = ids[row[inside]], score[inside]
                best = np.concatenate([best, new])
            best = first_rows(best)
        yield pa.RecordBatch.from_arrays([pa.array(best[name]) for name in _FOUND.names], _FOUND.names)

    found = map_batches(rows, step, "anchor long, slot long, vec_id long, score long", ROWS)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= WANTED)


def fill(spark: SparkSession, rows: DataFrame, anchors: Anchors, same_label: bool, low: np.ndarray, high: np.ndarray,
         limits: list[np.ndarray]) -> DataFrame:
    """anchor, slot, rank, vec_id and score of the first WANTED rows of each window, or of all if it has fewer.

    limits: for each round, the least score that each window is searched for; the last are the windows' ends."""
    unfilled = low <= high
    out = spark.createDataFrame([], "anchor long, slot long, vec_id long, score long, rank int")
    for limit in limits:
        if not unfilled.any():
            break
        least = np.where(unfilled, limit, np.inf).min(axis=1)
        # Closed windows are empty, so that what they got in an earlier round is not found again.
        found = keep(spark, _search(rows, anchors, same_label, np.where(unfilled, np.maximum(low, limit), np.inf), high, least),
                     "window-rows")
        size = np.zeros(low.shape, np.int64)
        # One row for each window of this block of anchors.
        counts = found.groupBy("anchor", "slot").count().toPandas()
        size[counts["anchor"], counts["slot"]] = counts["count"]
        full = unfilled & ((size >= WANTED) | (limit <= low))
        windows = spark.createDataFrame([(int(a), int(s)) for a, s in np.argwhere(full & (size > 0))], "anchor long, slot long")
        out = out.unionByName(found.join(windows, ["anchor", "slot"]))
        unfilled &= ~full
    return keep(spark, out, "filled-windows")


def _negatives(spark: SparkSession, rows: DataFrame, anchors: Anchors) -> DataFrame:
    own = np.square(anchors.vectors, dtype=np.float64).sum(axis=1)[:, None]
    everything = np.full((len(own), 1), np.inf)
    positives = fill(spark, rows, anchors, True, -everything, everything, [*(share * own for share in SHARES), -everything])
    low = np.full((len(own), WANTED), np.inf)
    high = -low
    # WANTED rows at most for each anchor of this block.
    known = positives.toPandas()
    low[known["anchor"], known["rank"] - 1] = [-(-LEAST_PERCENT * s // 100) for s in known["score"].tolist()]
    high[known["anchor"], known["rank"] - 1] = known["score"]
    width = np.subtract(high, low, out=np.zeros_like(low), where=low <= high)
    negatives = fill(spark, rows, anchors, False, low, high, [low + depth * width for depth in DEPTHS])
    ids = spark.createDataFrame(list(enumerate(anchors.ids.tolist())), "anchor long, anchor_id long")
    windows = positives.join(ids, "anchor").select(
        "anchor", "anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    return negatives.join(windows, ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives for each positive of each anchor: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.

    vectors: vec_id, label, embedding; `is_anchor` is a condition on vec_id and label. Scores are inner products of
    whole numbers, higher ones first, then smaller ids. Rows without an id or a label, or with a vector that is
    null or holds a null or non-finite component, take no part. A shorter vector counts as ending with zeros. Rows
    that share an anchor's id are neither its positives nor its negatives; other repeated rows count each."""
    number = "CAST(x AS DOUBLE)"
    finite = f"forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs({number}) < double('infinity'))"
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.expr(f"transform(embedding, x -> floor({SCALE} * {number}))").alias("vector"))
    rows = keep(spark, rows, "whole-vectors")
    anchors = rows.where(is_anchor)
    blocks = math.ceil(anchors.count() / ANCHORS)
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                    "negative_score long")
    for k in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow()
        if block.num_rows:
            out = out.unionByName(keep(spark, _negatives(spark, rows, Anchors.read(block)), "hard-negatives"))
    return out
