"""Ranked lexical search that scores each bag of words once.

For a set of queries (items), a document matters only by how often each of their terms occurs in it and by its
length step, which grows with its length against the mean. Documents that agree in all of this form a class: they
are grouped by the hash of these values and compared by the values themselves. Each class is scored once against
all items, and the best classes are expanded to their documents in order of doc_id.

A term that few documents hold weighs more, and its repetitions in a document count less and less, the sooner
the shorter the document is. All but the logarithm in a weight is whole numbers, so equal scores are equal.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.common import ALNUM_LOWER, keep, map_batches, pieces, with_row

# Documents returned for each item.
TOP = 50
# Items, and bytes of their text, that are searched in one pass over the documents. They bound the vocabulary.
ITEMS = 1000
ITEM_BYTES = 4 << 20
# Pairs of a class's term and an item that are added up at a time.
PAIRS = 1 << 22

# Letters and digits in lower case, everything outside ASCII, and blanks for the rest.
_TERMS = bytes(np.where(ALNUM_LOWER == 0, ord(" "), ALNUM_LOWER).astype(np.uint8))
_BAG = ["step", "terms", "counts"]


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in a whole text."""
    counts: Counter[bytes] = Counter()
    for piece in pieces((text or "").encode().translate(_TERMS)):
        counts.update(piece.split())
    return counts


@dataclass
class Items:
    """A block of items: their row numbers, the numbers of all their terms, and which items hold each term."""

    rows: np.ndarray
    terms: dict[bytes, int]
    begins: np.ndarray  # items[begins[t]:begins[t + 1]] hold term t
    items: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Items:
        terms: dict[bytes, int] = {}
        pairs = [(terms.setdefault(term, len(terms)), i) for i, text in enumerate(table.column("text").to_pylist())
                 for term in term_counts(text)]
        held = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        begins = np.searchsorted(held[:, 0], np.arange(len(terms) + 1))
        return cls(table.column("row").to_numpy(), terms, begins, held[:, 1])


def bags(docs: DataFrame, items: Items) -> DataFrame:
    """doc_id, n (all terms) and the items' terms with their counts, for each whole document."""
    known = items.terms
    lists = pa.list_(pa.int32())

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                counts = term_counts(text)
                sizes.append(counts.total())
                found.append(sorted((known[t], counts[t]) for t in counts.keys() & known.keys()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([[t for t, _ in f] for f in found], lists),
                 pa.array([[c for _, c in f] for f in found], lists)], ["doc_id", "n", "terms", "counts"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), step,
                       "doc_id long, n long, terms array<int>, counts array<int>")


def term_weights(held: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """The weight of each term of the items, from how many documents hold it."""
    found = held.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    holders = np.zeros(n_terms, np.int64)
    holders[found["term"]] = found["count"]
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)


def _scores(items: Items, weights: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of some classes with all items, and the number of the first of these classes."""
    sizes = batch.column("terms").value_lengths().to_numpy()
    terms = batch.column("terms").flatten().to_numpy()
    counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
    steps = np.repeat(batch.column("step").to_numpy(), sizes)
    parts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * steps))
    holders = items.begins[terms + 1] - items.begins[terms]
    ends = np.cumsum(sizes)
    work = np.concatenate([[0], np.cumsum(holders)])[ends]
    first = 0
    while first < len(sizes):
        done = work[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(work, done + PAIRS, "right")))
        own = slice(ends[first - 1] if first else 0, ends[last - 1])
        n = holders[own]
        place = np.repeat(items.begins[terms[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        row = np.repeat(np.repeat(np.arange(last - first), sizes[first:last]), n)
        out = np.zeros((last - first) * len(items.rows), np.int64)
        np.add.at(out, row * len(items.rows) + items.items[place], np.repeat(parts[own], n))
        yield first, out.reshape(-1, len(items.rows))
        first = last


_FOUND = np.dtype([("item", np.int64), ("score", np.int64), ("least", np.int64), ("class", np.int64)])


def best_classes(classes: DataFrame, items: Items, weights: np.ndarray) -> DataFrame:
    """item, score, least and class of the TOP classes of each item, by score and then by their least doc_id.

    The best TOP documents are all in these classes, since each has a document that comes before all others."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(0, _FOUND)
        bar = np.ones(len(items.rows), np.int64)
        for batch in batches:
            for first, scores in _scores(items, weights, batch):
                row, item = np.nonzero(scores >= bar)
                new = np.zeros(len(row), _FOUND)
                new["item"], new["score"] = item, scores[row, item]
                new["least"] = batch.column("least").to_numpy()[first + row]
                new["class"] = batch.column("row").to_numpy()[first + row]
                best = np.concatenate([best, new])
                best = best[np.lexsort((best["least"], -best["score"], best["item"]))]
                begins = np.searchsorted(best["item"], np.arange(len(bar) + 1))
                rank = np.arange(len(best)) - begins[best["item"]]
                last = best[rank == TOP - 1]
                bar[last["item"]] = last["score"]
                best = best[rank < TOP]
        yield pa.RecordBatch.from_arrays([pa.array(items.rows[best["item"]]), *(pa.array(best[c]) for c in _FOUND.names[1:])],
                                         _FOUND.names)

    found = map_batches(classes, step, "item long, score long, least long, class long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "least")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).drop("rank")


def _search(spark: SparkSession, docs: DataFrame, items: Items) -> DataFrame:
    """item, rank, doc_id and score of the best documents of each item of a block."""
    held = keep(spark, bags(docs, items), "search-bags")
    n_docs, n_terms = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = term_weights(held, len(items.terms), n_docs)
    step = F.expr(f"100 - 50 + (50 * n * {n_docs}L) div {max(n_terms, 1)}L").alias("step")
    held = held.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", step, "terms", "counts")
    held = held.withColumn("print", F.xxhash64(*_BAG))
    classes = with_row(keep(spark, held.groupBy("print", *_BAG).agg(F.min("doc_id").alias("least")), "search-classes"))
    best = keep(spark, best_classes(classes, items, weights), "search-best")

    # Only documents whose bag has the hash of a winning one are compared with it.
    winners = classes.join(best.select(F.col("class").alias("row")).distinct(), "row", "left_semi")
    members = (held.join(winners.select("print").distinct(), "print", "left_semi")
               .join(winners.select("row", "print", *_BAG), ["print", *_BAG]).select(F.col("row").alias("class"), "doc_id"))
    first = Window.partitionBy("class").orderBy("doc_id")
    members = members.withColumn("place", F.row_number().over(first)).where(F.col("place") <= TOP)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (best.join(members, "class").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .select("item", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The TOP documents of each item with a score above 0: item_id, rank, doc_id, score.

    Equal scores come in order of doc_id. Null and empty texts have no terms: such items find nothing, such
    documents are not found. Repeated items are answered each; repeated documents are listed each. Documents
    without an id count in the statistics but cannot be listed."""
    items = with_row(keep(spark, items.select("item_id", "text"), "search-items"))
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(math.ceil(n / ITEMS), math.ceil(size / ITEM_BYTES))
    out = spark.createDataFrame([], "item long, rank int, doc_id long, score long")
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == k).select("row", "text").toArrow()
        if block.num_rows:
            out = out.unionByName(keep(spark, _search(spark, docs, Items.read(block)), "search-results"))
    return out.join(items.select(F.col("row").alias("item"), "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are most like each benchmark item, out of all."""
    return ranked_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))
