"""Benchmark decontamination by winnowing.

Benchmark items and documents keep the least k-gram hash of every sliding window of k-grams. A shared
passage of a full span (10 words) therefore leaves the same fingerprint on both sides, wherever it
stands. Document fingerprints that the benchmark also has are extended to every span around them, and
the spans are compared word by word. Items shorter than a span are one span of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.common import (ALNUM_LOWER, HashedWords, hashed_words, keep, map_batches, rows_in, slices, winnow,
                                 with_row)

SPAN_WORDS = 10
GRAM_WORDS = 6
# Bits of the filter that holds the benchmark's fingerprints. Its size is fixed; a very large benchmark
# lets more candidates through to the join and changes no result.
FILTER_BITS = 1 << 23


def _fingerprints(words: HashedWords, span: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and hashes of the fingerprints for spans of `span` words, and the words in each."""
    k = GRAM_WORDS if span == SPAN_WORDS else span
    grams = words.grams(k)
    at = winnow(grams, words.left(), k, span - k + 1)
    return at, grams[at] ^ np.uint64(span), k


def _text(words: HashedWords, at: int, n: int) -> str:
    """The n words from `at` on, joined by one space."""
    parts = zip(words.starts[at:at + n].tolist(), words.ends[at:at + n].tolist(), strict=True)
    return b" ".join(ALNUM_LOWER[words.data[a:b]].tobytes() for a, b in parts).decode()


def benchmark_spans(items: DataFrame) -> DataFrame:
    """Every span of every item: item_id, span (its words), span_words, and its fingerprints."""
    schema = "item_id string, span string, span_words int, prints array<long>"

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hashed_words(batch.column("text"), ALNUM_LOWER)
            rows: list[tuple] = []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.offsets[:-1].tolist(),
                                  words.offsets[1:].tolist(), strict=True):
                if a == b:
                    continue
                one = HashedWords(words.hashes[a:b], words.starts[a:b], words.ends[a:b], np.array([0, b - a]),
                                  words.data)
                span = min(SPAN_WORDS, b - a)
                at, prints, k = _fingerprints(one, span)
                for i in range(b - a - span + 1):
                    inside = prints[(at >= i) & (at <= i + span - k)]
                    rows.append((item, _text(one, i, span), span, inside.view(np.int64).tolist()))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("item_id", "span", "span_words", "prints"), r, strict=True)) for r in rows],
                pa.schema([("item_id", pa.string()), ("span", pa.string()), ("span_words", pa.int32()),
                           ("prints", pa.list_(pa.int64()))]))

    return map_batches(items.select(F.col("item_id").cast("string").alias("item_id"), "text"), step, schema)


def fingerprint_filter(spans: DataFrame) -> np.ndarray:
    """A bit for each benchmark fingerprint, by its hash modulo the number of bits. At most
    FILTER_BITS / 64 numbers come to the driver, however large the benchmark is."""
    words = (spans.select(F.explode("prints").alias("print"))
             .select(F.pmod("print", F.lit(FILTER_BITS)).alias("bit")).groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 AS int)))").alias("bits")).toPandas())
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def candidate_spans(docs: DataFrame, known: np.ndarray, lengths: list[int]) -> DataFrame:
    """For each document row: the hash of its text, n_words, and the spans around fingerprints that the filter knows."""
    bits = np.packbits(known)  # an eighth of the size on its way to the tasks
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("span", pa.string()), ("span_words", pa.int32())]))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(bits).astype(bool)
        for batch in slices(batches):
            words = hashed_words(batch.column("text"), ALNUM_LOWER)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            left = words.left()
            for span in lengths:
                at, prints, k = _fingerprints(words, span)
                at = at[known[(prints % np.uint64(FILTER_BITS)).astype(np.int64)]]
                begins = np.unique((at[:, None] - np.arange(span - k + 1)).ravel())
                begins = begins[begins >= 0]
                begins = begins[left[begins] >= span]
                text = np.searchsorted(words.offsets, begins, "right") - 1
                for i, t in zip(begins.tolist(), text.tolist(), strict=True):
                    found[t].append({"start": i - int(words.offsets[t]), "span": _text(words, i, span),
                                     "span_words": span})
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "print"]).columns, pa.array(words.counts(), pa.int64()), pa.array(found, spans_type)],
                ["doc_id", "print", "n_words", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    return map_batches(texts, step,
                       "doc_id long, print long, n_words long, spans array<struct<start:long,span:string,span_words:int>>")


def find_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, prints: bool = False) -> DataFrame:
    """One row for each document: doc_id, n_words, n_hit (words inside a benchmark span), n_items and
    items_sha256 of the benchmark items found, contaminated; with `prints` also the hash of its text.

    Null and empty texts have no words and are clean. Repeated documents are judged row by row. An item
    without an id still marks words but is not listed; repeated items count once."""
    spans = keep(spark, benchmark_spans(items), "benchmark-spans")
    lengths = [r[0] for r in spans.select("span_words").distinct().collect()]  # SPAN_WORDS values at most
    found = with_row(keep(spark, candidate_spans(docs, fingerprint_filter(spans), lengths), "candidate-spans"))
    hits = (found.select("row", F.inline("spans"))
            .join(spans.select("span", "span_words").distinct(), ["span", "span_words"], "left_semi"))

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("span_words")
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    covered = (hits.select("row", "start", end.alias("end")).select("row", fresh.alias("fresh"))
               .groupBy("row").agg(F.sum("fresh").alias("n_hit")))

    owners = spans.where("item_id IS NOT NULL").select("item_id", "span", "span_words").distinct()
    listed = (hits.select("row", "span", "span_words").distinct().join(owners, ["span", "span_words"])
              .select("row", "item_id").distinct()
              .groupBy("row").agg(F.sort_array(F.collect_list("item_id")).alias("items")))

    items_found = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return (found.select("row", "doc_id", "print", "n_words").join(covered, "row", "left").join(listed, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(items_found).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", items_found), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), *["print"] * prints))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents against all benchmark items."""
    return find_contamination(spark, spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no span with the benchmark. Rows with one doc_id or none are judged by their own text."""
    return rows_in(docs, find_contamination(spark, docs, items, prints=True).where("contaminated"), "left_anti")
