"""Remove passages that already occur earlier in the corpus.

A passage is SPAN_WORDS consecutive words. Every span is represented by one phrase in it, the one with
the least hash. Phrases that occur more than once in the corpus are recurring. The documents are dealt
into blocks, and each block gets an Aho-Corasick automaton of the texts of its recurring phrases, so
a document streams through one automaton, however large the corpus is. Spans around the phrases found
are then compared across the corpus, and all but the first of equal spans are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import HashedWords, hashed_words, keep, map_batches, mix, picks, slices, winnow

SPAN_WORDS = 20
PHRASE_WORDS = 6
# Documents in a block, on average.
BLOCK_DOCUMENTS = 512
# Phrases in one automaton, which bounds its memory.
AUTOMATON_PHRASES = 100_000
_WINDOW = SPAN_WORDS - PHRASE_WORDS + 1


def spaced(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words with one blank after each, and where each word begins in them; the last begin is the end."""
    size = words.ends - words.starts
    begins = np.concatenate([[0], np.cumsum(size + 1)])
    out = np.full(begins[-1], 0x20, np.uint8)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(begins[:-1], size) + within] = words.data[np.repeat(words.starts, size) + within]
    return out, begins


def recurring_phrases(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For each `block`, the texts of its phrases that occur more than once in the corpus.

    Phrases are counted by their hashes, so that the text of a phrase that occurs once is never stored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hashed_words(batch.column("text"))
            grams = words.grams(PHRASE_WORDS)
            phrase, n = np.unique(grams[winnow(grams, words.left(), PHRASE_WORDS, _WINDOW)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(n, pa.int64())], ["phrase", "n"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hashed_words(batch.column("text"))
            grams = words.grams(PHRASE_WORDS)
            at = winnow(grams, words.left(), PHRASE_WORDS, _WINDOW)
            text = np.searchsorted(words.offsets, at, "right") - 1
            data, begins = spaced(words)
            size = begins[at + PHRASE_WORDS] - begins[at]
            edges = np.concatenate([[0], np.cumsum(size)])
            data = data[np.repeat(begins[at] - edges[:-1], size) + np.arange(edges[-1])]
            phrases = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("block").take(pa.array(text)), pa.array(grams[at].view(np.int64)),
                                              phrases.cast(pa.binary())], ["block", "phrase", "words"])

    again = map_batches(docs.select("text"), count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    again = keep(spark, again.where("n > 1").select("phrase"), "phrases")
    found = map_batches(docs.select("block", "text"), step, "block int, phrase long, words binary")
    return keep(spark, found.join(again, "phrase", "left_semi").groupBy("block").agg(F.collect_set("words").alias("phrases")),
                "block-phrases")


def automata(phrases: pa.Array) -> Iterator[ahocorasick.Automaton]:
    """Aho-Corasick automata of at most AUTOMATON_PHRASES phrases each, with one character for each byte."""
    for first in range(0, len(phrases), AUTOMATON_PHRASES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases.slice(first, AUTOMATON_PHRASES).to_pylist():
            automaton.add_word(" " + phrase.decode("latin-1"))
        automaton.make_automaton()
        yield automaton


def locate(words: HashedWords, compiled: Iterable[ahocorasick.Automaton]) -> np.ndarray:
    """Whether a phrase of one of the automata begins at each word."""
    found = np.zeros(len(words.hashes), bool)
    data, begins = spaced(words)
    for automaton in compiled:
        for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
            if b - a >= SPAN_WORDS:
                text = " " + data[begins[a]:begins[b]].tobytes().decode("latin-1")
                hits = [end - size + 1 for end, size in automaton.iter(text)]
                found[np.searchsorted(begins, begins[a] + np.array(hits, np.int64))] = True
    return found


def candidate_spans(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Runs of neighbouring spans that share a recurring phrase: doc_id, print, phrase, start, spans (their
    hashes) and context (a hash of all of them)."""
    schema = pa.schema([("doc_id", pa.int64()), ("print", pa.int64()), ("phrase", pa.int64()), ("start", pa.int64()),
                        ("context", pa.int64()), ("spans", pa.list_(pa.int64()))])

    def runs(batch: pa.RecordBatch, compiled: Iterable[ahocorasick.Automaton]) -> pa.RecordBatch:
        words = hashed_words(batch.column("text"))
        found = locate(words, compiled)
        begins, pick = picks(words.grams(PHRASE_WORDS), words.left(), PHRASE_WORDS, _WINDOW)
        begins, pick = begins[found[pick]], pick[found[pick]]
        first = np.flatnonzero(np.diff(pick, prepend=-1) != 0)
        edges = np.concatenate([first, [len(pick)]])
        spans = words.grams(SPAN_WORDS)[begins]
        within = (np.arange(len(pick)) - np.repeat(first, np.diff(edges))).astype(np.uint64)
        context = np.add.reduceat(mix(spans + within), first) if len(first) else spans
        text = np.searchsorted(words.offsets, begins[first], "right") - 1
        own = pa.array(text)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(own), batch.column("print").take(own),
             pa.array(words.grams(PHRASE_WORDS)[pick[first]].view(np.int64)),
             pa.array(begins[first] - words.offsets[text]), pa.array(mix(context).view(np.int64)),
             pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(spans.view(np.int64)))], schema=schema)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, compiled, block = None, [], None
        for whole in batches:
            # A block's phrases come before its documents.
            blocks = whole.column("block").to_numpy(zero_copy_only=False)
            borders = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                part = whole.slice(a, b - a)
                if not len(part):
                    continue
                if blocks[a] != block:
                    phrases, compiled, block = None, [], blocks[a]
                if part.column("phrases")[0].is_valid:
                    phrases = part.column("phrases")[0].values
                    # Only one automaton is held at a time; a block with more builds them anew for each slice.
                    compiled = list(automata(phrases)) if len(phrases) <= AUTOMATON_PHRASES else None
                    part = part.slice(1)
                if phrases is not None:
                    for batch in slices(iter([part])):
                        yield runs(batch, automata(phrases) if compiled is None else compiled)

    rows = phrases.select("block", "phrases").unionByName(docs.select("block", "doc_id", "print", "text"), True)
    rows = rows.repartition("block").sortWithinPartitions("block", F.col("phrases").isNull())
    return map_batches(rows, step, "doc_id long, print long, phrase long, start long, context long, spans array<long>")


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For each document with repeated spans: doc_id, print and `spans`, structs of the first word of a run
    of spans and their number. A span is repeated if an equal one begins in a document with a smaller
    doc_id or earlier in the same document."""
    runs = keep(spark, candidate_spans(docs, recurring_phrases(spark, docs)), "span-runs")
    place = F.struct("doc_id", "print", "start")
    firsts = keep(spark, runs.groupBy("context").agg(F.min(place).alias("first"), F.first("phrase").alias("phrase")),
                  "span-firsts")
    later = (runs.select("doc_id", "print", "start", "context", F.size("spans").alias("n"))
             .join(firsts.select("context", "first"), "context").where(~place.eqNullSafe(F.col("first")))
             .select("doc_id", "print", "start", "n"))
    # Runs that differ around one phrase can still share some of their spans.
    varied = firsts.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select("phrase")
    single = keep(spark, runs.select("context", "spans", place.alias("place"))
              .join(firsts.join(varied, "phrase").select("context", "first"), "context").where(F.col("place").eqNullSafe(F.col("first")))
              .select("first", F.posexplode("spans").alias("at", "span"))
              .select("span", F.struct("first.doc_id", "first.print", (F.col("first.start") + F.col("at")).alias("start"))
                      .alias("place")), "varied-spans")
    earliest = single.groupBy("span").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = single.join(earliest, "span").where(~F.col("place").eqNullSafe(F.col("first"))).select(
        "place.*", F.lit(1).alias("n"))
    found = later.union(shared).groupBy("doc_id", "print").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return keep(spark, found, "repeated-spans")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, n_words, n_removed and `kept`, its other words joined by a blank.

    Rows equal in doc_id and text are one document. A null text has no words."""
    blocks = max(1, -(-docs.count() // BLOCK_DOCUMENTS))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "print"), F.lit(blocks)).cast("int"))
    spans = repeated_spans(spark, docs).select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "spans")
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")), "left")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                # Splitting bytes takes ASCII white space alone as a border.
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if found.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    start, n = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n + SPAN_WORDS - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return map_batches(joined.select("doc_id", "text", "spans"), step,
                       "doc_id long, n_words long, n_removed long, kept string")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents: doc_id, n_words, n_removed and the SHA-256 of the words that stay."""
    found = remove_repeated_passages(spark, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
