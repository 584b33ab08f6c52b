"""Weakly supervised quality rules.

Each rule votes "clean" or "junk" on a document or abstains. No rule is trusted: expectation
maximisation over all documents estimates how often each rule is right about clean documents and about
each kind of junk, and a document is kept by its posterior probability of being clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import LINES, SPACED, hashed_words, keep, map_batches, rows_in, slices, utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A measure at or below `clean` votes clean, at or above `junk` votes junk, and abstains between.
RULES = {
    "symbols per word": ("n_symbols / n_words", 0.02, 0.1),
    "upper-case share of letters": ("n_upper / greatest(n_letters, 1)", 0.15, 0.4),
    "words in repeated phrases": ("n_repeat_words / n_words", 0.2, 0.5),
    "repeated lines": ("n_dup_lines / n_lines", 0.25, 0.5),
    "words that repeat the word before": ("n_echo_words / n_words", 0.05, 0.2),
    "exclamation marks per word": ("n_exclaims / n_words", 0.05, 0.3),
    "long words": ("word_chars / n_words", 8.0, 12.0),
}
MOST_WRONG = 0.01
LEAST_SEEN = 0.9
KEEP_FROM = 0.5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters",
          "n_echo_words", "n_exclaims"]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether an equal one stands before it."""
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return count[which] > 1, later


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts in COUNTS for each text of a column, over whole texts."""
    data, edges = utf8(column)
    words, lines = hashed_words(column), hashed_words(column, LINES)

    def per_text(mask: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[borders])

    def is_any(chars: str) -> np.ndarray:
        return np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8))[data]

    own = lambda w: np.repeat(np.arange(len(column), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), w.counts())
    text, line_text = own(words), own(lines)
    filled = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    _, later = _repeated((lines.hashes + line_text)[filled])
    duplicate = np.zeros(len(filled), bool)
    duplicate[np.flatnonzero(filled)[later]] = True
    begins = np.flatnonzero(words.left() >= 3)
    again, _ = _repeated((words.grams(3) + text)[begins])
    covered = np.zeros(len(words.hashes), bool)
    for j in range(3):
        covered[begins[again] + j] = True
    echo = np.zeros(len(words.hashes), bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    return dict(zip(COUNTS, (
        words.counts(), per_text((SPACED[data] != 0) & (data & 0xC0 != 0x80), edges), per_text(is_any("#*$%&|<>"), edges),
        per_text(duplicate, lines.offsets), per_text(covered, words.offsets), per_text(filled, lines.offsets),
        per_text(upper, edges), per_text(upper | lower, edges), per_text(echo, words.offsets),
        per_text(is_any("!"), edges)), strict=True))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the counts of every whole text and its hash as `print`; a null text counts as empty."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "print"]).columns, *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                ["doc_id", "print", *COUNTS])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    return map_batches(texts, step, "doc_id long, print long, " + ", ".join(f"{c} long" for c in COUNTS))


def votes() -> F.Column:
    """One digit for each rule: 0 abstains, 1 votes junk, 2 votes clean. All abstain on a text without words."""
    parts = [f"CASE WHEN n_words = 0 THEN '0' WHEN {what} >= {junk}D THEN '1' WHEN {what} <= {clean}D THEN '2' "
             "ELSE '0' END" for what, clean, junk in RULES.values()]
    return F.expr(f"concat({', '.join(parts)})")


def estimate(patterns: list[str], counts: list[int], rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over vote patterns: the probability of "clean" for each pattern, and how
    often each rule says junk when it votes, for clean documents (row 0) and for each kind of junk.

    A document is clean or has one main defect, and each defect has its own rule. All rates and shares
    are estimated. Two bounds keep the classes from trading places: a rule calls at most MOST_WRONG of
    clean documents junk, and sees at least LEAST_SEEN of its own defect."""
    vote = np.array([[int(c) for c in p] for p in patterns]).reshape(-1, len(RULES))
    n = np.array(counts, float)
    own = np.eye(1 + len(RULES), len(RULES), -1, bool)
    junk = np.where(own, 0.95, 0.1)
    junk[0] = MOST_WRONG / 2
    share = np.full(len(junk), 0.3 / len(RULES))
    share[0] = 0.7
    start, begun = junk.copy(), share.copy()
    for _ in range(rounds):
        odds = np.log(share) + (vote == 1) @ np.log(junk).T + (vote == 2) @ np.log(1 - junk).T
        each = np.exp(odds - odds.max(axis=1, keepdims=True, initial=-np.inf))
        each /= each.sum(axis=1, keepdims=True)
        weight = each.T * n
        # One imagined vote keeps rates defined where a rule never voted.
        now = (weight @ (vote == 1) + start) / (weight @ (vote > 0) + 1)
        now[0] = np.minimum(now[0], MOST_WRONG)
        now[own] = np.maximum(now[own], LEAST_SEEN)
        share = (weight.sum(axis=1) + 10 * begun) / (n.sum() + 10)
        done = np.abs(now - junk).max() < 1e-9
        junk = now
        if done:
            break
    return each[:, 0], junk


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each document: its counts, base_failed, kept and clean_probability.

    Texts with fewer than MIN_WORDS words, null and empty ones included, fail the base rules. Repeated
    rows are judged alike. The driver sees the counts of vote patterns, at most 3 ** rules numbers."""
    measured = keep(spark, measure_documents(docs).withColumn("votes", votes()), "measured-documents")
    patterns = measured.groupBy("votes").count().orderBy("votes").collect()
    clean, _ = estimate([r[0] for r in patterns], [r[1] for r in patterns])
    verdicts = spark.createDataFrame([(r[0], float(p)) for r, p in zip(patterns, clean, strict=True)],
                                     "votes string, clean_probability double")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured.join(F.broadcast(verdicts), "votes").withColumn("base_failed", failed)
            .select("doc_id", *COUNTS[:5], "base_failed",
                    (~F.col("base_failed") & (F.col("clean_probability") >= KEEP_FROM)).alias("kept"),
                    "clean_probability", "votes", "print"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents."""
    return judge(spark, spark.read.parquet(f"{folder}/documents.parquet"))


def clean_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that are kept, unchanged. Rows with one doc_id or none are judged by their own text."""
    return rows_in(docs, judge(spark, docs).where("kept"))
