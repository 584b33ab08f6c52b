"""Shared helpers: durable intermediate tables, Arrow mapping, and hashed words of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.session import new_workspace

# Rows in one Arrow batch, and bytes of text that one numpy pass takes. They bound a task's memory.
BATCH_ROWS = 1000
SLICE_BYTES = 4 << 20
# Bytes of one text that are split into Python words at a time.
PIECE_BYTES = 1 << 20
# Makes Spark remove the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the shared work folder and read it back.

    Later steps start from the files, so a lost executor repeats no earlier step, and values that
    depend on the partitioning (row numbers of `with_row`) stay what they were. Nothing reads the shuffle files
    of the write again, so they go with it instead of piling up over the steps."""
    path = f"{new_workspace(spark, name)}/table"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def with_row(df: DataFrame) -> DataFrame:
    """Add `row`, a unique number; use it after `keep` only. It tells equal rows and null keys apart."""
    return df.withColumn("row", F.monotonically_increasing_id())


def unused(df: DataFrame, name: str) -> str:
    """`name` with as many underscores in front as it takes to differ from all columns."""
    while name.lower() in map(str.lower, df.columns):
        name = "_" + name
    return name


def rows_in(docs: DataFrame, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of `docs` whose id and text are among `doc_id` and `print` of `found`, or are not (`left_anti`)."""
    found = found.select("doc_id", "print")
    same = docs["doc_id"].cast("long").eqNullSafe(found["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(found["print"])
    return docs.join(found, same, how)


def map_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str, rows: int = BATCH_ROWS) -> DataFrame:
    """`mapInArrow` in batches of `rows`, by default small enough for long texts. Spark reads that number when
    the plan runs, so write a result with its own number before the next call."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df.mapInArrow(step, schema)


def running_start(df: DataFrame, group: list[str], part: str, order: list[str], amount: str, into: str) -> DataFrame:
    """Add `into`: the sum of `amount` over all earlier rows of the group, in order of (`part`, *`order`).

    Each part is summed on its own and then moved by the total of the parts before it, so that no task
    holds a whole group, only one part of it or one total for each part. Group and part are never null."""
    totals = df.groupBy(*group, part).agg(F.sum(amount).alias("_total"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(c).alias(f"_{c}") for c in [*group, part]],
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    same = [F.col(c) == F.col(f"_{c}") for c in [*group, part]]
    return (local.join(totals, same)
            .withColumn(into, (F.col("_local") + F.col("_before")).cast("long"))
            .drop("_local", "_before", *[f"_{c}" for c in [*group, part]]))


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """Cut a text at spaces into parts of about `size` bytes, so that a very long one is never split into words
    at once."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        yield text[at:end] if end >= 0 else text[at:]
        at = end if end >= 0 else len(text)


# --- hashed words -----------------------------------------------------------------------------

# Byte tables for `hashed_words`: 0 separates words, any other value is the byte as it counts.
# A zero byte in a text counts as 255, which UTF-8 never uses.
SPACED = np.arange(256, dtype=np.uint8)
SPACED[0] = 255
LINES = SPACED.copy()
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
LINES[0x0A] = 0
# Letters, digits and everything outside ASCII, with A-Z in lower case.
ALNUM_LOWER = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                        for b in range(256)], np.uint8)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)  # fixed seed: equal in every task
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least n of each; the last size is kept."""
    if not _POWERS or next(iter(_POWERS)) < n:
        size = max(n, SLICE_BYTES + 1)
        both = [np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64))]
        for p in both:
            p[0] = 1
            np.multiply.accumulate(p, out=p)
        _POWERS.clear()
        _POWERS[size] = (both[0], both[1])
    return next(iter(_POWERS.values()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


@dataclass
class HashedWords:
    """Words of several texts, one after the other: 64-bit hashes, byte positions, and where texts begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # words offsets[i] to offsets[i + 1] belong to text i
    data: np.ndarray  # the bytes of all texts

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from it on."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.hashes))

    def grams(self, k: int) -> np.ndarray:
        """Hash of the k words from each word on; meaningful where `left() >= k`."""
        n = max(0, len(self.hashes) - k + 1)
        out = np.zeros(n, np.uint64)
        for j in range(k):
            out *= np.uint64(_BASE)
            out += self.hashes[j:j + n]
        return np.concatenate([mix(out), np.zeros(len(self.hashes) - n, np.uint64)])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins and ends in them; null is empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text at most, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(text))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def hashed_words(column: pa.Array, table: np.ndarray = SPACED) -> HashedWords:
    """Split whole texts at the bytes that `table` maps to 0 and hash each word.

    A word's hash is a polynomial in its bytes. Running sums over the batch give all of them at once,
    without a Python object for each word."""
    data, edges = utf8(column)
    seen = table[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = seen != 0
    first = word[1:-1] & ~word[:-2]
    last = word[1:-1] & ~word[2:]
    inner = edges[:-1][edges[:-1] < len(data)]
    first[inner] = word[1:-1][inner]
    before = inner[inner > 0] - 1
    last[before] = word[1:-1][before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[seen] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return HashedWords(hashes, starts, ends, np.searchsorted(starts, edges), data)


def picks(grams: np.ndarray, left: np.ndarray, k: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins of all spans of k + window - 1 words, and the place of the least k-gram hash in each, the
    rightmost of equals."""
    n = max(0, len(grams) - window + 1)
    least = grams[:n].copy()
    at = np.zeros(n, np.int64)
    for j in range(1, window):
        now = grams[j:j + n]
        at[now <= least] = j
        np.minimum(least, now, out=least)
    begins = np.flatnonzero(left[:n] >= k + window - 1)
    return begins, begins + at[begins]


def winnow(grams: np.ndarray, left: np.ndarray, k: int, window: int) -> np.ndarray:
    """Places of the least k-gram hash of every `window` neighbouring k-grams.

    Any passage of k + window - 1 words holds a chosen place, and equal passages hold the same ones."""
    chosen = np.zeros(len(grams), bool)
    chosen[picks(grams, left, k, window)[1]] = True
    return np.flatnonzero(chosen)
