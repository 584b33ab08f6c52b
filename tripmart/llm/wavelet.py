"""Token ids stored as wavelet matrices: one compressed blob for each shard of documents.

A shard keeps one bit-plane for each bit of an id, from the highest down. Each plane is ordered by the
planes above it, zeros before ones. With counts of ones at regular steps, a reader finds the token at a
place, how often a token occurs before a place, and where its k-th occurrence is, without decoding the
other tokens.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import keep, map_batches, running_start, slices
from tripmart.llm.tokens import token_ids, tokenizer_json

END_ID = 2
# Tokens after which a shard is closed; a longer document still stays whole.
SHARD_TOKENS = 1 << 20
# Bits between two stored counts of ones.
STEP = 512
_HEAD = struct.Struct("<4sQI")


class WaveletMatrix:
    """Rank, select and access over a sequence of token ids in compressed bit-planes."""

    def __init__(self, n: int, zeros: list[int], packed: list[bytes], steps: list[bytes]):
        self.n, self.zeros, self.packed, self.steps = n, zeros, packed, steps

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        now = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, packed, steps = [], [], []
        for level in range(bits - 1, -1, -1):
            one = (now & now.dtype.type(1 << level)) != 0
            plane = np.packbits(one, bitorder="little")
            ones = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), STEP // 8), dtype=np.uint32) \
                if len(plane) else np.zeros(0, np.uint32)
            packed.append(zstandard.compress(plane.tobytes(), 1))
            steps.append(np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4").tobytes() if len(ones) else b"")
            low = now[~one]
            zeros.append(len(low))
            now = np.concatenate([low, now[one]])
        return cls(len(ids), zeros, packed, steps)

    def to_bytes(self) -> bytes:
        out = [_HEAD.pack(b"WVM1", self.n, len(self.packed))]
        for zeros, plane, steps in zip(self.zeros, self.packed, self.steps, strict=True):
            out += [struct.pack("<QII", zeros, len(plane), len(steps)), plane, steps]
        return b"".join(out)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, n, bits = _HEAD.unpack_from(data)
        if magic != b"WVM1":
            raise ValueError("not a wavelet matrix")
        at, zeros, packed, steps = _HEAD.size, [], [], []
        for _ in range(bits):
            z, a, b = struct.unpack_from("<QII", data, at)
            at += 16
            zeros.append(z)
            packed.append(data[at:at + a])
            steps.append(data[at + a:at + a + b])
            at += a + b
        return cls(n, zeros, packed, steps)

    @cached_property
    def planes(self) -> list[np.ndarray]:
        return [np.frombuffer(zstandard.decompress(p), np.uint8) if self.n else np.zeros(0, np.uint8)
                for p in self.packed]

    @cached_property
    def counts(self) -> list[np.ndarray]:
        return [np.frombuffer(s, "<u4") for s in self.steps]

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        if i == 0:
            return 0
        step = (i - 1) // STEP
        a, b = step * STEP // 8, i // 8
        whole = int(np.bitwise_count(self.planes[level][a:b]).sum(dtype=np.int64))
        rest = int(self.planes[level][b]) & ((1 << i % 8) - 1) if i % 8 else 0
        return int(self.counts[level][step]) + whole + rest.bit_count()

    def _bits(self) -> range:
        return range(len(self.packed) - 1, -1, -1)

    def access(self, i: int) -> int:
        """The token at place i."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        token = 0
        for level in range(len(self.packed)):
            one = int(self.planes[level][i // 8]) >> i % 8 & 1
            ones = self._ones(level, i)
            i = self.zeros[level] + ones if one else i - ones
            token = token * 2 + one
        return token

    def rank(self, token: int, i: int) -> int:
        """How often the token occurs before place i."""
        if token >> len(self.packed):
            return 0
        a, b = 0, min(i, self.n)
        for level, bit in enumerate(self._bits()):
            x, y = self._ones(level, a), self._ones(level, b)
            a, b = (self.zeros[level] + x, self.zeros[level] + y) if token >> bit & 1 else (a - x, b - y)
        return b - a

    def select(self, token: int, k: int) -> int:
        """The place of the token's occurrence number k, from 0."""
        if not 0 <= k < self.rank(token, self.n):
            raise IndexError(k)
        a = 0
        for level, bit in enumerate(self._bits()):
            x = self._ones(level, a)
            a = self.zeros[level] + x if token >> bit & 1 else a - x
        i = a + k
        for level in range(len(self.packed) - 1, -1, -1):
            one = i >= self.zeros[level]
            i = self._place(level, i - self.zeros[level] if one else i, one)
        return i

    def _place(self, level: int, k: int, one: bool) -> int:
        """Place of a plane's one (or zero) number k, by halving over the counts."""
        low, high = 0, self.n
        while high - low > 1:
            mid = (low + high) // 2
            ones = self._ones(level, mid)
            low, high = (low, mid) if (ones if one else mid - ones) > k else (mid, high)
        return low

    def decode(self) -> np.ndarray:
        """All tokens in order, from the lowest plane up."""
        out = np.zeros(self.n, np.uint16 if len(self.packed) <= 16 else np.uint32)
        for level in range(len(self.packed) - 1, -1, -1):
            one = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            now = np.empty_like(out)
            now[~one] = out[:self.zeros[level]]
            now[one] = out[self.zeros[level]:] | out.dtype.type(1 << len(self.packed) - 1 - level)
            out = now
        return out


def write_token_shards(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Tokenise whole texts, add END_ID to each and write shards in ascending doc_id order.

    Each row is a shard: `part` and `number` order the shards, `doc_ids` and `ends` tell where its
    documents end in it, and `tokens` is the wavelet matrix. Null texts are empty; rows without an id
    come first; repeated ids stay side by side."""
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def shard(part: int, number: int, ids: list[np.ndarray], doc_ids: list, sizes: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum(np.concatenate(sizes))
        return pa.RecordBatch.from_pylist([{
            "part": part, "number": number, "n_tokens": int(ends[-1]), "doc_ids": doc_ids, "ends": ends.tolist(),
            "tokens": WaveletMatrix.build(np.concatenate(ids)).to_bytes()}], schema)

    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("tokens", pa.binary())])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number, held = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, sizes = [], [], []
        encoder = token_ids(model.value)
        for batch in slices(batches):
            found, starts = encoder.encode(batch.column("text"), END_ID)
            ids.append(found)
            doc_ids += batch.column("doc_id").to_pylist()
            sizes.append(np.diff(starts))
            held += len(found)
            if held >= SHARD_TOKENS:
                yield shard(part, number, ids, doc_ids, sizes)
                number, held, ids, doc_ids, sizes = number + 1, 0, [], [], []
        if doc_ids:
            yield shard(part, number, ids, doc_ids, sizes)

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    map_batches(ordered, step, "part int, number int, n_tokens long, doc_ids array<long>, ends array<long>, "
                               "tokens binary").write.parquet(path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode written shards: doc_id, start (tokens of all documents before), n_tokens, ids_crc32."""
    shards = spark.read.parquet(path)
    starts = running_start(shards.select("part", "number", "n_tokens").withColumn("all", F.lit(0)),
                           ["all"], "part", ["number"], "n_tokens", "first").select("part", "number", "first")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, doc_ids, ends, tokens = (batch.column(c)[row] for c in
                                                       ("part", "number", "doc_ids", "ends", "tokens"))
                ids = WaveletMatrix.from_bytes(tokens.as_py()).decode().astype("<u4")
                ends = ends.values.to_numpy()
                begins = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * n, pa.int32()), pa.array([number.as_py()] * n, pa.int32()),
                     doc_ids.values, pa.array(begins), pa.array(ends - begins), pa.array(crc, pa.int64())],
                    ["part", "number", "doc_id", "begin", "n_tokens", "ids_crc32"])

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    decoded = keep(spark, shards.select("part", "number", "doc_ids", "ends", "tokens").mapInArrow(
        step, "part int, number int, doc_id long, begin long, n_tokens long, ids_crc32 long"), "decoded-tokens")
    return decoded.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("first") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, and describe each document as the files hold it."""
    from tripmart.session import new_workspace

    path = f"{new_workspace(spark, 'token-shards')}/shards"
    write_token_shards(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_documents(spark, path)
