"""Near-duplicate documents by SimHash, found by pigeonring filtering.

A document's fingerprint has 64 bits, each set if it is set in over half of the hashes of its 3-word shingles.
Fingerprints that differ in 3 bits or fewer are linked, and linked documents form components.

To find the links, a fingerprint is a ring of 8 segments. If two of them differ in 3 bits, then from some
segment on, every chain of l consecutive segments differs in at most l * 3 / 8 bits. So the first two segments
of that chain are equal, and at most one of the next three differs. Each fingerprint is filed under the equal
segments of every such chain, and only fingerprints filed together are compared, longer chains first.

A crowd of similar texts files many fingerprints together. There, fingerprints are first linked through the
values that lie one bit beside them: whoever shares such a value differs in two bits at most. That takes 65 rows
for each fingerprint, however large the crowd. Afterwards only fingerprints of different components are compared.

Spark takes the many rows of a fingerprint for as small as the fingerprint itself and would send all of them through
the driver, so these joins ask for a merge join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import keep, map_batches, pieces
from tripmart.llm.near_dedup import connected

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
MAX_DIFFERENCE = 3
SEGMENTS = 8
SEGMENT_BITS = BITS // SEGMENTS
# The bits in which the first l segments of a chain may differ, for l from 1 on.
BUDGETS = [n * MAX_DIFFERENCE // SEGMENTS for n in range(1, SEGMENTS + 1)]
# Fingerprints filed together from which on they count as a crowd. It changes the plan, not the result.
CROWD = 256

_BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_FILED = ["start", "skipped", "held"]


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """The bytes of all shingles' hashes, 8 in a row. A text of fewer words is one shingle."""
    words: list[bytes] = []
    short = True
    for piece in pieces(text.lower().translate(_BLANKS)):
        words += piece.split()
        if len(words) >= SHINGLE_WORDS:
            short = False
            shingles = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))
            hashes = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
            yield np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8)
            words = words[1 - SHINGLE_WORDS:]
    if short and words:
        yield np.frombuffer(xxhash.xxh64_digest(b" ".join(words), HASH_SEED), np.uint8).reshape(1, -1)


def fingerprint(text: bytes | None) -> int:
    """A text's fingerprint as a signed number; 0 without words."""
    n, counts = 0, np.zeros(BITS, np.int64)
    for hashes in shingle_hashes(text or b""):
        n += len(hashes)
        counts += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of each whole text."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array(map(fingerprint, batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints],
                                             ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return map_batches(texts, step, "doc_id long, fingerprint long")


def _turned(number: str) -> str:
    """SQL for a number whose ring of segments begins at segment `start`."""
    return (f"(shiftrightunsigned({number}, start * {SEGMENT_BITS}) | "
            f"shiftleft({number}, {BITS} - start * {SEGMENT_BITS}))")


def filed(nodes: DataFrame) -> DataFrame:
    """A row of `nodes` for each chain: its first segment, the segment that may differ, and the equal ones."""
    equal, loose = BUDGETS.count(0), BUDGETS.count(1)
    segment = (1 << SEGMENT_BITS) - 1
    whole = (1 << SEGMENT_BITS * (equal + loose)) - 1
    masks = [whole - (segment << SEGMENT_BITS * (equal + k)) for k in range(loose)]
    turned = nodes.select("*", F.explode(F.array(*map(F.lit, range(SEGMENTS)))).alias("start"))
    turned = turned.withColumn("_ring", F.expr(_turned("fingerprint")))
    held = F.posexplode(F.array(*[F.col("_ring").bitwiseAND(F.lit(m)) for m in masks])).alias("skipped", "held")
    return turned.select(*nodes.columns, "start", held)


def _within_budgets(a: str, b: str) -> Column:
    """Whether two filed fingerprints keep the budget of every chain from `start` on, the whole ring included."""
    turned = _turned(f"({a} ^ {b})")
    checks = []
    for most in range(1, MAX_DIFFERENCE + 1):
        length = len(BUDGETS) - BUDGETS[::-1].index(most)
        mask = -1 if length == SEGMENTS else (1 << SEGMENT_BITS * length) - 1
        checks.append(f"bit_count({turned} & {mask}L) <= {most}")
    return F.expr(" AND ".join(checks))


def _crowd_links(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Links (`a`, `b`) that join all fingerprints of crowds which differ in two bits or fewer."""
    index = filed(nodes)
    crowds = index.groupBy(*_FILED).agg(F.count("*").alias("n")).where(F.col("n") > CROWD)
    members = keep(spark, index.join(crowds, _FILED, "left_semi").select("fingerprint").distinct(), "simhash-crowds")
    beside = [F.lit(0), *[F.lit(1 << k if k < BITS - 1 else -(1 << k)) for k in range(BITS)]]
    beside = F.array(*[F.col("fingerprint").bitwiseXOR(b.cast("long")) for b in beside])
    near = members.select("fingerprint", F.explode(beside).alias("near"))
    first = near.groupBy("near").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a < b")
    return near.hint("merge").join(first.select("near", "a"), "near").where("fingerprint != a").select(
        "a", F.col("fingerprint").alias("b")).distinct()


def _links_between(known: DataFrame) -> DataFrame:
    """Links (`a`, `b`) between the components that `known` gives as `root` of each `fingerprint`."""
    index = filed(known)
    # What is filed together with other components than its least: any pair to compare holds one of these.
    mixed = index.groupBy(*_FILED).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = index.join(mixed.select(*_FILED, "low").hint("merge"), _FILED).where("root != low").select(
        *_FILED, F.col("fingerprint").alias("a"), F.col("root").alias("a_root"))
    pairs = apart.join(index.hint("merge"), _FILED).where(
        (F.col("a_root") != F.col("root")) & _within_budgets("a", "fingerprint"))
    return pairs.select("a", F.col("fingerprint").alias("b")).distinct()


def linked(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """`node` and `root`, equal for all fingerprints of a component, for those that have a link.

    nodes: the column `fingerprint`, without repeats."""
    close = keep(spark, _crowd_links(spark, nodes), "simhash-crowd-links")
    roots = connected(spark, close)
    known = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    links = _links_between(keep(spark, known, "simhash-nodes"))
    return connected(spark, links.unionByName(close))


def near_components(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, fingerprint (16 hex digits) and component_id, the least doc_id that
    links lead to.

    Null and empty texts have the fingerprint 0, which is linked like any other. Repeated rows stay; documents
    without an id join components but name none."""
    prints = keep(spark, fingerprints(docs), "simhash-fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = linked(spark, nodes.select("fingerprint"))
    named = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    components = named.groupBy("root").agg(F.min("least").alias("component_id"))
    owner = named.join(components, "root").select("fingerprint", "component_id")
    return prints.join(owner, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and components of all documents."""
    return near_components(spark, spark.read.parquet(f"{folder}/documents.parquet"))
