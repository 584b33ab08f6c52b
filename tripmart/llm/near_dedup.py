"""Near-duplicate documents by Order MinHash.

A document is its sequence of 5-word shingles, each labelled with how often it occurred before. A sketch
takes the shingles with the least hashes and keeps them in text order, so two documents share a sketch
when they share shingles in the same order. One changed word breaks five shingles, so a short document gets its
sketches from single words instead: one for every choice of words that a near copy can leave, so all near copies
among them meet. Documents that share a sketch are aligned word by word within a band, and count as near copies
if they share 0.8 of their words in the same order.

Equal texts are one node. In a group with a common sketch, texts are first aligned with a leader only, and
matches are joined to classes. Groups that still hold several classes get more leaders, and in the end
all pairs between different classes of a group are aligned, but for those that parities of their words rule
out. So a large group of copies takes about one alignment for each copy, and no two classes that belong
together stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import HashedWords, hashed_words, keep, map_batches, mix, rows_in, slices, unused

SHINGLE_WORDS = 5
# Similarity as a fraction, so that limits are exact: 4 / 5 of all words of both texts, shared ones counted once.
ABOVE, BELOW = 4, 5
# Shingles in each of the sketches of a text. Edits that are spread evenly over a text can break most shingles at
# this similarity, so a pair can miss each other; real copies seldom do.
SKETCHES = 20
SAMPLED = 3
# Texts of up to this many words have sketches of single words, and never miss each other.
SHORT = 18
SHORT_SAMPLED = 4
# Texts with which each group is aligned before all its pairs are, by round. A text that misses one leader of a large
# class mostly matches another.
LEADERS = (1, 4, 16)
# Numbers of 64 bits in a parity.
PARITY_WORDS = 16


def shingles(words: HashedWords, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingles of k words of all texts, and where each text begins in them. A text of fewer words is one."""
    counts = words.counts()
    size = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(size)])
    own = np.repeat(np.arange(len(counts)), size)
    at = words.offsets[own] + np.arange(offsets[-1]) - offsets[own]
    grams = words.grams(k)[at] if len(at) else np.zeros(0, np.uint64)
    for text in np.flatnonzero((counts > 0) & (counts < k)).tolist():
        a, b = words.offsets[text], words.offsets[text + 1]
        part = np.array([b - a], np.uint64)
        for h in words.hashes[a:b]:
            part = mix(part * np.uint64(31) ^ h)
        grams[offsets[text]] = part[0]
    keyed = grams + own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keyed, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keyed[order[1:]] != keyed[order[:-1]]
    run = np.arange(len(order))
    before = np.empty(len(order), np.int64)
    before[order] = run - np.maximum.accumulate(np.where(new, run, 0))
    return np.where(before > 0, mix(grams + before.astype(np.uint64)), grams), offsets


def sketches(labelled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SKETCHES hashes for each text with at least one shingle; the other rows are 0.

    A text of at most SAMPLED shingles takes all of them into each sketch."""
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), SKETCHES), np.uint64)
    rows = np.flatnonzero(sizes)
    if not len(rows):
        return out
    begins, sizes = offsets[rows], sizes[rows]
    seeds = np.random.default_rng(11).integers(1, 2**63, (SKETCHES, 2), np.uint64) | np.uint64(1)
    highest = np.uint64(2**64 - 1)
    for k, (add, times) in enumerate(seeds):
        value = (labelled ^ add) * times
        value ^= value >> np.uint64(32)
        chosen = np.empty((len(rows), SAMPLED), np.int64)
        for j in range(SAMPLED):
            least = np.minimum.reduceat(value, begins)
            at = np.flatnonzero(value == np.repeat(least, sizes))
            at = at[np.searchsorted(at, begins)]
            # Texts that ran out of shingles repeat their first.
            chosen[:, j] = np.where(j < sizes, at, begins)
            value[at] = highest
        chosen.sort(axis=1)
        sketch = np.full(len(rows), k, np.uint64)
        for j in range(SAMPLED):
            sketch = mix(sketch * np.uint64(31) + labelled[chosen[:, j]])
        out[rows, k] = sketch
    return out


def short_sketches(hashes: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sketches of the texts of 1 to SHORT words: numbers of texts, and a row of hashes for each of them.

    A similar text lacks at most a fifth of a text's n words. So the SHORT_SAMPLED least of the shared ones are
    among the n // 5 + SHORT_SAMPLED least of either text, and all choices of so many from these are sketches."""
    sizes = np.diff(offsets)
    out = []
    for n in range(1, SHORT + 1):
        rows = np.flatnonzero(sizes == n)
        if not len(rows):
            continue
        own = hashes[offsets[rows][:, None] + np.arange(n)]
        first = np.argsort(own, axis=1, kind="stable")[:, :n * (BELOW - ABOVE) // BELOW + SHORT_SAMPLED]
        own = np.take_along_axis(own, np.sort(first, axis=1), axis=1)
        hashed = []
        for chosen in combinations(range(own.shape[1]), min(n, SHORT_SAMPLED)):
            sketch = np.full(len(rows), SKETCHES, np.uint64)
            for j in chosen:
                sketch = mix(sketch * np.uint64(31) + own[:, j])
            hashed.append(sketch)
        out.append((rows, np.stack(hashed, axis=1)))
    return out


def all_sketches(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of all texts, one text after the other, and their number for each text."""
    # Texts that are similar to short ones only need no drawn sketches.
    drawn = np.flatnonzero(words.counts() * BELOW >= (SHORT + 1) * ABOVE)
    parts = [(drawn, sketches(*shingles(words))[drawn]), *short_sketches(words.hashes, words.offsets)]
    owner = np.concatenate([np.repeat(rows, hashed.shape[1]) for rows, hashed in parts])
    hashed = np.concatenate([hashed.ravel() for _, hashed in parts])
    return hashed[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words.offsets) - 1)


def parities(labelled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """PARITY_WORDS numbers for each text, of whose bits every labelled word flips one; 0 without words.

    Two parities differ in at most as many bits as the texts have words that are not shared."""
    out = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    rows = np.flatnonzero(np.diff(offsets))
    if len(rows):
        bit = np.uint64(1) << (labelled >> np.uint64(58))
        part = (labelled >> np.uint64(32)) % np.uint64(PARITY_WORDS)
        for k in range(PARITY_WORDS):
            out[rows, k] = np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), offsets[rows])
    return out


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The most words that a and b share in the same order, at places that differ by `band` at most or little more.

    Bit j of `row` is 0 where one more word is shared once word j of b is there. So one word of a takes a few
    operations on whole numbers instead of a step for each word of b. Only the bits within the band are held."""
    shared = low = high = row = 0
    block = max(band, 4096)
    for first in range(0, len(a), block):
        part = a[first:first + block].tolist()
        begin, end = max(0, first - band), min(len(b), first + len(part) + band)
        gone = begin - low
        shared += gone - (row & ((1 << gone) - 1)).bit_count()
        row = row >> gone | ((1 << end - high) - 1) << (high - begin)
        low, high = begin, end
        places: dict[int, int] = {}
        for j, word in enumerate(b[low:high].tolist()):
            places[word] = places.get(word, 0) | 1 << j
        window = (1 << high - low) - 1
        for word in part:
            if hit := row & places.get(word, 0):
                row = (row + hit | row - hit) & window
    return shared + high - low - row.bit_count()


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the best alignment of two sequences of words shares at least 0.8 of all words.

    Such an alignment skips at most a ninth of both texts, which bounds how far places can differ."""
    both = len(a) + len(b)
    band = both * (BELOW - ABOVE) // (ABOVE + BELOW)
    n = min(len(a), len(b))
    if abs(len(a) - len(b)) > band:
        return False
    different = a[:n] != b[:n]
    head = int(different.argmax()) if different.any() else n
    a, b, n = a[head:], b[head:], n - head
    different = a[len(a) - n:][::-1] != b[len(b) - n:][::-1]
    tail = int(different.argmax()) if different.any() else n
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    least = -(-both * ABOVE // (ABOVE + BELOW)) - head - tail
    if least <= 0:
        return True
    words, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    if counts[counts > 1].sum() < 2 * least:  # too few words occur on both sides
        return False
    return aligned_words(a, b, band) >= least


def sketched(docs: DataFrame) -> DataFrame:
    """doc_id, print, sketches (none for a text without words), number n of words and parity of each whole text."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hashed_words(batch.column("text"))
            found, size = all_sketches(words)
            labelled, offsets = shingles(words, 1)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()),
                                             pa.array(found.view(np.int64)))
            parity = pa.array(parities(labelled, offsets).ravel().view(np.int64))
            edges = pa.array(np.arange(len(offsets)) * PARITY_WORDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("print"), lists, pa.array(np.diff(offsets), pa.int64()),
                 pa.ListArray.from_arrays(edges, parity)], ["doc_id", "print", "sketches", "n", "parity"])

    return map_batches(docs, step, "doc_id long, print long, sketches array<long>, n long, parity array<long>")


def _possible(a: str, b: str) -> Column:
    """Whether two texts (structs of n and parity) can be similar, by how many words differ at least."""
    differing = sum(F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY_WORDS))
    return differing * (ABOVE + BELOW) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (BELOW - ABOVE)


def _aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`) of prints whose texts are similar."""
    side = lambda name: texts.select(F.col("print").alias(name), F.col("text").alias(f"{name}_text"))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole]), "a_text"):
                sequences = []
                for name in ("a_text", "b_text"):
                    # Pairs with one leader come together: its text is hashed once for all of them.
                    coded = batch.column(name).dictionary_encode()
                    words = hashed_words(coded.dictionary)
                    sequences.append([words.hashes[words.offsets[k]:words.offsets[k + 1]] for k in coded.indices.to_pylist()])
                yield batch.select(["a", "b"]).filter(pa.array([similar(*p) for p in zip(*sequences, strict=True)],
                                                               pa.bool_()))

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text"), step,
                       "a long, b long")


def similar_texts(spark: SparkSession, docs: DataFrame, prints: DataFrame) -> DataFrame:
    """`print` and `root` of all texts that share a class with another text. prints: from `sketched`."""
    nodes = prints.where(F.size("sketches") > 0).groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketches").alias("sketches"), F.first(F.struct("n", "parity")).alias("it"))
    index = keep(spark, nodes.select("print", "doc_id", F.explode("sketches").alias("sketch")), "sketch-index")
    shared = index.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1").select("sketch")
    members = keep(spark, index.join(shared, "sketch"), "sketch-groups")
    used = members.select("print", "doc_id").distinct()
    texts = keep(spark, docs.join(used, (docs["print"] == used["print"]) & docs["doc_id"].eqNullSafe(used["doc_id"]),
                                  "left_semi").select("print", "text"), "member-texts")
    traits = nodes.select("print", "it").join(used.select("print"), "print", "left_semi")
    members = keep(spark, members.select("sketch", "print").join(traits, "print"), "sketch-members")
    roots = spark.createDataFrame([], "node long, root long")
    links = tested = spark.createDataFrame([], "a long, b long")
    for leaders in (*LEADERS, None):
        now = members.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
            "sketch", "print", "it", F.coalesce("root", "print").alias("root"))
        groups = now.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high"), *[
            F.min(F.struct(F.xxhash64("print", F.lit(leaders), F.lit(k)).alias("draw"), F.col("print").alias("x"),
                           F.col("root").alias("x_root"), F.col("it").alias("x_it"))).alias(f"l{k}")
            for k in range(leaders or 0)]).where("low < high")
        if leaders:
            drawn = F.array(*[f"l{k}" for k in range(leaders)])
            groups = groups.select("sketch", F.explode(drawn).alias("l")).select("sketch", "l.x", "l.x_root", "l.x_it")
            apart = F.col("root") != F.col("x_root")
        else:
            apart = F.col("root") < F.col("x_root")  # each pair once
            groups = now.join(groups.select("sketch"), "sketch").select(
                "sketch", F.col("print").alias("x"), F.col("root").alias("x_root"), F.col("it").alias("x_it"))
        pairs = (now.join(groups, "sketch").where(apart & _possible("it", "x_it"))
                 .select(F.least("x", "print").alias("a"), F.greatest("x", "print").alias("b")).distinct())
        pairs = keep(spark, pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            continue
        tested = tested.union(pairs)
        links = links.union(keep(spark, _aligned(pairs, texts), "matches"))
        roots = connected(spark, links)
    return roots.withColumnRenamed("node", "print")


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """`node` and `root`, the least node that links (`a`, `b`) lead to. Each round takes the least root among
    neighbours and then the root's own root, until nothing changes."""
    edges = keep(spark, links.union(links.select("b", "a")).distinct(), "edges")
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    while True:
        roots = keep(spark, roots, "roots")
        theirs = roots.select(F.col("node").alias("b"), F.col("root").alias("other"))
        lowest = edges.join(theirs, "b").groupBy(F.col("a").alias("node")).agg(F.min("other").alias("other"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        now = keep(spark, roots.join(lowest, "node").join(above, "root").select(
            "node", F.least("root", "other", "above").alias("root"),
            (F.least("root", "other", "above") < F.col("root")).alias("moved")), "roots")
        roots = now.select("node", "root")
        if now.where("moved").isEmpty():
            return roots


def near_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, print, class_id (the least doc_id of its class), n_texts (different
    texts in the class) and n_rows (rows with this id and text).

    Equal texts share a class. Texts without words, null ones included, are alone. Documents without an
    id join classes but name none."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    prints = keep(spark, sketched(docs), "sketches")
    roots = similar_texts(spark, docs.where("text IS NOT NULL"), prints)
    texts = (prints.groupBy("print").agg(F.min("doc_id").alias("least"), F.max(F.size("sketches")).alias("filled"))
             .join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    classes = texts.groupBy("root").agg(F.min("least").alias("class_id"), F.count("*").alias("n_texts"))
    rows = prints.groupBy("doc_id", "print").agg(F.count("*").alias("n_rows"))
    return (rows.join(texts, "print").join(classes, "root").select(
        "doc_id", "print", F.when(F.col("filled") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
        "n_texts", "n_rows"))


def without_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least doc_id. Repeated rows count once; documents
    without an id go if their class has one with an id."""
    first = keep(spark, near_classes(spark, docs).where("doc_id <=> class_id"), "first-copies")
    key = [unused(docs, "id"), unused(docs, "print")]
    again = (rows_in(docs, first.where("n_rows > 1")).withColumn(key[0], F.col("doc_id")).withColumn(key[1], F.xxhash64("text"))
             .dropDuplicates(key).select(docs.columns))
    return rows_in(docs, first.where("n_rows = 1")).unionByName(again)


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their class: doc_id, class_id, n_texts."""
    found = near_classes(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_rows")))).select(
        "doc_id", "class_id", "n_texts")
