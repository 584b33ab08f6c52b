"""Remove lines that repeat an earlier line, exactly or nearly.

Lines are sets of words. Two lines match from a Jaccard similarity of 0.8. The words of each line are
ordered from rare to frequent, so that two matching lines share a word in a short prefix; lines meet by
those words. Length, position and a 128-bit parity sketch of each set rule out nearly all other pairs there.
The pairs that are left meet longer sketches next, so that word sets travel only for pairs that are nearly sure to match.

Equal sets are one class. Small groups of classes that share a prefix word are compared as they come out of
the shuffle. In larger groups a class first meets the earliest one. Of all classes that it may match by then, its words
are compared with the earliest alone, and with the others, those of larger groups too, only if that one does not match.
So large groups of near copies are settled in about one comparison each, and no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import SPACED, hashed_words, keep, map_batches, mix, slices, unused, utf8

# Similarity as a fraction, so that limits are exact integers: 4 / 5.
ABOVE, BELOW = 4, 5
# Words are counted by this many bits of their hash, so the counts have a fixed size: 4 million numbers.
COUNTED_BITS = 22
CODE_BITS = 32
# Lines that share a word are compared on the spot in groups up to this size.
SMALL_GROUP = 256
# Numbers of 64 bits in the longer sketch of a set. It tells large sets apart that a shorter one cannot.
SKETCH = 8


def rarity(docs: DataFrame) -> tuple[np.ndarray, int]:
    """For each value of the first COUNTED_BITS bits of a word's hash, its rank from rare to frequent; and the
    first rank of a word that may occur twice.

    The words of all texts are counted. Any fixed order of words gives the same matches; this one keeps the
    groups that share a word small."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in slices(batches):
            part = hashed_words(batch.column("text"), SPACED).hashes >> np.uint64(64 - COUNTED_BITS)
            counts += np.bincount(part.astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["part", "n"])

    counted = map_batches(docs.select("text"), step, "part int, n long").groupBy("part").agg(F.sum("n").alias("n"))
    counted = keep(docs.sparkSession, counted, "word-counts").toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[counted["part"].to_numpy()] = counted["n"].to_numpy()
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
    return ranks, int(np.count_nonzero(counts < 2))


def line_sets(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """One row for each line with a word: doc_id, print, line, set (a hash of its word set), words (codes of
    its distinct words, rare ones first), their number n_words, and parity and parity_2: 64 bits each, of which
    each word flips one. They differ in at most as many bits as their sets differ in words.

    A code is 32 bits of the word's hash, of which the first COUNTED_BITS are replaced by their rank. The set's
    hash and parity are made from the words' whole hashes."""
    rest = CODE_BITS - COUNTED_BITS

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hashed_words(batch.column("text"), SPACED)
            # Line breaks before each byte. With the number of the text they number the lines of the batch.
            breaks = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
            of = np.repeat(np.arange(len(batch)), words.counts())
            line = breaks[words.starts] + of
            part = (words.hashes >> np.uint64(32)).astype(np.int64)
            code = (ranks[part >> rest].astype(np.int64) << rest) + (part & ((1 << rest) - 1)) - 2**31
            both, at = np.unique((line << 32) + code + 2**31, return_index=True)
            line, code = both >> 32, (both & 0xFFFFFFFF) - 2**31
            filled, begin, size = np.unique(line, return_index=True, return_counts=True)
            edges = np.concatenate([begin, [len(both)]])
            hashed = mix(words.hashes[at] + np.uint64(0x9E3779B97F4A7C15))
            sets = mix(np.add.reduceat(hashed, begin)) if len(begin) else hashed
            bits, second = np.uint64(1) << (hashed >> np.uint64(58)), (hashed & np.uint64(1)).astype(bool)
            parities = [np.where(second == k, bits, np.uint64(0)) for k in (False, True)]
            parities = [np.bitwise_xor.reduceat(p, begin) if len(begin) else p for p in parities]
            text = of[at[begin]]
            # Line numbers count all lines of the text, empty ones too.
            number = filled - text - breaks[utf8(batch.column("text"))[1][text]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), batch.column("print").take(pa.array(text)),
                 pa.array(number, pa.int64()), pa.array(sets.view(np.int64)), pa.array(size, pa.int32()),
                 *[pa.array(p.view(np.int64)) for p in parities],
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(code, pa.int32()))],
                ["doc_id", "print", "line", "set", "n_words", "parity", "parity_2", "words"])

    return map_batches(docs.select("doc_id", "print", "text"), step, "doc_id long, print long, line long, set long, "
                       "n_words int, parity long, parity_2 long, words array<int>")


def _possible(a, b, least, greatest, differing):
    """Whether two index rows with one word can belong to matching sets that share no word before it: by length, by
    what can be shared from that word on, and by the number of words in which the sets must differ at least.

    Two matching sets pass at the first word that they share. Takes columns or arrays, with the functions that fit them."""
    both = a["n"] + b["n"]
    shared = least(a["n"] - a["at"], b["n"] - b["at"])
    return ((least(a["n"], b["n"]) * BELOW >= greatest(a["n"], b["n"]) * ABOVE)
            & (shared * (ABOVE + BELOW) >= both * ABOVE)
            & ((differing(a["parity"], b["parity"]) + differing(a["parity_2"], b["parity_2"])) * (ABOVE + BELOW)
               <= both * (BELOW - ABOVE)))


def _possible_rows(a: str, b: str) -> Column:
    return _possible(F.col(a), F.col(b), F.least, F.greatest, lambda x, y: F.bit_count(x.bitwiseXOR(y)))


def by_size(spark: SparkSession, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The index rows of words with at most SMALL_GROUP rows, and the members of all larger groups: word, the
    row as `x` and the group's earliest row as `lead`, which is no member itself.

    Groups are counted and led by aggregates that start before any shuffle, so no task takes a whole large
    group."""
    large = keep(spark, index.groupBy("word").agg(F.count("*").alias("rows")).where(F.col("rows") > SMALL_GROUP)
                 .select("word"), "frequent-words")
    row = F.struct("id", *[c for c in index.columns if c not in ("word", "id")])
    leads = keep(spark, index.join(large, "word", "left_semi").groupBy("word").agg(F.min(row).alias("lead")), "group-leads")
    members = index.select("word", row.alias("x")).join(leads, "word").where("lead.id < x.id")
    return index.join(large, "word", "left_anti"), members


def small_groups(index: DataFrame) -> DataFrame:
    """`early` and `late` of each possible pair of rows with one word. No word has more than SMALL_GROUP rows."""
    names = ["word", "id", "n", "parity", "parity_2", "at"]

    def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(a ^ b).astype(np.int64)

    def settle(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        early, late = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        left = np.arange(len(rows["word"]))
        for back in range(1, SMALL_GROUP):
            # Rows are sorted by word, so those with an equal one `back` places before are in one group with it.
            left = left[left >= back]
            left = left[rows["word"][left] == rows["word"][left - back]]
            if not len(left):
                break
            # The sketches rule out most pairs, so the rest is looked at for few.
            apart = sum(np.bitwise_count(rows[k][left] ^ rows[k][left - back]).astype(np.int32) for k in ("parity", "parity_2"))
            near = left[apart * (ABOVE + BELOW) <= (rows["n"][left] + rows["n"][left - back]) * (BELOW - ABOVE)]
            a, b = ({k: v[at] for k, v in rows.items()} for at in (near - back, near))
            fits = _possible(a, b, np.minimum, np.maximum, differing)
            early.append(a["id"][fits])
            late.append(b["id"][fits])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(early)), pa.array(np.concatenate(late))], ["early", "late"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}  # rows of a group that may go on
        for batch in batches:
            if not len(batch):
                continue
            rows = {k: batch.column(k).to_numpy() for k in names}
            rows |= {k: rows[k].view(np.uint64) for k in ("parity", "parity_2")}
            if held:
                rows = {k: np.concatenate([held[k], rows[k]]) for k in names}
            end = np.searchsorted(rows["word"], rows["word"][-1])
            held = {k: v[end:] for k, v in rows.items()}
            yield settle({k: v[:end] for k, v in rows.items()})
        if held:
            yield settle(held)

    dealt = index.select(names).repartition("word").sortWithinPartitions("word", "id")
    return map_batches(dealt, step, "early long, late long", rows=50_000)


def sketched(sets: DataFrame) -> DataFrame:
    """id, n and sketch of sets given by id and words: SKETCH numbers of 64 bits, of which each word flips one."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            words = batch.column("words")
            size = words.value_lengths().to_numpy()
            begin = np.cumsum(size) - size
            hashed = mix(words.flatten().to_numpy().astype(np.uint64))
            bits, part = np.uint64(1) << (hashed & np.uint64(63)), hashed >> np.uint64(32)
            sketch = np.stack([np.bitwise_xor.reduceat(np.where(part % np.uint64(SKETCH) == k, bits, np.uint64(0)), begin)
                               for k in range(SKETCH)], axis=1)
            edges = np.arange(len(batch) + 1, dtype=np.int32) * SKETCH
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(sketch.ravel().view(np.int64)))], ["id", "n", "sketch"])

    return map_batches(sets.select("id", "words"), step, "id long, n int, sketch array<long>")


def _matches(spark: SparkSession, pairs: DataFrame, classes: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (`early`, `late`) whose sets are similar enough, by comparing all their words.

    A pair first meets the sketches of both sets, which differ in at most as many bits as the sets in words."""
    used = pairs.select(F.explode(F.array("early", "late")).alias("id")).distinct().join(classes.select("id", "set"), "id")
    # Stored first, so that Spark knows how few these are before it decides to shuffle the words of all lines.
    used = keep(spark, used, "compared-sets")
    words = keep(spark, lines.select("set", "words").join(used, "set").groupBy("id").agg(F.first("words").alias("words")),
                 "compared-lines")
    sketches = keep(spark, sketched(words), "line-sketches")

    def side(of: DataFrame, name: str) -> DataFrame:
        return of.select(F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in of.columns if c != "id"])

    differing = " + ".join(f"bit_count(early_sketch[{k}] ^ late_sketch[{k}])" for k in range(SKETCH))
    near = F.expr(differing) * (ABOVE + BELOW) <= (F.col("early_n") + F.col("late_n")) * (BELOW - ABOVE)
    likely = keep(spark, pairs.join(side(sketches, "early"), "early").join(side(sketches, "late"), "late").where(near)
                  .select("early", "late"), "likely-pairs")
    shared = F.size(F.array_intersect("early_words", "late_words"))
    either = F.size("early_words") + F.size("late_words") - shared
    return keep(spark, likely.join(side(words, "early"), "early").join(side(words, "late"), "late")
                .where(BELOW * shared >= ABOVE * either).select("early", "late"), "line-matches")


def line_classes(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """One row for each set: id, set, first (the place of its first line), n_words, both parities and prefix. Ids rise
    with the places."""
    # A matching set has at least 4/5 of the words, so one of the first n - ceil(4n/5) + 1 is shared.
    n = F.col("n_words")
    prefix = F.slice("words", F.lit(1), n - F.ceil(n * ABOVE / BELOW).cast("int") + 1)
    sets = lines.groupBy("set").agg(F.min(F.struct("doc_id", "print", "line")).alias("first"),
                                    F.first(F.struct("n_words", "parity", "parity_2", prefix.alias("prefix"))).alias("it"))
    return keep(spark, sets.repartitionByRange("first").sortWithinPartitions("first")
                .select(F.monotonically_increasing_id().alias("id"), "set", "first", "it.*"), "line-classes")


def near_repeats(spark: SparkSession, lines: DataFrame, classes: DataFrame, repeating: int = 0) -> DataFrame:
    """`id` of all classes whose set matches one that first occurs earlier. Words with ranks below `repeating`
    occur once, so no two lines meet by them."""
    # Sets of fewer words match equal ones only; four words also match five that contain them.
    index = classes.where(F.col("n_words") >= ABOVE).select(
        "id", F.col("n_words").alias("n"), "parity", "parity_2", F.posexplode("prefix").alias("at", "word")).where(
        F.col("word") >= (repeating << CODE_BITS - COUNTED_BITS) - (1 << CODE_BITS - 1))
    small, members = by_size(spark, index)
    to_lead = members.where(_possible_rows("lead", "x")).select(F.col("lead.id").alias("early"), F.col("x.id").alias("late"))
    pairs = keep(spark, small_groups(small).union(to_lead).distinct(), "line-pairs")
    first = keep(spark, pairs.groupBy("late").agg(F.min("early").alias("early")).select("early", "late"), "first-pairs")
    found = keep(spark, _matches(spark, first, classes, lines).select(F.col("late").alias("id")), "near-lines")

    unsettled = members.select("word", "x").join(found, F.col("x.id") == F.col("id"), "left_anti")
    met = (unsettled.join(members.select("word", F.col("x").alias("e")), "word").where("e.id < x.id")
           .where(_possible_rows("e", "x")).select(F.col("e.id").alias("early"), F.col("x.id").alias("late")))
    others = pairs.join(found, F.col("late") == F.col("id"), "left_anti").union(met).distinct()
    others = keep(spark, others.join(first, ["early", "late"], "left_anti"), "line-pairs")
    if not others.isEmpty():
        found = found.union(_matches(spark, others, classes, lines).select(F.col("late").alias("id")))
    return found.distinct()


def repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For each document with a filled line: doc_id, print, n_lines and the numbers of its repeated lines.

    A line is repeated if a line of an earlier document (smaller doc_id), or an earlier line of the same
    one, matches it. All lines of the input count, removed ones too. Rows equal in doc_id and text are
    one document. Lines without a word, and null texts, have no part in this."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    ranks, repeating = rarity(docs)
    lines = keep(spark, line_sets(docs, ranks), "lines")
    classes = line_classes(spark, lines)
    near = near_repeats(spark, lines, classes, repeating).withColumn("near", F.lit(True))
    sets = classes.join(near, "id", "left").select("set", "first", "near")
    again = F.coalesce(F.col("near"), F.lit(False)) | ~F.struct("doc_id", "print", "line").eqNullSafe(F.col("first"))
    return (lines.select("doc_id", "print", "line", "set").join(sets, "set")
            .groupBy("doc_id", "print").agg(
                F.count_distinct("line").alias("n_lines"),
                F.sort_array(F.collect_set(F.when(again, F.col("line")))).alias("repeated")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of `text`. A document goes if that leaves no line with a
    word; other documents without such a line stay, and so do all other columns."""
    it = unused(docs, "it")
    found = repeated_lines(spark, docs).where(F.size("repeated") > 0).select(
        F.struct("doc_id", "print", "repeated", (F.size("repeated") == F.col("n_lines")).alias("emptied")).alias(it))
    same = F.col("doc_id").eqNullSafe(F.col(f"{it}.doc_id")) & (F.xxhash64("text") == F.col(f"{it}.print"))
    kept = F.expr(f"array_join(filter(split(text, '\\n', -1), (l, i) -> NOT array_contains({it}.repeated, i)), '\\n')")
    return (docs.join(found, same, "left").where(f"{it}.emptied IS NOT TRUE")
            .withColumn("text", F.when(F.col(it).isNull(), F.col("text")).otherwise(kept)).select(docs.columns))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents: doc_id, n_lines (those with a word), n_removed, and the numbers of the removed lines."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = repeated_lines(spark, docs).withColumnsRenamed({"doc_id": "_id", "print": "_print"})
    every = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("print")).distinct()
    repeated = F.coalesce("repeated", F.array().cast("array<long>"))
    return every.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")), "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.size(repeated).cast("long").alias("n_removed"),
        repeated.alias("repeated"))
