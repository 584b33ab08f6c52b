"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return documents with
their own columns; the last returns where each piece of a document stands in which sequence. A stage's
result is written before the next one reads it, so a lost executor never repeats earlier stages.
Documents may have null texts and ids, repeated rows and further columns; see each operator for what it
makes of them. Without documents the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import decontamination, line_dedup, near_dedup, packing, quality
from tripmart.llm.common import keep


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.clean_documents(spark, docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document, or the same one, already has."""
    out = line_dedup.without_repeated_lines(spark, docs)
    if "n_chars" not in docs.columns:
        return out
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.without_near_copies(spark, docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.without_contaminated(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack(spark, packing.cut_documents(docs))


STAGES = [
    ("quality rules", keep_clean),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
