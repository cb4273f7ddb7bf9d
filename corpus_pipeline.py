"""Prepare a corpus for training: filter, remove repeats, near duplicates and benchmark items, then encode.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, and all but the last return them with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import byte_pairs, decontamination, line_chunks, quality, simhash
from marketlens.llm.storage import stored


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    return quality.kept_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take runs of lines out of every text but the first that has them."""
    return line_chunks.remove_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=3, max_distance=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's ``benchmark`` table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document, with the text decoded from them."""
    return byte_pairs.round_trip(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("line deduplication", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the folder's ``documents`` table; each but the last is written in between."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
