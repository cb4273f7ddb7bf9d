"""Each operator applied to a folder's ``documents`` or ``pages`` table, as ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_pairs, decontamination, hard_negatives, html_text, language, line_chunks, masked_lm, quality, quality_classifier, resampling, simhash, substrings, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", simhash.hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def masked_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the whole corpus predicts every word of each document from both sides."""
    documents = _table(spark, data_dir, "documents")
    return masked_lm.score(documents, masked_lm.fit(documents))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failed rules and verdict of the current quality policy for every document."""
    entries = quality.ledger(_table(spark, data_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.fails(F.col("failures"), quality.bits_of(quality.BASE_RULES)).alias("base_failed"),
        (~quality.fails(F.col("failures"), quality.CURRENT.mask)).alias("kept"), "failures")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in passages that occur earlier, and the digest of the words that stay."""
    return substrings.remove_repeats(_table(spark, data_dir, "documents"), width=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document already has."""
    return line_chunks.chunk_report(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen one fold of the labels."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_fold(3) != 1)
    scored = toxicity.toxicity(documents, toxicity.fit(documents, labels))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that has not seen one fold of them."""
    documents = _table(spark, data_dir, "documents")
    found = language.identify(documents, language.fit(documents.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that each document contains, in one piece or reordered."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of byte-pair tokens of every document, with digests of the ids and of the text decoded from them."""
    return byte_pairs.round_trip(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those whose words look like the benchmark's."""
    drawn = resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=10)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with the labels of every seventh one moved on to test their effect."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(rows, anchors="vec_id % 50 = 0")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that has seen good examples from three of four folds, and no bad ones."""
    labels = _table(spark, data_dir, "labels").where(_fold(4) != 2)
    scored = quality_classifier.text_quality(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
