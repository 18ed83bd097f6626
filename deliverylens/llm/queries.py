"""Jobs over a folder of tables, each applying one operator to a whole table.

Every function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import archive, decontamination, divergence, language, licences, minhash, neighbours, packing, rules, wavelet
from .tokens import tokenizer_file


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as wavelet shards and check them off from the files."""
    return wavelet.token_archive(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text."""
    return language.predicted_languages(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licences that documents name."""
    return licences.scan_licences(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their word pairs."""
    return minhash.near_duplicates(table(spark, folder, "documents"), shingle_words=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document repeats benchmark items."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest vectors of every fiftieth one."""
    return neighbours.nearest_of_fiftieth(table(spark, folder, "embeddings"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with each payload stored once, and describe the records read back."""
    return archive.archived_pages(table(spark, folder, "pages"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the word frequencies of each language's sources."""
    return divergence.source_differences(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return rules.rule_verdicts(table(spark, folder, "documents"))
