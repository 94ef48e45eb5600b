"""Each operator over its whole table: functions of a session and the folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import (adaptive_scan, archives, byte_dedup, disclosure, importance, infill, mixture, pieces, pivot_table, quality,
                           simhash, word_graph)
from ordermart.session import run_folder

#: The vocabulary file that TOKENIZER_DIR holds.
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return adaptive_scan.nearest_of_table(_table(spark, folder, "embeddings"))


def top_whole_number_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest scores of every fiftieth embedding in whole numbers, exactly."""
    return pivot_table.top_scores_of_table(_table(spark, folder, "embeddings"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of each document."""
    return byte_dedup.digest_without_repeats(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids."""
    return pieces.encode(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECES))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 20 words leaves of each document."""
    return word_graph.digest_without_repeats(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix to target weights takes."""
    return mixture.words_taken(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archive packages and tells what these hold."""
    files = archives.write_archives(_table(spark, folder, "pages"), run_folder(spark, "archives"))
    return archives.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score."""
    return quality.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data, and the words that would still reveal it."""
    return disclosure.digest_found(_table(spark, folder, "documents"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle."""
    return infill.digest_rearranged(_table(spark, folder, "documents"))
