"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import (decontamination, fingerprints, languages, licenses, mixing, near_duplicates,
                            repeated_passages, secret_scan, token_alignment, tokenizing, toxicity, vector_links)


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix with target weights per source takes."""
    return mixing.mix_report(_table(spark, location, "documents"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The languages that each document is written in."""
    return languages.language_report(_table(spark, location, "documents"))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """The licenses that each document states."""
    return licenses.license_report(_table(spark, location, "documents"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity_report(_table(spark, location, "documents"), _table(spark, location, "labels"))


def similar_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Which embeddings are nearly equal to others."""
    return vector_links.link_report(_table(spark, location, "embeddings"))


def leaked_secrets(spark: SparkSession, location: str) -> DataFrame:
    """The credentials that each document leaks."""
    return secret_scan.secret_report(_table(spark, location, "documents"))


def near_copies(spark: SparkSession, location: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.copy_report(_table(spark, location, "documents"))


def repeated_text(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without long passages from earlier ones."""
    return repeated_passages.repeat_report(_table(spark, location, "documents"))


def token_ids(spark: SparkSession, location: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return tokenizing.token_report(_table(spark, location, "documents"))


def text_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """The fingerprint of each document."""
    return fingerprints.fingerprint_report(_table(spark, location, "documents"))


def benchmark_text(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return decontamination.contamination_report(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers stand to each other in each document."""
    return token_alignment.alignment_report(_table(spark, location, "documents"))
