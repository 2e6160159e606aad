"""From raw documents to token ids: the stages that prepare a corpus for language-model training.

``run`` applies the stages to the ``documents`` table of a folder. Each stage's result is written as
Parquet and read again, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import languages, mixing, near_duplicates, secret_scan, tokenizing
from storepulse.llm.stage_tables import keep


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or without a letter go."""
    known = languages.identify(docs).where(f"language.lang_pred <> '{languages.UNDETERMINED}'")
    return known.select("document.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts masked."""
    return secret_scan.redact(docs, secret_scan.scan_secrets(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source's documents as often as its weight in the mix asks for."""
    return mixing.take(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document of the mix."""
    return tokenizing.token_report(docs)


STAGES = [("language", with_language), ("near copies", without_copies), ("secrets", without_secrets),
          ("mix", mixed), ("tokens", as_tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the prepared corpus, one row per document of the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
