"""The operators applied to the whole tables of a folder, as ``(spark, root)`` functions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import (bytebpe, copies, language, licences, linerules, manifest, packing, quality, repeats,
                            resampling, similarity, surrogates)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as counts and digests."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return bytebpe.round_trip(documents, _tokenizer("byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens packed into training sequences, one row per piece."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return packing.packed_pieces(documents, _tokenizer("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return copies.find_copies(spark.read.parquet(f"{root}/documents.parquet"))


def line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts and the verdict of the quality rules."""
    return linerules.judge(spark.read.parquet(f"{root}/documents.parquet"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality score."""
    return quality.scored_documents(spark.read.parquet(f"{root}/documents.parquet"),
                                    spark.read.parquet(f"{root}/labels.parquet"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies and its number of links."""
    return similarity.join_similar(spark.read.parquet(f"{root}/documents.parquet"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with how much of it repeats passages that stand earlier in the corpus."""
    return repeats.repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its language, learned from the documents of known language."""
    languages, table = language.learn(spark.read.parquet(f"{root}/documents.parquet"))
    return language.identify(spark.read.parquet(f"{root}/pages.parquet"), languages, table)


def private_data_replaced(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    Runs agree on the surrogates if ``SURROGATE_KEY`` is set.
    """
    return surrogates.replace_private(spark.read.parquet(f"{root}/documents.parquet"),
                                      os.environ.get("SURROGATE_KEY"))


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its weight, and the rank of those drawn to resemble the benchmark's texts."""
    return resampling.resample(spark.read.parquet(f"{root}/documents.parquet"),
                               spark.read.parquet(f"{root}/benchmark.parquet"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the dataset's Merkle tree, and whether a changed copy is found out."""
    return manifest.tamper_check(spark.read.parquet(f"{root}/documents.parquet"))


def stated_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licences that it states."""
    return licences.summarised(licences.scan(spark.read.parquet(f"{root}/documents.parquet")))
