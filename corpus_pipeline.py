"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each works on all that the one before it kept, whose
result is written to shared files first, so a lost executor costs no earlier stage. Documents
without an id get one before the first stage, so that they go through all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numbering import global_row_number
from marketlens.llm import copies, linerules, packing, similarity, surrogates
from marketlens.llm.buffers import stored


def with_ids(docs: DataFrame) -> DataFrame:
    """The documents; those without an id are numbered on from the largest that occurs."""
    missing = docs.where("doc_id is null")
    if missing.isEmpty():
        return docs
    largest = docs.agg(F.max("doc_id")).first()[0]
    ordered = missing.drop("doc_id").withColumn("__order", F.monotonically_increasing_id())
    numbered = global_row_number(ordered, [F.col("__order")], "doc_id", 0 if largest is None else largest + 1)
    return docs.where("doc_id is not null").unionByName(numbered.select(docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out boilerplate lines and the documents that fail the quality rules."""
    return linerules.clean(with_ids(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return copies.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return similarity.drop_similar(docs)


def impersonal_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates, the same in every run if ``SURROGATE_KEY`` is set."""
    return surrogates.replace_private(docs, os.environ.get("SURROGATE_KEY"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences, one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality rules", good_documents), ("exact copies", distinct_documents),
          ("near copies", dissimilar_documents), ("personal data", impersonal_documents),
          ("packing", training_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
