"""Prepare a document corpus for training: a chain of stages over ``documents``.

Each stage takes the documents that its predecessor kept, and its own decisions
take effect in what it returns. Every stage's result is written as Parquet in
the shared checkpoint folder and read again, so a lost executor costs at most
the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordtally.llm import bpe, contamination, exact_dedup, language_id, near_dedup
from wordtally.llm.stages import saved, without_documents
from wordtally.session import read_table, scratch_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages labelled in ``lang``, those without letters included.

    If no document has a label, there is nothing to judge by and all stay.
    """
    dictionaries = language_id.learn_dictionaries(docs)
    if not dictionaries:
        return docs
    found = language_id.identify_languages(docs, dictionaries)
    return without_documents(docs, found.where("not accepted").select("doc_id"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    found = exact_dedup.exact_dedup(docs)
    return without_documents(docs, found.where("not kept").select("doc_id"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    found = near_dedup.near_dedup(docs)
    return without_documents(docs, found.where("not kept").select("doc_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    # Saved first: a filter on the verdict would otherwise split the texts once more for each use.
    found = saved(
        contamination.find_contamination(docs, benchmark, proximity=False).select("doc_id", "contaminated"), "contaminated"
    )
    return without_documents(docs, found.where("contaminated").select("doc_id"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the digest of the text they decode to."""
    return bpe.encode_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language ID", keep_known_languages),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the encoded corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
