"""Preparation of a document collection for training, in five stages.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one reads it. All stages but the last return the
columns of ``documents``; the last returns token counts and checksums of the
encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authwatch.llm import byte_bpe, decontamination, line_dedup, ngram_jaccard, quality_rules
from authwatch.llm.tables import documents, written
from authwatch.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.accepted(docs)


def new_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; short ones stay, as they are often sentences of a text."""
    return line_dedup.without_repeated_lines(docs, least_chars=20)


def distinct_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_jaccard.one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontamination.decontaminated(docs, read_table(spark, location, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token counts and checksums of the documents' byte-level BPE encoding."""
    return byte_bpe.digests(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("byte-level BPE", encoded_documents),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = documents(spark, location)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
