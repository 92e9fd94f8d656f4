"""Cleaning and packing of a text corpus in stages.

Each stage takes (spark, docs, folder) and returns a table that is written before the next
stage reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castellan.llm.byte_language import keep_identified
from castellan.llm.chunks import tokenizer_file
from castellan.llm.circulant_minhash import drop_near_duplicates
from castellan.llm.golomb_dedup import drop_exact_duplicates
from castellan.llm.suffix_dedup import cut_repeated_substrings
from castellan.llm.tables import read_table, stored
from castellan.llm.tier_packing import pack_documents


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_substrings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out text that already stands in an earlier document."""
    return cut_repeated_substrings(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [("language identification", language), ("exact deduplication", exact_copies),
          ("near deduplication", near_copies), ("substring deduplication", repeated_substrings),
          ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
