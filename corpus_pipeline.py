"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes all documents that the one before it kept, and its result is
written before the next stage reads it, so a stage can be rerun by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.decontaminate import drop_leaking_documents
from quantpanel.llm.lines import drop_repeated_lines
from quantpanel.llm.ngram_join import keep_one_of_each
from quantpanel.llm.packing import pack_documents
from quantpanel.llm.quality import keep_good_documents
from quantpanel.llm.store import read, stored
from quantpanel.llm.token_ids import tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the rules or look unlike trusted text."""
    return keep_good_documents(docs, read(spark, data_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that three or more documents share, but for one copy."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaking_documents(docs, read(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all remaining tokens in training sequences."""
    return pack_documents(docs, tokenizer_path(), keep_encoder=False)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
