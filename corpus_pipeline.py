"""Cleaning and packing of a document table, in stages that can be rerun one by one.

Each stage takes (spark, docs, data_dir) and returns a table that is written
as Parquet before the next stage reads it.  All but the last return the
columns of ``documents`` for the documents they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.llm.common import read_documents, stored, tokenizer_path
from retailscope.llm.decontamination import contamination
from retailscope.llm.languages import keep_known_languages
from retailscope.llm.near_duplicates import near_duplicate_groups
from retailscope.llm.packing import pack_documents, with_checksums
from retailscope.llm.toxicity import drop_toxic, read_labels
from retailscope.operators.joins import join_small


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_known_languages(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, by models trained on the labelled ones."""
    return drop_toxic(docs, read_labels(spark, data_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    repeated = stored(groups.where("doc_id <> component_id").select("doc_id"), "pipeline")
    return join_small(docs, repeated, "doc_id", "left_anti")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated by benchmark passages."""
    found = contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return join_small(docs, stored(found.where("contaminated").select("doc_id"), "pipeline"), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return with_checksums(pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
