"""Turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on everything the stage before it kept:

1. drop documents that the quality rules reject;
2. drop lines that many documents share;
3. keep one document of each group of near-duplicates;
4. mix the sources to their target weights, repeating small ones;
5. pack the token ids into sequences of 2048.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginwatch.llm.common import stored
from marginwatch.llm.jobs import pack_documents
from marginwatch.llm.line_dedup import drop_common_lines
from marginwatch.llm.mixing import mix
from marginwatch.llm.quality_rules import keep_good
from marginwatch.llm.simhash import one_of_each_group


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_good(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_common_lines(docs).select("doc.*")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return one_of_each_group(docs, shingle=4, max_bits=4)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next begins."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
