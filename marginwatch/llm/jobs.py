"""Runnable corpus jobs: each reads its table from ``data_dir`` and returns one row per result.

Vocabulary files are taken from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.llm.common import stored
from marginwatch.llm.line_dedup import drop_common_lines
from marginwatch.llm.main_text import main_text_column
from marginwatch.llm.mixing import schedule
from marginwatch.llm.packing import pack_sequences
from marginwatch.llm.quality_classifier import fit_quality, statistics
from marginwatch.llm.quality_rules import MEASURES, fit_cutoffs, judge, measures
from marginwatch.llm.repeated_passages import remove_repeated
from marginwatch.llm.resharding import reshard, rewrite_shards
from marginwatch.llm.simhash import near_duplicates
from marginwatch.llm.token_counts import token_count
from marginwatch.llm.vector_search import quantized, top_k
from marginwatch.sources.store import shared_dir

CONTEXT_TOKENS = 512
SEQUENCE_TOKENS = 2048
OLD_SHARDS, SHARDS = 5, 8
#: From this probability of a good document on, the classifier keeps it.
KEEP_SCORE = 0.3


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped as common, and a digest of the text left."""
    kept = drop_common_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.encode(F.coalesce("doc.text", F.lit("")), "UTF-8"), 256).alias("kept_sha256"),
    )


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a context of 512 tokens."""
    text = F.col("text")
    counted = _read(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text, _vocabulary("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    vectors = quantized(_read(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: the text of its article and its length."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measures and whether the quality rules keep it."""
    documents = _read(spark, data_dir, "documents")
    measured = stored(documents.select("doc_id", "lang", measures(F.col("text")).alias("measures")), "measures")
    judged = judge(measured, fit_cutoffs(measured, _read(spark, data_dir, "labels")))
    return judged.select("doc_id", *[f"measures.{m}" for m in MEASURES], "base_failed", "kept")


def source_mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading order that mixes the documents' sources to tempered weights."""
    return schedule(_read(spark, data_dir, "documents")).drop("id_hash", "text_hash")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes in passages of 400 bytes that occur elsewhere, and a digest of the rest."""
    cut = remove_repeated(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sequence_packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: its sequence of at most 2048 tokens, its place there, and a checksum of its ids.

    The checksums are those of the ids found in the sequences.
    """
    sequences = pack_documents(_read(spark, data_dir, "documents"))

    def place(piece: Column) -> Column:
        begin, size = (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int")
        checksum = F.crc32(F.substring(F.col("ids"), begin, size)).alias("ids_crc32")
        return F.struct(piece["doc_id"], piece["piece"], piece["start"], piece["length"], checksum, "sequence_id", piece["offset"])

    return sequences.select(F.inline(F.transform("pieces", place)))


def pack_documents(documents: DataFrame) -> DataFrame:
    """The token ids of all ``documents`` in sequences of at most 2048, with the places of their pieces."""
    return pack_sequences(documents, _vocabulary("word_bpe_49k.json"), SEQUENCE_TOKENS)


def resharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves documents from five shards, dealt by text, into eight of nearly equal bytes, and rewrites those that change."""
    documents = _read(spark, data_dir, "documents")
    by_text = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(OLD_SHARDS))
    folder = f"{shared_dir(spark)}/corpus/shards-{uuid.uuid4().hex}"
    return rewrite_shards(documents, reshard(documents, by_text, SHARDS), folder).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = near_duplicates(_read(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score, and whether its label was held out of the learning."""
    documents = _read(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    stats = stored(documents.select("doc_id", statistics(F.col("text")).alias("stats")), "statistics")
    model = fit_quality(stats, _read(spark, data_dir, "labels").where(~held_out))
    scored = stats.select("doc_id", held_out.alias("held_out"), model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
