"""The operators over a folder of tables, with production parameters.

Each function takes a session and the folder that holds ``documents.parquet``
or ``embeddings.parquet`` and returns a row per document, piece or vector.
Tokenizer files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldpulse.llm.brown import class_model_scores
from fieldpulse.llm.divergence import source_divergence
from fieldpulse.llm.embeddings import near_duplicates
from fieldpulse.llm.filters import failing_ids, filter_interactions
from fieldpulse.llm.language import language_report
from fieldpulse.llm.mixing import mix_report
from fieldpulse.llm.packing import pack_documents
from fieldpulse.llm.privacy import privacy_report
from fieldpulse.llm.quality import quality_report
from fieldpulse.llm.repeats import repeats_report
from fieldpulse.llm.sharding import shard_documents
from fieldpulse.llm.simhash import simhash_groups
from fieldpulse.llm.token_files import token_file_report


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written as token ids and read back through their index."""
    return token_file_report(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens."""
    return pack_documents(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words and more that occur earlier."""
    return repeats_report(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of the sources by weight, half as large again as the documents."""
    return mix_report(_documents(spark, tables_dir))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it passes the quality rules."""
    return quality_report(_documents(spark, tables_dir))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints and groups of documents within two bits."""
    return simhash_groups(_documents(spark, tables_dir))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with their links of cosine 0.93 and above."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to 16 shards by key."""
    return shard_documents(_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    return language_report(_documents(spark, tables_dir))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that reveal it."""
    return privacy_report(_documents(spark, tables_dir))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words."""
    return source_divergence(_documents(spark, tables_dir))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    docs = _documents(spark, tables_dir)
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return class_model_scores(docs, F.coalesce(learn, F.lit(True))).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove in every order in which they can be applied."""
    docs = _documents(spark, tables_dir)
    return filter_interactions(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), failing_ids(docs))
