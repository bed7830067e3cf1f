"""From raw documents to packed training sequences.

``STAGES`` are applied in order.  Each takes a session, the documents that the
stage before has kept and the folder of the tables, and returns a DataFrame,
which is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fieldpulse.llm.mixing import mix_documents
from fieldpulse.llm.packing import pack_documents
from fieldpulse.llm.privacy import sanitise
from fieldpulse.llm.quality import good_documents
from fieldpulse.llm.queries import tokenizer_file
from fieldpulse.llm.simhash import one_of_each
from fieldpulse.session import checkpointed


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs, shingle=3, max_bits=2)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without personal data; ``n_chars`` follows the text."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("personal data", personal_data),
          ("source mix", source_mix), ("packed sequences", packed_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return docs
