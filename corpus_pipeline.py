"""Turn raw documents into packed training sequences, one stage after the other.

Every stage reads what the one before it has written. All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import packing, quality_rules, repeated_passages, simhash, source_mixing
from feedlens.llm.common import read
from feedlens.llm.queries import tokenizer_ranks
from feedlens.session import checkpoint_root


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules, and those of failing hosts."""
    return quality_rules.passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    return simhash.distinct_documents(docs, shingle_words=4, max_bits=4)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 250 bytes or more, about 45 words, that occur elsewhere; every document stays."""
    return repeated_passages.deduplicated(docs, min_bytes=250)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample frequent and repeat scarce documents so that sources, languages and topics get nearer to equal shares."""
    return source_mixing.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the tokens of all documents into sequences of 2048."""
    return packing.packed_documents(docs, tokenizer_ranks(), capacity=2048)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeats),
    ("source mixing", mixing),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared checkpoint folder and read again."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
