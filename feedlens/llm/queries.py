"""The text operators applied to a folder of tables; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (hidden_markov, language_id, packing, quality_rules, repeated_passages, sharding, simhash, source_mixing,
                          toxicity, vector_search)
from feedlens.llm.common import read
from feedlens.session import materialize


def tokenizer_ranks() -> str:
    """The rank file of the byte-level tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint in hexadecimal and its group of near-duplicates."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the severity of its toxic language, learned from the labelled ones."""
    docs = read(spark, folder, "documents")
    return toxicity.score(docs, toxicity.fit(docs, read(spark, folder, "labels")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its expected and drawn copies in a mixture of balanced sources, languages and topics."""
    return source_mixing.mix(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2048, with a digest of each piece."""
    pieces = packing.tokenized_pieces(read(spark, folder, "documents"), tokenizer_ranks(), capacity=2048, end_token=1)
    return packing.pack(materialize(pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")), capacity=2048)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur elsewhere, and its digest.

    The digest covers the remaining bytes. In ``text``, parts of characters that a cut has split are replaced.
    """
    cut = repeated_passages.without_repeats(read(spark, folder, "documents"), min_bytes=400)
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality counts, its own verdict and that of its host."""
    return quality_rules.judge(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The languages of every document; a third of the documents, chosen by id, is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = language_id.predict(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth vector among all others, by exact integer inner product."""
    return vector_search.top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, with equal texts together."""
    dealt = sharding.shard(read(spark, folder, "documents"), shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the others; a fifth of them, chosen by id, is never learned from."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    found = hidden_markov.score(docs, hidden_markov.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
