"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are
linked. The two 32-bit halves of every fingerprint are indexed: if two
fingerprints differ in at most 4 bits, their upper halves differ in at most 2
bits or their lower halves in at most 1. Every half is stored under each value
within one bit of it (a Hamming ball of 33 values), two halves that are at most
2 bits apart meet under a shared value, and each pair that meets is verified on
all 64 bits.

Cases: a null text and a text without words have fingerprint zero and are linked
like any others; equal texts share one fingerprint and cost one index entry; an
empty table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedlens.llm.common import broadcast_if_small, connected_components, slices, with_row_key, without_rows
from feedlens.session import materialize

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHINGLE_SEED = 42
# Shingles hashed at once, which bounds the memory that a very long text takes.
SHINGLE_BLOCK = 1 << 17
# A bucket with more entries than this is cheaper to link by shared midpoints than pair by pair.
CROWDED = 4096


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over its word shingles, as a signed 64-bit number."""
    words = WORD.findall(text.lower()) if text else []
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, SHINGLE_BLOCK):
        upto = min(last, at + SHINGLE_BLOCK)
        part = words[at:upto + shingle_words - 1]
        rows = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(r), SHINGLE_SEED) for r in rows])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` for every row; ``fingerprint`` is a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], [key, "fingerprint"])

    schema = StructType([docs.schema[key], StructField("fingerprint", LongType())])
    return docs.select(key, F.col(text).cast("binary").alias("_text")).mapInArrow(hashed, schema)


def near_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect every two distinct ``fingerprint`` values at most ``max_bits`` apart.

    Usually these are the pairs themselves. In a crowded bucket, two values are
    instead linked through the smallest fingerprint around a common midpoint, which
    reaches the same components without forming all pairs of the bucket.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    if max_bits == 0:
        return prints.sparkSession.createDataFrame([], "a bigint, b bigint")
    upper = F.shiftrightunsigned("fingerprint", 32)
    lower = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    # The half's number stands above its 32 bits; bit -1 leaves the half as it is.
    ball = "explode(sequence(-1, 31)) AS bit"
    halves = prints.select("fingerprint", F.explode(F.array(upper, lower.bitwiseOR(F.lit(1 << 32)))).alias("half"))
    entries = halves.selectExpr("fingerprint", "half", ball).selectExpr(
        "fingerprint", "bit >= 0 AS moved", "CASE WHEN bit < 0 THEN half ELSE half ^ shiftleft(1L, bit) END AS slot")
    crowded = materialize(entries.groupBy("slot").count().where(F.col("count") > CROWDED).select("slot"))
    many = crowded.limit(1).count() > 0
    usual = entries.join(crowded, "slot", "left_anti") if many else entries
    # Halves 2 bits apart meet with both moved, which only the upper half needs.
    meets = F.expr(f"""x.fingerprint < y.fingerprint AND bit_count(x.fingerprint ^ y.fingerprint) <= {max_bits}
        AND (NOT (x.moved AND y.moved) OR (x.slot < {1 << 32} AND (x.fingerprint ^ y.fingerprint) NOT BETWEEN 0 AND {0xFFFFFFFF}))""")
    pairs = (usual.alias("x").join(usual.alias("y"), F.expr("x.slot = y.slot") & meets)
             .selectExpr("x.fingerprint AS a", "y.fingerprint AS b"))
    if many:
        members = entries.join(crowded, "slot", "left_semi").select("fingerprint").distinct()
        pairs = pairs.union(midpoint_links(members, max_bits))
    return pairs.distinct()


def midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect values at most ``max_bits`` apart through values half way between them.

    Two values are at most 4 bits apart exactly if some value is within 2 bits of both.
    A midpoint has at most 2,081 values around it, so its group is small however
    many fingerprints there are. Links longer than ``max_bits`` are verified away.
    """
    around = prints.selectExpr("fingerprint", "explode(sequence(0, 64)) AS i").selectExpr(
        "fingerprint", "i", "explode(CASE WHEN i = 64 THEN array(64) ELSE sequence(i, 63) END) AS j").selectExpr(
        "fingerprint", """fingerprint ^ CASE WHEN i = 64 THEN 0L WHEN i = j THEN shiftleft(1L, i)
                          ELSE shiftleft(1L, i) ^ shiftleft(1L, j) END AS middle""")
    groups = around.groupBy("middle").agg(F.collect_set("fingerprint").alias("near")).where("size(near) > 1")
    if max_bits == 4:
        linked = groups.selectExpr("array_min(near) AS a", "explode(near) AS b")
    else:
        linked = groups.selectExpr("near", "explode(near) AS a").selectExpr("a", "explode(near) AS b")
    return linked.where(f"a <> b AND bit_count(a ^ b) <= {max_bits}").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)``: every document with its group of near-duplicates.

    ``component_id`` is the smallest key that links of at most ``max_bits`` differing
    bits reach. Groups are found among distinct fingerprints, never among documents.
    """
    prints = materialize(fingerprints(docs, shingle_words, key, text))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("_first")))
    groups = connected_components(near_pairs(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_root"))
    roots = placed.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = placed.join(roots, "_root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def distinct_documents(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates, that of the smallest key; all columns stay.

    Rows without a key come last. Of equal rows one stays.
    """
    keyed = with_row_key(docs, key)
    groups = materialize(near_duplicates(keyed, key="_row", **settings).select("_row", (F.col("_row") == F.col("component_id")).alias("_first")))
    first = without_rows(keyed, groups.where("NOT _first"))
    copied = materialize(groups.where("_first").groupBy("_row").count().where("count > 1").select("_row"))
    if copied.limit(1).count():
        copies = first.join(broadcast_if_small(copied), "_row", "left_semi").select(*first.columns)
        first = without_rows(first, copied).union(copies.dropDuplicates(["_row"]))
    return first.drop("_row")
