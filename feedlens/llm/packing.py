"""Packing documents into training sequences of a fixed number of tokens, with little padding.

Documents are tokenized and cut: every full ``capacity`` of tokens fills a sequence alone, and
one shorter piece remains. The remaining pieces are a cutting-stock problem, solved by column
generation on the histogram of their lengths: a linear program chooses how often to use
each pattern of lengths, a knapsack by dynamic programming prices new patterns with the
program's dual values, and the solution is rounded. The pieces of each length class are then
numbered, and the numbers say which copy of which pattern a piece goes to.

Lengths are rounded up to steps, so that the driver sees a histogram of at most ``CLASSES`` entries for any
number of documents. Rounding would waste much room on short pieces, so these are first packed by
their exact lengths into bundles, which then count as pieces.

Cases: a null text counts as empty, and an empty text still has its closing token; equal rows are
packed one by one; rows without a key are packed too; an empty table gives no sequences.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from feedlens.llm.common import dense_index, slices
from feedlens.session import materialize

# Lengths are rounded up to this many equal steps of the capacity; pieces up to this many tokens are bundled first.
CLASSES = 128
# How byte-level BPE splits a text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """The byte-level tokenizer of a rank file: one base64 token and its id per line.

    The file of the same name that ends in ``.json`` defines the same tokenizer for the ``tokenizers``
    library, and names its special tokens. That library is slower, and encodes what the splitting of
    words cannot take here: runs of about a million blanks.
    """

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.definition = Path(ranks_file).with_suffix(".json").read_text("utf-8")
        special = {token["content"]: token["id"] for token in json.loads(self.definition)["added_tokens"]}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids, np.uint32)


def tokenized_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_token: int = 1,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, start, length, doc_tokens, ids)``: the tokens of every document, cut at multiples of ``capacity``.

    ``ids`` holds the piece's tokens as unsigned 32-bit little-endian numbers. ``end_token`` closes
    each document and counts as one of its tokens. The tokenizer is read here and sent to the tasks.
    """
    encoder = Encoder(ranks_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, owner = [], []
            for i, body in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(body.as_py() or ""), end_token).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((start, len(piece), len(ids), piece.tobytes()))
                    owner.append(i)
            *numbers, pieces = zip(*rows) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *(pa.array(x, pa.int64()) for x in numbers),
                 pa.array(pieces, pa.binary())], [key, "start", "length", "doc_tokens", "ids"])

    fields = [StructField(n, LongType()) for n in ("start", "length", "doc_tokens")]
    return docs.select(key, text).mapInArrow(cut, StructType([docs.schema[key], *fields, StructField("ids", BinaryType())]))


def best_pattern(values: np.ndarray, lengths: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Knapsack: the most valuable multiset of ``lengths`` that fits into ``room``, as counts per length."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for size in range(1, room + 1):
        n = np.searchsorted(lengths, size, "right")
        total = values[:n] + best[size - lengths[:n]]
        pick = int(np.argmax(total)) if n else -1
        best[size] = best[size - 1]
        if n and total[pick] > best[size]:
            best[size], last[size] = total[pick], pick
    counts, size = np.zeros(len(values), np.int64), room
    while size:
        if last[size] >= 0:
            counts[last[size]] += 1
        size -= lengths[last[size]] if last[size] >= 0 else 1
    return best[room], counts


def choose_patterns(demand: np.ndarray, gap: float = 0.001) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern, so that every length is served: ``(times, counts per length)``.

    ``demand[i]`` pieces have length ``i + 1``, and a sequence has room for ``len(demand)``. The linear
    program is solved by the revised simplex method, starting from patterns of one length each. If the
    best new pattern is worth w sequences, no solution needs fewer than 1/w of the present number, so
    the search ends within ``gap`` of the optimum.
    """
    size, lengths = len(demand), np.flatnonzero(demand) + 1
    wanted = demand[lengths - 1].astype(float)
    basis = np.diag((size // lengths).astype(float))
    inverse = np.diag(1.0 / (size // lengths))
    times = (inverse * wanted).sum(1)
    for _ in range(20 * size):
        worth, pattern = best_pattern(np.maximum(inverse.sum(0), 0.0), lengths, size)
        if worth <= 1 + gap:
            break
        change = (inverse * pattern).sum(1)
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1.0), np.inf)
        leaving = int(np.argmin(ratio))
        basis[:, leaving] = pattern
        pivot = inverse[leaving] / change[leaving]
        inverse = inverse - np.outer(change, pivot)
        inverse[leaving] = pivot
        times = np.maximum((inverse * wanted).sum(1), 0.0)
    # Whole uses first; what rounding leaves open is packed longest first.
    chosen, left = [], demand.copy()
    for k in np.argsort(-times):
        pattern = np.zeros(size, np.int64)
        pattern[lengths - 1] = np.rint(basis[:, k])
        used = pattern > 0
        n = min(int(times[k] + 1e-6), int((left[used] // pattern[used]).min()))
        if n > 0:
            chosen.append((n, pattern))
            left = left - n * pattern
    while left.any():
        pattern, room = np.zeros(size, np.int64), size
        for length in np.flatnonzero(left)[::-1] + 1:
            n = min(room // length, left[length - 1])
            pattern[length - 1], room = n, room - n * length
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        chosen.append((n, pattern))
        left = left - n * pattern
    return chosen


def place(pieces: DataFrame, capacity: int, length: str, order: tuple[str, ...]) -> DataFrame:
    """One level of ``pack``: lengths are rounded up to one of ``CLASSES`` steps of the capacity."""
    spark = pieces.sparkSession
    step = -(-capacity // CLASSES)
    size = capacity // step
    # A class of lengths that exceeds the last whole step fills a sequence alone.
    grade = F.least(F.ceil(F.col(length) / step), F.lit(size + (capacity % step > 0))).cast("int")
    numbered = dense_index(pieces.withColumn("_class", grade), "_class", F.struct(*order), "_rank")
    demand = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy(grade.alias("c")).count().collect():  # at most CLASSES + 1 rows
        demand[row["c"] - 1] = row["count"]
    first, slots, served = 0, [], np.zeros(size + 1, np.int64)
    patterns = choose_patterns(demand[:size]) if demand[:size].any() else []
    if demand[size]:
        patterns = [*((n, np.append(p, 0)) for n, p in patterns), (int(demand[size]), np.append(np.zeros(size, np.int64), 1))]
    for n, pattern in patterns:
        for k in np.flatnonzero(pattern):
            slots.append((int(k) + 1, int(served[k]), int(served[k] + n * pattern[k]), int(pattern[k]), first))
            served[k] += n * pattern[k]
        first += n
    # One row per class: its patterns with the numbers they take.
    table = spark.createDataFrame(slots, "_class int, low bigint, high bigint, each bigint, first bigint").groupBy("_class").agg(
        F.array_sort(F.collect_list(F.struct("low", "high", "each", "first"))).alias("_slots"))
    slot = F.expr("filter(_slots, s -> _rank >= s.low AND _rank < s.high)[0]")
    placed = (numbered.join(F.broadcast(table), "_class").withColumn("_slot", slot)
              .withColumn("sequence_id", F.expr("_slot.first + (_rank - _slot.low) DIV _slot.each")))
    before = Window.partitionBy("sequence_id").orderBy("_class", *order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum(length).over(before), F.lit(0)).cast("long")).select(
        *[F.col(f"`{c}`") for c in pieces.columns], "sequence_id", "offset")


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length", order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies, without gaps from 0.

    ``length`` must be from 1 to ``capacity``; ``order`` names the columns that identify a piece.
    ``pieces`` is read several times, so pass a materialized table.
    """
    names, short = [F.col(f"`{c}`") for c in pieces.columns], F.col(length) <= CLASSES
    if capacity <= CLASSES:
        return place(pieces, capacity, length, order).select(*names, "sequence_id", "offset")
    bundled = materialize(place(pieces.where(short), CLASSES, length, order).select(
        *names, F.col("sequence_id").alias("_bundle"), F.col("offset").alias("_inner")))
    bundles = bundled.groupBy("_bundle").agg(F.sum(length).alias(length))
    # A bundle has no document, and a long piece no bundle.
    blank = [F.lit(None).cast(pieces.schema[c].dataType).alias(c) for c in pieces.columns if c != length]
    both = pieces.where(~short).withColumn("_bundle", F.lit(None).cast("long")).unionByName(bundles.select(length, "_bundle", *blank))
    placed = materialize(place(both, capacity, length, (*order, "_bundle")))
    inside = bundled.join(placed.where("_bundle IS NOT NULL").select("_bundle", "sequence_id", "offset"), "_bundle")
    return placed.where("_bundle IS NULL").select(*names, "sequence_id", "offset").union(
        inside.select(*names, "sequence_id", F.col("offset") + F.col("_inner")))


def packed_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_token: int = 1,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with their tokens and places: see ``tokenized_pieces`` and ``pack``."""
    return pack(materialize(tokenized_pieces(docs, ranks_file, capacity, end_token, key, text)), capacity, order=(key, "start"))
