"""Removing passages that occur more than once, by hashes of text positions.

A passage of ``min_bytes`` bytes that starts at two places is repeated; every byte it
covers is removed at all its places. Positions are ranked by the bytes that follow
them, and Spark sorts the ranks. A rank here is a hash that names the bytes, so equal bytes have equal ranks
in any task, and no global numbering is needed.

* First only *anchors* are ranked, by ``min_bytes / 2`` bytes. The anchor of a passage is
  the position in its first half whose following bytes have the smallest hash. It
  depends on the passage alone, so equal passages have equal anchors, and a text has
  one anchor for about every 100 bytes. Most anchors are unique and end here.
* The second rank of an anchor covers every passage that it stands for. If that is
  found twice, all these passages are repeated.
* The passages of the other anchors are ranked one by one at ``min_bytes`` bytes.
  This finds the exact ends of repeated stretches.

A frequent passage would bring all its positions to one task. Each task therefore first
compares up to ``TOGETHER`` of its own positions at a time, and sends one witness of each rank to the sort.

Cases: a null text counts as empty; texts shorter than ``min_bytes`` stay as they are;
equal rows are treated alike; an empty table gives an empty result. Offsets count UTF-8
bytes, so a cut can split a character; ``deduplicated`` drops such fragments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import slices
from feedlens.session import materialize

# Passages handled at once within one text, which bounds the memory that a very long text takes.
CHUNK = 1 << 17
SPAN = 1 << 18
# Anchors or passages compared at once within a task, which bounds the memory that a batch of many repeats takes.
TOGETHER = 1 << 20
# Marks of a stretch of passages: all are repeated; they are to be ranked one by one.
FOUND, OPEN = 1, 2
# Odd multipliers of the position hash; odd numbers have inverses modulo 2^64.
BASE = 0x9E3779B97F4A7C15
MIX = 0xD6E8FEB86659FD93


class Ranks:
    """Hashes of any stretch of one slice of a text, from running sums of its bytes."""

    def __init__(self) -> None:
        ones = np.ones(1, np.uint64)
        self.up = np.multiply.accumulate(np.append(ones, np.full(SPAN, BASE, np.uint64)))
        self.down = np.multiply.accumulate(np.append(ones, np.full(SPAN, pow(BASE, -1, 1 << 64), np.uint64)))
        self.byte = np.random.default_rng(400).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

    def load(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte[data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def chunks(text: bytes, size: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Slices of a text with room on both sides: first and last passage start, offset of the slice, bytes."""
    data = np.frombuffer(text, np.uint8)
    for first in range(0, len(data) - size + 1, CHUNK):
        last = min(first + CHUNK, len(data) - size + 1) - 1
        begin = max(0, first - size)
        yield first, last, begin, data[begin:last + 2 * size]


def anchors(ranks: Ranks, text: bytes, size: int) -> Iterator[np.ndarray]:
    """Rows: inner rank, outer rank, first and last start of the passages of each anchor.

    An anchor whose passages lie in several slices has one row, or it would count as its own repeat.
    """
    half = size // 2
    width = size - half + 1
    held, held_at = None, -1
    for first, last, begin, data in chunks(text, size):
        ranks.load(data)
        at = np.arange(first - begin, last - begin + width)
        # Only the leading bytes are hashed to choose anchors; any content-based choice is right.
        near = ranks.of(at, at + min(32, half))
        near = (near ^ (near >> np.uint64(32))) * np.uint64(MIX)
        low = np.uint64(SPAN * 2 - 1)
        chosen = (window_minimum((near & ~low) | at.astype(np.uint64), width) & low).astype(np.int64)
        starts = np.flatnonzero(np.diff(chosen, prepend=-1))
        ends = np.append(starts[1:], len(chosen)) - 1
        anchor = chosen[starts]
        left, right = np.maximum(anchor - width + 1, 0), np.minimum(anchor + size, len(data))
        shape = ((anchor - left) * size * 2 + right - anchor).astype(np.uint64) * np.uint64(MIX)
        rows = np.stack([ranks.of(anchor, anchor + half), ranks.of(left, right) ^ shape,
                         (starts + first).astype(np.uint64), (ends + first).astype(np.uint64)])
        if held_at == anchor[0] + begin:
            rows[2, 0] = held[2, 0]
        elif held is not None:
            yield held
        yield rows[:, :-1]
        held, held_at = rows[:, -1:], anchor[-1] + begin
    if held is not None:
        yield held


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted columns: whether each row equals the one before it, and the one after it."""
    same = np.ones(len(columns[0]) - 1, bool)
    for c in columns:
        same &= c[1:] == c[:-1]
    return np.append(False, same), np.append(same, False)


def pack(first: np.ndarray, last: np.ndarray, found: np.ndarray, open_: np.ndarray | bool = False) -> pa.Array:
    """One number for a stretch of passage starts: first start, length, and the FOUND and OPEN bits.

    Half of all shuffled bytes would otherwise be spent on these small columns.
    """
    return pa.array(first.astype(np.int64) << 32 | (last - first).astype(np.int64) << 2 | found * FOUND | open_ * OPEN)


def unpack(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First and last starts of packed stretches."""
    packed = places.to_numpy()
    first = packed >> 32
    return first, first + ((packed & 0xFFFFFFFF) >> 2)


def spread(ids: pa.Array, start: np.ndarray) -> np.ndarray:
    """A sort key of its own for every start in every text, for rows that need no partner."""
    return (ids.to_numpy().view(np.uint64) + start.astype(np.uint64)) * np.uint64(MIX)


def passages(ranks: Ranks, text: bytes, low: np.ndarray, high: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Rows: rank and start of every passage in the given stretches, which are equal or apart."""
    order = np.argsort(low)
    low, high = low[order], high[order]
    for first, last, begin, data in chunks(text, size):
        inside = slice(np.searchsorted(high, first), np.searchsorted(low, last, "right"))
        start, end = np.maximum(low[inside], first), np.minimum(high[inside], last)
        n = end - start + 1
        at = np.repeat(start - np.cumsum(n) + n, n)
        at = np.unique(at + np.arange(len(at)))
        if len(at):
            ranks.load(data)
            yield np.stack([ranks.of(at - begin, at - begin + size), at.astype(np.uint64)])


def together(parts: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join the rows of neighbouring parts until they hold ``TOGETHER`` columns; also the number of each column's text."""
    owners, held, n = [], [], 0
    for owner, rows in parts:
        owners.append(np.full(rows.shape[1], owner, np.int32))
        held.append(rows)
        n += rows.shape[1]
        if n >= TOGETHER:
            yield np.concatenate(owners), np.concatenate(held, 1)
            owners, held, n = [], [], 0
    if held:
        yield np.concatenate(owners), np.concatenate(held, 1)


def _anchor_rows(size: int):
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = Ranks()
        for batch in batches:
            found = ((i, rows) for i, text in enumerate(batch.column(1)) if text.is_valid and len(text.as_buffer()) >= size
                     for rows in anchors(ranks, text.as_buffer(), size))
            for owner, rows in together(found):
                order = np.lexsort((rows[1], rows[0]))
                inner, outer, first, last = rows[:, order]
                before, after = runs(inner)
                alike_before, alike_after = runs(inner, outer)
                whole = alike_before | alike_after
                partly = before & ~alike_before | after & ~alike_after
                # The first row of each inner rank is its witness; the others are settled and go anywhere.
                settled = before
                ids = batch.column(0).take(pa.array(owner[order]))
                inner = np.where(settled, spread(ids, first), inner)
                keep = ~settled | whole | partly
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[keep]) for x in (inner.view(np.int64), outer.view(np.int64))]
                    + [ids.filter(pa.array(keep)), pack(first[keep], last[keep], whole[keep], partly[keep])],
                    ["inner", "outer", "_id", "place"])
    return ranked


def _passage_rows(size: int):
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = Ranks()
        for batch in batches:
            listed = ((i, rows) for i, (text, places) in enumerate(zip(batch.column("_text"), batch.column("_places")))
                      for rows in passages(ranks, text.as_buffer(), *unpack(places.values), size))
            for owner, (named, starts) in together(listed):
                order = np.argsort(named, kind="stable")
                before, after = (np.empty(len(order), bool) for _ in range(2))
                before[order], after[order] = runs(named[order])
                found = before | after
                # Neighbouring passages that are known to be repeated make one row; witnesses stay single.
                joined = np.append(False, before[1:] & before[:-1] & (owner[1:] == owner[:-1]) & (starts[1:] == starts[:-1] + np.uint64(1)))
                head = np.flatnonzero(~joined)
                tail = np.append(head[1:], len(joined)) - 1
                ids = batch.column("_id").take(pa.array(owner[head]))
                rank = np.where(before[head], spread(ids, starts[head]), named[head])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rank.view(np.int64)), ids, pack(starts[head], starts[tail], found[head])], ["rank", "_id", "place"])
    return ranked


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, counts = [], []
            for text, places in zip(batch.column("_text"), batch.column("_places")):
                data = text.as_buffer() if text.is_valid else b""
                n, removed, pieces, at, merged = len(data), 0, [], 0, []
                if places.is_valid:
                    low, high = unpack(places.values)
                    order = np.argsort(low, kind="stable")
                    low, high = low[order], np.maximum.accumulate(high[order] + size)
                    head = np.flatnonzero(np.append(True, low[1:] > high[:-1]))
                    merged = list(zip(low[head].tolist(), high[np.append(head[1:], len(low)) - 1].tolist()))
                view = memoryview(data)
                for start, end in merged:
                    pieces.append(view[at:start])
                    removed, at = removed + end - start, end
                kept.append(b"".join([*pieces, view[at:]]))
                counts.append((n, removed, len(merged)))
            columns = np.array(counts, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(kept, pa.binary()), *map(pa.array, columns)],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"])
    return cut


def without_repeats(docs: DataFrame, min_bytes: int = 400, text: str = "text") -> DataFrame:
    """Every row without its repeated passages.

    Returns ``row`` (a struct of the input row's other columns), ``kept`` (the remaining
    bytes), ``n_bytes`` of the whole text, ``n_removed`` and ``n_spans`` (removed stretches).
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    row = F.struct(*others) if others else F.struct(F.lit(0).alias("_"))
    whole = docs.select(row.alias("_row"), body.alias("_text"))
    whole = whole.select(F.xxhash64("_row", "_text").alias("_id"), "_row", "_text")

    ranked = whole.select("_id", "_text").mapInArrow(
        _anchor_rows(min_bytes), "inner bigint, outer bigint, _id bigint, place bigint")
    by_rank = Window.partitionBy("inner").orderBy("outer")
    before, after = F.lag("outer").over(by_rank), F.lead("outer").over(by_rank)
    same, other = (before == F.col("outer")) | (after == F.col("outer")), (before != F.col("outer")) | (after != F.col("outer"))
    marks = F.when(same, FOUND).otherwise(0).bitwiseOR(F.when(other, OPEN).otherwise(0)).cast("long")
    judged = materialize(ranked.select("_id", F.col("place").bitwiseOR(marks).alias("place")).where(f"place & {FOUND | OPEN} <> 0"))

    places = F.collect_list("place").alias("_places")
    passages = whole.join(judged.where(f"place & {OPEN} <> 0").groupBy("_id").agg(places), "_id").mapInArrow(
        _passage_rows(min_bytes), "rank bigint, _id bigint, place bigint")
    shared = F.count(F.lit(1)).over(Window.partitionBy("rank")) > 1
    exact = passages.select("_id", "place", shared.alias("_shared")).where(f"_shared OR place & {FOUND} <> 0").select("_id", "place")
    repeats = judged.where(f"place & {FOUND} <> 0").union(exact)
    types = dict(whole.dtypes)
    return whole.join(repeats.groupBy("_id").agg(places), "_id", "left").mapInArrow(
        _cut(min_bytes), f"row {types['_row']}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def deduplicated(docs: DataFrame, min_bytes: int = 400, text: str = "text") -> DataFrame:
    """``docs`` with the same columns, whose ``text`` has lost its repeated passages.

    A null text becomes empty. Bytes of characters that a cut has split are dropped.
    """
    @F.pandas_udf("string")
    def decoded(kept):
        return kept.map(lambda b: b.decode("utf-8", "ignore"))

    cut = without_repeats(docs, min_bytes, text)
    return cut.select(*[decoded("kept").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
