"""Dealing documents into shards of equal row counts that keep linked documents together.

Documents that share a hub (by default: equal texts) are linked, and form a group. Balanced label
propagation brings them together. A document's first label is a shard that its key alone decides. In every
round the documents of a group take the label that most of them have, among the shards with room
for the whole group. If more groups want a shard than fit, some wait for the next round, and so do all
smaller groups: thus only a group that no shard has room for is split, over the shards with the most
room. Groups that still wait after the last round are placed by size. Documents without links then fill
the shards up, so that row counts differ by one at most.

The driver sees only how many groups of each size want each shard. No step gathers a group: its labels
are counted, and groups that want the same are numbered; the numbers say which of them move.

Cases: a null text has size 16 and its own hub; equal rows are dealt one by one; documents
without a key are dealt too; an empty table gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import dense_index
from feedlens.session import materialize

# What a row takes in a shard beside its text.
ROW_BYTES = 16
PART = "low bigint, high bigint, start bigint, end bigint, shard int"


def place(groups: dict[int, int], quota: list[int]) -> tuple[list[tuple[int, ...]], list[int]]:
    """Where ``groups[size]`` groups of each size go, and the room that is left in each shard.

    A part ``(size, low, high, start, end, shard)`` sends the members from ``start`` to ``end`` of the groups
    numbered from ``low`` to ``high`` to ``shard``; the ends are exclusive.
    """
    room, parts = list(quota), []
    for size in sorted(groups, reverse=True):
        at = 0
        for s, free in enumerate(room):
            fit = min(groups[size] - at, free // size)
            if fit:
                parts.append((size, at, at + fit, 0, size, s))
                room[s], at = free - fit * size, at + fit
        # These fit nowhere; there are fewer of them than shards.
        for group in range(at, groups[size]):
            start = 0
            while start < size:
                s = room.index(max(room))
                end = min(size, start + room[s])
                parts.append((size, group, group + 1, start, end, s))
                room[s], start = room[s] - end + start, end
    return parts, room


def settle(wishes: dict[tuple[int, int], int], room: list[int]) -> tuple[list[tuple[int, ...]], list[int]]:
    """Which groups move to the shard they want, and the room that is left; ``wishes[size, shard]`` counts groups.

    A part is that of ``place`` with the wanted shard after the size. Groups that no part names wait.
    """
    room, parts = list(room), []
    for size in sorted({size for size, _ in wishes}, reverse=True):
        late = []
        for s in range(len(room)):
            groups = wishes.get((size, s), 0)
            fit = min(groups, room[s] // size)
            if fit:
                parts.append((size, s, 0, fit, 0, size, s))
                room[s] -= fit * size
            if fit < groups:
                late.append((s, fit, groups))
        if late and max(room) >= size:
            break
        for s, fit, groups in late:
            for group in range(fit, groups):
                split, room = place({size: 1}, room)
                parts += [(size, s, group, group + 1, *part[3:]) for part in split]
    return parts, room


def propagate(groups: DataFrame, quota: list[int], rounds: int = 8) -> tuple[DataFrame, list[int]]:
    """``(_hub, _parts)``, where the documents of each group go, and the room that is left in each shard.

    ``groups`` has ``_hub``, ``_members`` and ``_labels``, an array of ``(n, shard)``: how many members have which label.
    """
    room, waiting = list(quota), groups
    moved = [groups.where("false").select("_hub", F.lit(None).cast(f"array<struct<{PART}>>").alias("_parts"))]
    for turn in range(rounds + 1):
        free = F.array(*[F.lit(n).cast("long") for n in room])
        fits = F.filter(F.transform(free, lambda n, s: F.when(n >= F.col("_members"), s)), lambda s: s.isNotNull())
        known = F.filter("_labels", lambda x: F.array_contains(fits, x["shard"]))
        # Equal counts are decided by a hash, or all such groups would want the same shard.
        most = F.array_max(F.transform(known, lambda x: F.struct(x["n"], F.xxhash64("_hub", x["shard"]), x["shard"].alias("shard"))))["shard"]
        other = F.get(fits, F.pmod(F.xxhash64("_hub", F.lit(turn)), F.greatest(F.size(fits), F.lit(1))).cast("int"))
        want = F.coalesce(most, other, F.lit(0)) if turn < rounds else F.lit(0)
        asking = waiting.withColumn("_want", F.struct("_members", want.cast("int").alias("shard")))
        # At most one row for each size and shard.
        wishes = {tuple(r["_want"]): r["count"] for r in asking.groupBy("_want").count().collect()}
        if not wishes:
            break
        if turn < rounds:
            parts, room = settle(wishes, room)
        else:
            parts, room = place({size: n for (size, _), n in wishes.items()}, room)
            parts = [(size, 0, *part) for size, *part in parts]
        table = groups.sparkSession.createDataFrame(
            parts, f"_members bigint, want int, {PART}").groupBy(
            F.struct("_members", F.col("want").alias("shard")).alias("_want")).agg(F.collect_list(F.struct("low", "high", "start", "end", "shard")).alias("_all"))
        told = materialize(dense_index(asking, "_want", F.col("_hub"), "_group").join(F.broadcast(table), "_want", "left").select(
            "_hub", "_members", "_labels", F.expr("filter(_all, p -> _group >= p.low AND _group < p.high)").alias("_parts")))
        moved.append(told.where("size(_parts) > 0").select("_hub", "_parts"))
        waiting = told.where("coalesce(size(_parts), 0) <= 0").drop("_parts")
    return reduce(DataFrame.union, moved), room


def shard(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text", hub: Column | None = None) -> DataFrame:
    """``(key, size, text_crc32, shard, slot)`` for every row; ``slot`` counts from 0 without gaps in each shard."""
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = materialize(docs.select(
        F.col(key).alias("_key"), (hub if hub is not None else F.xxhash64(text, F.length(text))).alias("_hub"),
        (F.octet_length(body) + ROW_BYTES).cast("long").alias("_size"), F.crc32(body).alias("_crc")))
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    labels = rows.where("_hub IS NOT NULL").groupBy("_hub", F.pmod(F.xxhash64("_key"), F.lit(shards)).cast("int").alias("shard")).agg(
        F.count(F.lit(1)).alias("n"))
    groups = labels.groupBy("_hub").agg(F.sum("n").alias("_members"), F.collect_list(F.struct("n", "shard")).alias("_labels"))
    placed, room = propagate(materialize(groups.where("_members > 1")), quota)
    marked = materialize(rows.join(placed, "_hub", "left"))

    columns = ["_key", "_hub", "_size", "_crc"]
    whole = marked.where("size(_parts) = 1").select(*columns, F.col("_parts")[0]["shard"].alias("shard"))
    split = dense_index(marked.where("size(_parts) > 1"), "_hub", F.col("_key"), "_m").select(
        *columns, F.expr("filter(_parts, p -> _m >= p.start AND _m < p.end)[0].shard").alias("shard"))
    ends = F.array(*[F.lit(sum(room[:s + 1])).cast("long") for s in range(shards)])
    alone = dense_index(marked.where("_parts IS NULL").withColumn("_all", F.lit(0)), "_all", F.struct("_key", "_hub"), "_m").select(
        *columns, F.size(F.filter(ends, lambda end: end <= F.col("_m"))).alias("shard"))
    dealt = materialize(whole.union(split).union(alone))
    return dense_index(dealt, "shard", F.struct("_key", "_hub"), "slot").select(
        F.col("_key").alias(key), F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"), "shard", "slot")
