"""Helpers shared by the text operators: checked broadcasts, ranks and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import materialize

# A broadcast side may hold at most this many narrow rows (a few tens of MB in memory).
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``table`` in ``folder``, a Parquet file or a folder of them."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that a task holds the Python objects of a few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_groups(batch: pa.RecordBatch, column: int, max_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Bounds of stretches of rows with at most about ``max_bytes`` of text in ``column``; a longer text is alone."""
    begin = held = 0
    for i, text in enumerate(batch.column(column)):
        size = len(text.as_buffer()) if text.is_valid else 0
        if held and held + size > max_bytes:
            yield begin, i
            begin, held = i, 0
        held += size
    if batch.num_rows:
        yield begin, batch.num_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave the join to the planner.

    ``df`` is counted, so pass a materialized table with few columns.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_row_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``_row``, which tells rows apart even if ``key`` is null or repeated; only equal rows share it.

    It is made from the row's content, so it is the same whenever ``df`` is read, and sorts like ``key``, nulls last.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    # The hash skips nulls, so it is also told where they are.
    content = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return df.withColumn("_row", F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), content.alias("content")))


def without_rows(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``keyed``, a table from ``with_row_key``, whose ``_row`` is not in ``rows``."""
    gone = materialize(rows.select("_row").distinct())
    return keyed.join(broadcast_if_small(gone), "_row", "left_anti").select(*[F.col(f"`{c}`") for c in keyed.columns])


def dense_index(df: DataFrame, key: str, order: Column, name: str, blocks: int = 512) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... without gaps among the rows of each ``key`` value.

    Rows of one key are dealt into ``blocks`` hash blocks, numbered inside each
    block and shifted by the sizes of the blocks before it, so a key that holds
    most of the table is numbered by many tasks. ``order`` must identify a row;
    ``df`` is read twice and has to be stable (materialized or derived from tables).
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(key, "_block").orderBy(order))
    return (dealt.withColumn("_row", within).join(starts, [key, "_block"])
            .withColumn(name, F.col("_start") + F.col("_row") - 1).drop("_block", "_row", "_start"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges(a, b)``; component is the smallest node.

    Alternates the two star steps of Kiveris et al. (2014): every node points its
    larger neighbours to its smallest one, then its smaller neighbours likewise,
    until nothing changes. Each round aggregates before it joins, so a node with
    many links costs one row per link and no task holds a node's whole neighbourhood.
    """
    def same(df: DataFrame) -> tuple:
        row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        return row["n"], row["h"]

    # Every edge runs from its larger node a to its smaller node b.
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = same(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        links = materialize(small)
        before, state = state, same(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
