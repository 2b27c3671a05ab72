"""Exact top-k search by inner product with a Voronoi join.

Every vector belongs to the cell of its nearest pivot. A summary of each cell (its size and
the largest distance from its pivot) bounds the inner products with a query q from both
sides: they lie within |q| x radius of q . pivot. The cells that surely hold k better
vectors give a floor for each query, and a query is sent only to cells that can reach it.
Large cells are cut into blocks, and each pair of a data block and a query block is searched
by one task, so no task grows with a frequent vector or with the table.

Components are scaled and rounded down to integers, so scores are exact and ties are real; the
smaller id wins them.

Cases: vectors that are null or hold null, NaN or infinite components take no part; shorter
vectors count as padded with zeros; equal vectors are all candidates; an empty table or an
empty query set gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize

# Pivots are this many vectors, the ones with the smallest hash of their id.
PIVOTS = 64
DATA_BLOCK = 20_000
QUERY_BLOCK = 2_000
# Scores computed at once in a task.
SLICE = 128


def integer_vectors(table: DataFrame, is_query: Column, key: str, vector: str, scale: int) -> DataFrame:
    """``(_id, _v, _query)`` of the rows that take part, with components scaled and rounded down."""
    whole = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(whole).select(
        F.col(key).alias("_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("_v"),
        F.coalesce(is_query, F.lit(False)).alias("_query"))


def _matrix(column: pa.Array | pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for row, values in zip(out, column.to_pylist() if isinstance(column, pa.Array) else column):
        row[:len(values)] = values
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Integers below 2^53 are exact in doubles.
    return np.einsum("ij,kj->ik", left, right)


def top_k(table: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """``(query_id, rank, key, score)``: for every query row, the ``k`` other rows with the highest scores."""
    vectors = materialize(integer_vectors(table, is_query, key, vector, scale))
    spark = table.sparkSession
    width = vectors.agg(F.max(F.size("_v"))).first()[0]
    if width is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score bigint")
    pivots = _matrix(vectors.orderBy(F.xxhash64("_id"), "_id").limit(PIVOTS).toPandas()["_v"], width)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _matrix(batch.column("_v"), width)
            apart = (data ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * _products(data, pivots)
            cell = apart.argmin(1)
            far = np.sqrt(np.maximum(apart[np.arange(len(cell)), cell], 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(far)],
                                             [*batch.schema.names, "_cell", "_far"])

    cells = materialize(vectors.mapInArrow(placed, "_id bigint, _v array<bigint>, _query boolean, _cell int, _far double"))
    summary = cells.groupBy("_cell").agg(F.count(F.lit(1)).alias("n"), F.max("_far").alias("r")).toPandas()  # one row per pivot
    which, size, radius = (summary[c].to_numpy() for c in ("_cell", "n", "r"))
    blocks = -(-size // DATA_BLOCK)
    query_blocks = max(1, -(-cells.where("_query").count() // QUERY_BLOCK))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _matrix(batch.column("_v"), width)
            middle = _products(data, pivots[which])
            slack = np.sqrt((data ** 2).sum(1))[:, None] * radius + 1e-6 * (1 + np.abs(middle))
            low, high = middle - slack, middle + slack
            order = np.argsort(-low, 1)
            # k + 1 vectors, since the query may be one of them.
            enough = np.cumsum(size[order], 1) > k
            last = np.where(enough.any(1), enough.argmax(1), len(which) - 1)
            floor = np.where(enough.any(1), low[np.arange(len(low)), order[np.arange(len(low)), last]], -np.inf)
            row, cell = np.nonzero(high >= floor[:, None])
            times = blocks[cell]
            row, cell = np.repeat(row, times), np.repeat(cell, times)
            block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(pa.array(row)), batch.column("_v").take(pa.array(row)),
                 pa.array(which[cell].astype(np.int32)), pa.array(block.astype(np.int32))], ["_id", "_v", "_cell", "_block"])

    part = F.pmod(F.xxhash64("_id"), F.lit(query_blocks)).cast("int").alias("_part")
    queries = cells.where("_query").select("_id", "_v").mapInArrow(
        routed, "_id bigint, _v array<bigint>, _cell int, _block int").select("*", part)
    count = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(which, blocks) for x in pair]), F.col("_cell"))
    data = cells.select("_id", "_v", "_cell", F.pmod(F.xxhash64("_id"), count).cast("int").alias("_block"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("_part"))

    def searched(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        stored = stored.sort_values("_id")
        ids, out = stored["_id"].to_numpy(), []
        if len(asked) and len(stored):
            points, names, right = _matrix(asked["_v"], width), asked["_id"].to_numpy(), _matrix(stored["_v"], width)
            for at in range(0, len(points), SLICE):
                scores = _products(points[at:at + SLICE], right)
                for name, row in zip(names[at:at + SLICE], scores):
                    row[ids == name] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    above, level = np.flatnonzero(row > least), np.flatnonzero(row == least)
                    best = np.append(above, level[:k - len(above)])  # ids ascend, so the smaller ones win ties
                    best = best[np.isfinite(row[best])]
                    out.append(pd.DataFrame({"query_id": name, "_id": ids[best], "score": row[best].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({c: np.array([], np.int64) for c in ("query_id", "_id", "score")})

    keys = ["_cell", "_block", "_part"]
    near = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(searched, "query_id bigint, _id bigint, score bigint")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("_id").alias(key), "score")
