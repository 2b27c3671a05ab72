"""Severity of toxic language by cumulative-link ordinal regression.

Severity has ordered grades, 0 for clean. The model has one weight per word and one threshold
between neighbouring grades: the chance of a grade above k is logistic(w . x - threshold k), where x
marks which of the model's words a text contains. All thresholds share the weights. The output
is the expected severity, the sum of these chances.

The model's words are those that occur much more often in toxic documents than in others, so
features are sparse and a document is reduced to a few numbers before any modelling.

Cases: a null or empty text has no words and gets the base severity; equal texts get equal answers;
without labelled toxic documents every severity is 0; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.common import broadcast_if_small, slices
from feedlens.session import materialize

WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    words: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray


def marked_words(docs: DataFrame, words: dict[str, int], carry: list[str], text: str) -> DataFrame:
    """``carry`` columns and ``_found``: the numbers of the model's words that each text contains."""
    known = frozenset(words)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sorted(words[w] for w in known.intersection(WORD.findall((t or "").lower())))
                     for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.int32()))], [*carry, "_found"])

    schema = StructType([*docs.select(*carry).schema.fields, *StructType.fromDDL("_found array<int>").fields])
    return docs.select(*carry, text).mapInArrow(marked, schema)


def typical_words(labelled: DataFrame, toxic: str, text: str, most: int) -> dict[str, int]:
    """Words that are at least 3 times as frequent among toxic documents, best evidence first, with numbers."""
    sizes = labelled.agg(F.sum(F.col(toxic)).alias("t"), F.count(F.lit(1)).alias("n")).first()
    if not sizes["t"] or sizes["t"] == sizes["n"]:
        return {}
    words = F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))).alias("word")
    seen = labelled.select(words, toxic).groupBy("word").agg(F.sum(toxic).alias("t"), F.count(F.lit(1)).alias("n"))
    inside, outside = F.col("t") / sizes["t"], (F.col("n") - F.col("t") + 1) / (sizes["n"] - sizes["t"] + 1)
    best = seen.where((F.length("word") > 0) & (F.col("t") >= 3) & (inside > 3 * outside)).orderBy(
        F.desc(F.col("t") * F.log(inside / outside)), "word").limit(most)
    return {row["word"]: i for i, row in enumerate(best.select("word").collect())}


def fit_thresholds(rows: list[np.ndarray], grades: np.ndarray, n_words: int, top: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds that maximise the penalised likelihood, by gradient steps with momentum."""
    flat = np.concatenate([*rows, np.array([], np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    weights, bounds = np.zeros(n_words), np.linspace(1.0, 2.0, top)
    state = [np.zeros(n_words + top), np.zeros(n_words + top)]
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights[flat], len(rows))
        edge = np.column_stack([np.full(len(rows), -np.inf), bounds - score[:, None] * np.ones(top), np.full(len(rows), np.inf)])
        below = 1 / (1 + np.exp(-np.clip(edge, -30, 30)))
        below[:, 0], below[:, -1] = 0, 1
        at = np.arange(len(rows))
        chance = np.maximum(below[at, grades + 1] - below[at, grades], 1e-12)
        slope = below * (1 - below)
        upper, lower = slope[at, grades + 1] / chance, slope[at, grades] / chance
        to_words = np.bincount(flat, (upper - lower)[owner], n_words) + 0.5 * weights
        to_bounds = np.array([(lower[grades == k + 1]).sum() - (upper[grades == k]).sum() for k in range(top)])
        gradient = np.append(to_words, to_bounds) / len(rows)
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient ** 2
        move = 0.1 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, bounds = weights - move[:n_words], np.sort(bounds - move[n_words:])
    return weights, bounds


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_words: int = 500, grades: int = 3,
        key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model:
    """Learn from at most about ``max_documents`` labelled documents, chosen by a hash of their key.

    Labels say only whether a document is toxic. Toxic documents are graded by how many of the typical
    words they hold, in parts of equal size, from 1 to ``grades - 1``.
    """
    known = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).select(key, F.col(toxic).cast("int").alias("_toxic"))
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = materialize(known.where(F.pmod(F.xxhash64(key, F.lit(3)), F.lit(1 << 30)) < int(share * (1 << 30)) + 1))
    sample = materialize(docs.select(key, F.col(text).alias("_text")).join(broadcast_if_small(chosen), key).select("_toxic", "_text"))
    words = typical_words(sample, "_toxic", "_text", max_words)
    if not words:
        return Model({}, np.zeros(0), np.full(grades - 1, 30.0))
    found = marked_words(sample, words, ["_toxic"], "_text").toPandas()  # a few numbers for each sampled document
    is_toxic, size = found["_toxic"].to_numpy() == 1, found["_found"].map(len).to_numpy()
    cuts = np.quantile(size[is_toxic], np.arange(1, grades - 1) / (grades - 1))
    grade = np.where(is_toxic, 1 + np.searchsorted(cuts, size, "left"), 0)
    return Model(words, *fit_thresholds([np.asarray(x) for x in found["_found"]], grade, len(words), grades - 1))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, severity, grade, toxic)``: expected severity, the likeliest grade, and whether any toxicity is likely."""
    if not model.words:
        return docs.select(key, F.lit(0.0).alias("severity"), F.lit(0).alias("grade"), F.lit(False).alias("toxic"))
    weight = F.array(*[F.lit(float(w)) for w in model.weights])
    found = marked_words(docs, model.words, [key], text)
    total = F.aggregate("_found", F.lit(0.0), lambda sum_, i: sum_ + F.element_at(weight, i + 1))
    scored = found.select(key, total.alias("_score"))
    above = [1 / (1 + F.exp(F.lit(float(t)) - F.col("_score"))) for t in model.thresholds]
    chances = [1 - above[0], *[a - b for a, b in zip(above, above[1:])], above[-1]]
    return scored.select(key, sum(above[1:], above[0]).alias("severity"),
                         (F.array_position(F.array(*chances), F.array_max(F.array(*chances))) - 1).cast("int").alias("grade"),
                         (above[0] > 0.5).alias("toxic"))
