"""Languages of a document as a mixture, found by expectation-maximisation.

A model holds, for every language, how likely each byte trigram is. It is counted on labelled
documents. A document is then taken as a mixture: expectation-maximisation finds the
proportions of languages that explain its trigrams best. Languages stay in the set
only if they raise the likelihood by more than their penalty, so a text in one language gets one.

Cases: a text that is null or has no letter is ``und`` with score 0, and so is every text if there are
no labelled documents; equal texts get equal answers; an empty table gives an empty result. Only the
text is used to predict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.common import slices

UNKNOWN = "und"
# Trigrams are hashed to this many bits.
BITS = 15
# Bytes counted at once, which bounds the memory that a very long text takes.
CHUNK = 1 << 20


def letters_only() -> np.ndarray:
    """Byte translation: ASCII letters in lower case, other ASCII as a blank, the rest as it is."""
    table = np.arange(256, dtype=np.uint32)
    table[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]
    return table


def trigram_counts(text: bytes, table: np.ndarray) -> np.ndarray:
    """How often each hashed trigram occurs in a UTF-8 text; blanks around it count as bytes."""
    counts = np.zeros(1 << BITS, np.int64)
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    for at in range(0, len(data) - 2, CHUNK):
        b = table[data[at:at + CHUNK + 2]]
        code = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(32 - BITS), minlength=1 << BITS)
    return counts


def fit(labelled: DataFrame, max_documents: int = 20_000, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-likelihoods, a row per language.

    At most about ``max_documents`` labelled documents are read, chosen by a hash of their text. Every
    task counts its own, Spark adds the counts up, and the driver receives one row per language.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share = min(1.0, max_documents / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64(text, F.lit(8)), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sums = letters_only(), {}
        for batch in slices(batches):
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[name] = sums.get(name, 0) + trigram_counts(body.as_py(), table)
        for name, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())],
                                             ["lang", "trigram", "n"])

    found = sample.select(F.col(lang).cast("string"), F.col(text).cast("binary")).mapInArrow(
        counted, "lang string, trigram int, n bigint").groupBy("lang", "trigram").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.collect_list(F.struct("trigram", "n")).alias("counts"))  # at most 2 ** BITS entries
    rows = found.orderBy("lang").select("lang", "counts.trigram", "counts.n").collect()
    seen = np.full((len(rows), 1 << BITS), 0.5)
    for i, row in enumerate(rows):
        seen[i, row["trigram"]] += row["n"]
    return [row["lang"] for row in rows], np.log(seen / seen.sum(1, keepdims=True))


def mixture(likelihood: np.ndarray, counts: np.ndarray, steps: int = 15) -> tuple[np.ndarray, float]:
    """Proportions of the languages (columns of ``likelihood``) behind the counted trigrams, and their log-likelihood."""
    total, share = counts.sum(), np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps):
        joint = likelihood * share
        new = (joint * (counts / joint.sum(1))[:, None]).sum(0) / total
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float((counts * np.log((likelihood * share).sum(1))).sum())


def language_set(logs: np.ndarray, counts: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The languages of one text, most frequent first, and their proportions.

    ``logs`` has a row per language and a column per distinct trigram. Starting from the best single
    language, the next one of the full mixture joins while it is worth ``penalty`` per log of the length.
    """
    alone = (logs * counts).sum(1)
    chosen, share, value = np.array([alone.argmax()]), np.ones(1), float(alone.max())
    if len(logs) > 1:
        likelihood = np.exp(logs - logs.max(0)).T
        value -= float((logs.max(0) * counts).sum())
        price = penalty * np.log(counts.sum() + 1)
        order = np.argsort(-mixture(likelihood, counts)[0], kind="stable")
        for other in order[order != chosen[0]]:
            wider = np.append(chosen, other)
            new, gained = mixture(likelihood[:, wider], counts)
            if gained - value <= price:
                break
            chosen, share, value = wider, new, gained
    rank = np.argsort(-share, kind="stable")
    return chosen[rank], share[rank]


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], penalty: float = 4.0, key: str = "doc_id",
            text: str = "text") -> DataFrame:
    """``(key, lang_pred, score, languages)``: the main language, its proportion, and all with theirs."""
    names, logs = model
    columns = np.ascontiguousarray(logs.T)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letters_only()
        for batch in slices(batches):
            found = []
            for body in batch.column(1):
                if not names or not body.is_valid:
                    found.append([])
                    continue
                counts = trigram_counts(body.as_py(), table)
                used = np.flatnonzero(counts)
                which, share = language_set(columns[used].T, counts[used].astype(float), penalty)
                found.append([{"lang": names[i], "share": float(s)} for i, s in zip(which, share)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0]["lang"] if x else UNKNOWN for x in found], pa.string()),
                 pa.array([min(1.0, x[0]["share"]) if x else 0.0 for x in found], pa.float64()),
                 pa.array(found, pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})))],
                [key, "lang_pred", "score", "languages"])

    # A text without letters is passed on as null.
    body = F.when(F.col(text).rlike(r"\p{L}"), F.col(text).cast("binary"))
    schema = StructType([docs.schema[key], *StructType.fromDDL(
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>").fields])
    return docs.select(key, body.alias("_text")).mapInArrow(judged, schema)
