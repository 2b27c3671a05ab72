"""Periodic runs of words, found with string synchronising sets, and texts without their repeats.

A run is a stretch of words that repeats with a smallest period q at least ``min_repeats`` times,
and that no neighbouring word extends. Menus, tables and stuck generators leave such stretches.

* Periods under 8 are found by comparing every word with the one q words on.
* Longer periods are found at dyadic scales t = 8, 16, 32 ... Every window of t words has a hash. A position
  is in the synchronising set of t if the smallest hash of the t + 1 windows from there on is the first or the last one.
  That depends on the next 2t words alone, so a run with a period from t to 2t has set positions with equal
  contexts one period apart: neighbouring positions with equal contexts propose their distance as a period.
* Inside runs with a period of up to t / 4, windows have no hash at scale t. They are known by then, and the set stays sparse.

Proposals are extended to both sides with the hashes of windows of 1, 2, 4 ... words.

Cases: words are separated by ASCII white space; a null or empty text has no words and no runs; repeated rows have
equal results; an empty table gives an empty result. Work grows with n log n of a text's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.common import text_groups
from feedlens.llm.repeated_passages import window_minimum

# Periods below this are compared directly; scales start here.
SMALL = 8
NO_HASH = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def window_hashes(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Hashes of all windows of 1, 2, 4 ... words. Texts come longest first, so those with such windows lead."""
    levels = [mixed(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]
    while 2 << (len(levels) - 1) <= lengths[0]:
        width = 1 << (len(levels) - 1)
        fits = np.count_nonzero(lengths >= 2 * width)
        below = levels[-1][:starts[fits - 1] + lengths[fits - 1] + 1 - width]
        levels.append(mixed(below[:-width] * np.uint64(0x9E3779B97F4A7C15) + below[width:]))
    return levels


def extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last bound of the stretch around ``at`` that keeps ``period``."""
    right, left = at.copy(), at.copy()
    for k in reversed(range(len(levels))):
        hashes, width = levels[k], 1 << k
        for _ in range(2 if k == len(levels) - 1 else 1):
            other = right + period
            same = other < len(hashes)
            same[same] = hashes[right[same]] == hashes[other[same]]
            right[same] += width
            other = left + period - width
            same = (left >= width) & (other < len(hashes))
            same[same] = hashes[left[same] - width] == hashes[other[same]]
            left[same] -= width
    return left, right + period


def proposed(hashes: np.ndarray, contexts: np.ndarray, scale: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from ``scale`` to twice that, by neighbours with equal contexts in the synchronising set."""
    hashes = hashes.copy()
    dense = known[:, (known[2] * 4 <= scale) & (known[1] - known[0] >= scale) & (known[0] < len(hashes))]
    if dense.shape[1]:
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, dense[0], 1)
        np.add.at(edges, np.minimum(dense[1] - scale + 1, len(hashes)), -1)
        hashes[np.cumsum(edges[:-1]) > 0] = NO_HASH
    least = window_minimum(hashes, scale + 1)[:len(contexts)]
    chosen = np.flatnonzero((least < NO_HASH) & ((least == hashes[:len(least)]) | (least == hashes[scale:scale + len(least)])))
    order = np.argsort(contexts[chosen], kind="stable")
    at, context = chosen[order], contexts[chosen[order]]
    gap = at[1:] - at[:-1]
    pairs = np.flatnonzero((context[1:] == context[:-1]) & (gap >= scale) & (gap < 2 * scale))
    return at[pairs], gap[pairs]


def all_runs(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, repeats: int) -> np.ndarray:
    """Columns start, end and smallest period of every run; ``repeats`` must be 4 or more.

    ``ids`` holds all texts, longest first, with a number of its own behind each.
    """
    known = np.zeros((3, 0), np.int64)
    if not len(lengths) or not lengths[0]:
        return known
    for period in range(1, SMALL):
        same = np.flatnonzero(ids[period:] == ids[:-period])
        if len(same):
            head = np.append(True, same[1:] != same[:-1] + 1)
            first, last = same[head], same[np.append(head[1:], True)]
            known = np.append(known, [first, last + period + 1, np.full(len(first), period)], 1)
    known = distinct(known, repeats)
    levels = window_hashes(ids, starts, lengths)
    scale = SMALL
    while repeats * scale <= lengths[0]:
        fits = np.count_nonzero(lengths >= repeats * scale)
        end, k = starts[fits - 1] + lengths[fits - 1] + 1, scale.bit_length() - 1
        at, period = proposed(levels[k][:end - scale + 1], levels[k + 1][:end - 2 * scale + 1], scale, known)
        if len(at):
            known = distinct(np.append(known, [*extended(levels, at, period), period], 1), repeats)
        scale *= 2
    return known


def distinct(found: np.ndarray, repeats: int) -> np.ndarray:
    """Runs that are long enough, each with its smallest period; ``found`` has smaller periods first."""
    found = found[:, found[1] - found[0] >= repeats * found[2]]
    order = np.lexsort((found[2], found[1], found[0]))
    found = found[:, order]
    first = np.append(True, (np.diff(found[0]) != 0) | (np.diff(found[1]) != 0))[:found.shape[1]]
    return found[:, first]


def find_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, runs, collapsed)``: all runs of every text, and its words without the repeats, joined by one blank.

    ``runs`` has structs of ``start`` (from word 0), ``length`` and ``period``, ordered by start and period. Runs
    have at least ``min_words`` words. A word goes if some run holds it behind that run's first period.
    """
    if min_repeats < 4:
        raise ValueError("periods can only be found with certainty from 4 repeats on")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_groups(batch, 1):
                part = batch.slice(begin, end - begin)
                words = [t.as_py().split() if t.is_valid else [] for t in part.column(1)]
                lengths = np.array([len(w) for w in words])
                order = np.argsort(-lengths, kind="stable")
                lengths = lengths[order]
                starts = np.cumsum(lengths + 1) - lengths - 1
                ids, names, numbers = np.empty(lengths.sum() + len(lengths), np.int64), {}, count()
                for at, n, i in zip(starts.tolist(), lengths.tolist(), order.tolist()):
                    # A word keeps the number of its first place.
                    ids[at:at + n] = np.fromiter(map(names.setdefault, words[i], numbers), np.int64, n)
                    ids[at + n] = -1 - i
                runs = all_runs(ids, starts, lengths, min_repeats)
                runs = runs[:, runs[1] - runs[0] >= min_words]
                runs = runs[:, np.lexsort((runs[2], runs[0]))]
                owner = np.searchsorted(starts, runs[0], "right") - 1
                listed: list[list[dict]] = [[] for _ in words]
                for place, s, e, q in zip(owner.tolist(), *runs.tolist()):
                    listed[order[place]].append({"start": s - int(starts[place]), "length": e - s, "period": q})
                for i, own in enumerate(listed):
                    if own:
                        keep = np.ones(len(words[i]), bool)
                        for run in own:
                            keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
                        words[i] = [words[i][at] for at in np.flatnonzero(keep)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(listed, pa.list_(pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64())))),
                     pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())], [key, "runs", "collapsed"])

    schema = StructType([docs.schema[key], *StructType.fromDDL(
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string").fields])
    return docs.select(key, F.col(text).cast("binary").alias("_text")).mapInArrow(found, schema)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The longest run of every text, and digests of all its runs and of what is left without repeats.

    Ties for the longest run go to the smallest start, then to the smallest period; a text without runs has nulls.
    ``exponent_milli`` is 1000 times the number of periods in the run, rounded down.
    """
    found = find_runs(docs, key=key, text=text)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(key, F.size("runs").cast("long").alias("n_runs"), longest.alias("_longest"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        key, "n_runs", (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length DIV -_longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
