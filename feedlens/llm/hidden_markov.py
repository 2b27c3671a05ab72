"""How likely texts are under a hidden Markov model of the corpus.

Each word comes from one of a few hidden states, which tend to last: a language, a register, a table. A state has a probability
for every *symbol*, one of ``SYMBOLS`` hash values of words; a word's share of its symbol is its share of the counted words.
So the model has a fixed size, while the word counts behind it grow with the corpus and stay in Spark.

* Training cuts all texts into windows of ``WINDOW`` words. Each pass of Baum-Welch sums the expected use of symbols and moves
  between states over all tasks. The first passes run on the driver, on at most about ``SAMPLE`` windows, to tell the states apart.
* Scoring multiplies one matrix for each word of the whole text, scaled as they grow small (the forward recursion). Windows are
  handled side by side as matrices from state to state, then chained, so a very long text needs no more time per word.
* Words that training never saw share one probability, the same in all states. Rare words are looked up by a join;
  the at most ``FREQUENT`` words that make up over 1 / ``FREQUENT`` of the corpus each are known to every task.

With one state this is the plain word-frequency model that ``base_score`` states.

Cases: words are separated by ASCII white space, A to Z count as lower case, and every text ends with an end token;
a null or empty text has only that; equal rows get equal scores; without training texts every score is 0; an empty table gives
an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.llm.common import text_groups
from feedlens.session import materialize

SYMBOLS = (1 << 16) - 2
# Symbols of unseen words, and of the room behind the end of a text.
UNSEEN, NOTHING = SYMBOLS, SYMBOLS + 1
WINDOW = 64
SAMPLE = 10_000
FREQUENT = 1_000_000
# Distinct words that a task counts before it passes them on; windows handled at once.
COUNTED = 500_000
TOGETHER = 4096
# Words that a task takes in one pass of training; each task sends a row for every symbol it has used.
PASSED = 4_000_000


class States(NamedTuple):
    """Probabilities of the first state, of moves between states, and of symbols (rows) in each state."""
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Model(NamedTuple):
    """States, word counts as a table, counts of frequent words, sums by symbol and the size of the corpus."""
    states: States
    rare: DataFrame
    frequent: Broadcast[dict[bytes, int]]
    symbol_size: np.ndarray
    tokens: int
    words: int


def tokens_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words and the end token, which is the empty string."""
    return [*(text or b"").lower().split(), b""]


def symbols_of(words: list[bytes]) -> np.ndarray:
    return (np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % SYMBOLS).astype(np.uint16)


def in_windows(symbols: np.ndarray) -> np.ndarray:
    """Rows of ``WINDOW`` symbols; the last one is filled up."""
    return np.append(symbols, np.full(-len(symbols) % WINDOW, NOTHING, np.uint16)).reshape(-1, WINDOW)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` for all words of a table with one binary column."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(tokens_of(text.as_py()))
                if len(found) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])
    return texts.mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def encoded(texts: DataFrame) -> DataFrame:
    """The windows of all texts as 16-bit symbols, many windows to a row."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_groups(batch, 0):
                rows = [in_windows(symbols_of(tokens_of(t.as_py()))) for t in batch.column(0).slice(begin, end - begin)]
                yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(rows).tobytes()], pa.binary())], ["windows"])
    return texts.mapInArrow(packed, "windows binary")


def sampled(windows: DataFrame, share: float) -> np.ndarray:
    """Different windows, chosen by a hash of their symbols."""
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [w for row in batch.column(0) for w in np.frombuffer(row.as_py(), np.uint16).reshape(-1, WINDOW)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b in map(np.ndarray.tobytes, rows) if zlib.crc32(b) < share * 2 ** 32], pa.binary())], ["window"])
    found = windows.mapInArrow(chosen, "window binary").distinct().orderBy("window").collect()
    return np.array([np.frombuffer(r["window"], np.uint16) for r in found], np.uint16).reshape(-1, WINDOW)


def expected(windows: np.ndarray, states: States) -> np.ndarray:
    """Expected use of every symbol (rows) in each state, then of every move, then of first states."""
    start, move, emit = (x.astype(np.float32) for x in states)
    k = len(start)
    total = np.zeros((SYMBOLS + 2 + k + 1, k))
    for begin in range(0, len(windows), TOGETHER):
        part = windows[begin:begin + TOGETHER].T
        ahead, scale = np.empty((WINDOW, part.shape[1], k), np.float32), np.empty((WINDOW, part.shape[1], 1), np.float32)
        for t, symbol in enumerate(part):
            now = (ahead[t - 1] @ move if t else start) * emit[symbol]
            scale[t] = now.sum(1, keepdims=True)
            ahead[t] = now / scale[t]
        behind, moves = np.ones_like(ahead[0]), np.zeros((k, k))
        for t in range(WINDOW - 1, 0, -1):
            use = emit[part[t]] * behind / scale[t]
            ahead[t] *= behind
            moves += (ahead[t - 1] * (part[t] != NOTHING)[:, None]).T @ use
            behind = use @ move.T
        ahead[0] *= behind
        for state in range(k):
            total[:SYMBOLS + 2, state] += np.bincount(part.ravel(), ahead[:, :, state].ravel(), SYMBOLS + 2)
        total[SYMBOLS + 2:-1] += moves * move
        total[-1] += ahead[0].sum(0)
    return total


def updated(total: np.ndarray, shares: np.ndarray, unseen: float, smoothing: float) -> States:
    """States from expected counts; ``smoothing`` words with the symbol ``shares`` of the whole corpus are added to each."""
    uses, moves, first = total[:SYMBOLS], total[SYMBOLS + 2:-1] + 1, total[-1] + 1
    emit = (uses + smoothing * shares[:, None]) / (uses.sum(0) + smoothing) * (1 - unseen)
    fixed = np.repeat([[unseen], [1.0]], len(first), 1)
    return States(first / first.sum(), moves / moves.sum(1, keepdims=True), np.concatenate([emit, fixed]))


def pass_over(windows: DataFrame, states: States) -> np.ndarray:
    """Expected counts over all windows: each task sums its own, Spark adds them up by symbol."""
    k = len(states.start)
    names = [f"s{i}" for i in range(k)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SYMBOLS + 2 + k + 1, k))
        for batch in batches:
            for row in batch.column(0):
                total += expected(np.frombuffer(row.as_py(), np.uint16).reshape(-1, WINDOW), states)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T.astype(np.float32))], ["row", *names])

    total = np.zeros((SYMBOLS + 2 + k + 1, k))
    # One row for each symbol, whatever the size of the corpus.
    for row in windows.mapInArrow(summed, ", ".join(["row bigint", *[f"{n} float" for n in names]])).groupBy("row").agg(
            *[F.sum(n).alias(n) for n in names]).collect():
        total[row["row"]] = row[1:]
    return total


def fit(docs: DataFrame, states: int = 8, passes: int = 3, first_passes: int = 15, smoothing: float = 5000.0, text: str = "text") -> Model:
    """Learn from all texts of ``docs``: count their words, then run ``passes`` of Baum-Welch over all of them."""
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    symbol = F.crc32("word") % SYMBOLS
    counts = materialize(word_counts(texts).withColumn("symbol", symbol))
    sizes = np.zeros((2, SYMBOLS))
    by_symbol = counts.groupBy("symbol").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
    for row in by_symbol.collect():
        sizes[:, row["symbol"]] = row["n"], row["words"]
    tokens, words = map(int, sizes.sum(1))
    size = sizes[0] + 0.5 * sizes[1]
    unseen = 0.5 / (tokens + 0.5 * (words + 1))
    frequent = counts.where(F.col("n") * FREQUENT > tokens).select("word", "n").toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in frequent.columns))))
    rare = counts.where(F.col("n") * FREQUENT <= tokens).select("word", F.col("n").alias("seen"))
    shares = size / max(size.sum(), 1)
    # Made-up counts around the corpus average, so that states differ from the start.
    noise = np.exp(np.random.default_rng(0).normal(0, 0.5 * (states > 1), (SYMBOLS, states)))
    total = np.zeros((SYMBOLS + 2 + states + 1, states))
    total[:SYMBOLS] = shares[:, None] * noise * tokens / states
    total[SYMBOLS + 2:-1] = 9 * states * np.eye(states)
    found = updated(total, shares, unseen, smoothing)
    if tokens and states > 1:
        windows = materialize(encoded(texts))
        few = windows.coalesce(-(-tokens // PASSED))
        sample = sampled(windows, min(1.0, SAMPLE * WINDOW / tokens))
        for _ in range(first_passes if len(sample) else 0):
            found = updated(expected(sample, found), shares, unseen, smoothing)
        for _ in range(passes):
            found = updated(pass_over(few, found), shares, unseen, smoothing)
    return Model(found, rare, frequent, size, tokens, words)


def forward(texts: list[np.ndarray], states: States) -> np.ndarray:
    """Natural logarithm of the probability of each sequence of symbols."""
    start, move, emit = states
    parts = [in_windows(t) for t in texts]
    sizes = np.array([len(p) for p in parts])
    first, windows = np.cumsum(sizes) - sizes, np.concatenate(parts)
    steps = np.empty((len(windows), len(start), len(start)))
    steps[:] = move
    steps[first] = start
    logs = np.zeros(len(windows))
    for t, symbol in enumerate(windows.T):
        steps = (steps @ move if t else steps) * emit[symbol][:, None]
        scale = steps.sum((1, 2))
        steps /= scale[:, None, None]
        logs += np.log(scale)
    out = np.add.reduceat(logs, first)
    # Chain the windows of each text, longest texts first.
    order = np.argsort(-sizes, kind="stable")
    at = np.full((len(texts), len(start)), 1 / len(start))
    for step in range(sizes.max()):
        order = order[:np.searchsorted(-sizes[order], -step)]
        at[order] = (at[order, None] @ steps[first[order] + step])[:, 0]
        scale = at[order].sum(1)
        at[order] /= scale[:, None]
        out[order] += np.log(scale)
    return out


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)``: log10 probabilities of every whole text.

    ``n_known`` counts the tokens that occur in the training texts; ``base_score`` only uses word frequencies.
    """
    states, rare, frequent, symbol_size, tokens, words = model
    whole = tokens + 0.5 * (words + 1)
    row_id = [F.xxhash64(key).alias("_a"), F.xxhash64("_text").alias("_b")]
    texts = docs.select(F.col(key), F.col(text).cast("binary").alias("_text")).select("*", *row_id)

    def unusual(text: bytes | None) -> list[bytes]:
        """Different words of a text that are not frequent."""
        common = frequent.value
        return list(dict.fromkeys(w for w in tokens_of(text) if w not in common))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_groups(batch, 0):
                part = batch.slice(begin, end - begin)
                found = [unusual(t.as_py()) for t in part.column(0)]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).take(row), part.column(2).take(row), pa.array([i for f in found for i in range(len(f))], pa.int32()),
                     pa.array([w for f in found for w in f], pa.binary())], ["_a", "_b", "place", "word"])

    # A word outside the frequent ones makes up at most 1 / FREQUENT of the corpus, so no word has a large part of these rows.
    asked = texts.select("_text", "_a", "_b").mapInArrow(looked_up, "_a bigint, _b bigint, place int, word binary")
    # One number for each known word of a text: its count, then its place among the unusual words.
    found = asked.join(rare, "word").groupBy("_a", "_b").agg(
        F.collect_list(F.shiftleft("seen", 32).bitwiseOR(F.col("place").cast("long"))).alias("_seen"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_groups(batch, 1):
                part, coded, sums = batch.slice(begin, end - begin), [], []
                common = frequent.value
                for body, seen in zip(part.column(1), part.column(2)):
                    said, others = tokens_of(body.as_py()), unusual(body.as_py())
                    own = {others[x & 0xFFFFFFFF]: x >> 32 for x in seen.as_py() or ()}
                    n = np.array([common.get(w) or own.get(w, 0) for w in said])
                    symbol = symbols_of(said)
                    inside = np.where(n > 0, np.log10((n + 0.5) / np.maximum(symbol_size[symbol], 0.5)), 0)
                    coded.append(np.where(n > 0, symbol, np.uint16(UNSEEN)))
                    sums.append((len(said), np.count_nonzero(n), np.log10((n + 0.5) / whole).sum(), inside.sum()))
                size, seen, base, inside = np.array(sums).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size.astype(np.int64)), pa.array(seen.astype(np.int64)), pa.array(np.full(len(sums), tokens)),
                     pa.array(base), pa.array(forward(coded, states) / np.log(10) + inside)],
                    [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = StructType([docs.schema[key], *StructType.fromDDL(
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double").fields])
    return texts.join(found, ["_a", "_b"], "left").select(key, "_text", "_seen").mapInArrow(scored, schema)
