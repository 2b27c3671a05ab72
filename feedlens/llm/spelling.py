"""Spelling variants: frequent forms of rarer words that differ by one letter, found with an FM-index.

Two words are near if one inserted, deleted or replaced letter turns one into the other. The letter lies in one half of the
word, so the other half is the same in both. Each search takes one half exactly and the other with one error:
first halves read forwards, last halves read backwards.

* The vocabulary is sorted in reading direction and cut into blocks of about ``BLOCK_WORDS`` words. A word visits the blocks
  that hold words with its exact half, mostly one.
* Each block is an FM-index over its words, each behind a delimiter. An interval of suffix ranks stands for all words with the
  letters read so far, and two rank queries extend it by a letter. The delimiter at the end tells whole words.
* Every word follows its form, that one its own, and so on up to a word without a form, the root.

Cases: null and empty texts hold no words; ties between forms go to the smallest word in code-point order; a word without near
words has a null form and is its own root; an empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]"
# Words in one index, and searches made at once; both bound the memory of a task.
BLOCK_WORDS = 100_000
SEARCHES = 20_000
# Distinct words that a task counts before it passes them on.
COUNTED = 500_000


def word_counts(docs: DataFrame, min_letters: int = 6, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each maximal run of letters occurs, with A to Z in lower case."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, found = re.compile(LETTERS + "{%d,}" % min_letters), Counter()

        def rows() -> pa.RecordBatch:
            words = [w.encode().lower() for w in found]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for body in batch.column(0):
                if body.is_valid:
                    found.update(run.findall(body.as_py()))
                if len(found) > COUNTED:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select(text).mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def ranges(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the range that each comes from."""
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) + (start - np.cumsum(size) + size)[owner], owner


class WordIndex:
    """An FM-index over words; intervals of ranks grow by one letter in reading direction."""

    def __init__(self, words: list[str]) -> None:
        lengths = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(points, return_inverse=True)
        # Item i of a word stands for its first i letters, read from the last one back to the delimiter.
        first = np.cumsum(lengths + 1) - lengths - 1
        size, n_words = len(points) + len(words), len(words)
        letter_at = np.ones(size, bool)
        letter_at[first] = False
        rank = np.empty(size, np.int64)
        rank[first], rank[letter_at] = np.arange(n_words), codes + n_words
        begin, step = np.repeat(first, lengths + 1), 1
        while True:
            pair = rank * (size + n_words + 1) + rank[np.maximum(np.arange(size) - step, begin)]
            order = np.argsort(pair, kind="stable")
            new = np.empty(size, np.int64)
            new[order] = np.cumsum(np.append(0, np.diff(pair[order]) != 0))
            rank, step = new, step * 2
            if new.max() == size - 1:
                break
        # The letter that follows each item, 0 at the end of a word, in order of rank.
        follows = np.zeros(size, np.int64)
        follows[np.flatnonzero(letter_at) - 1] = codes + 1
        self.next = np.empty(size, np.int64)
        self.next[rank] = follows
        self.size, self.words = size, n_words
        inner = np.flatnonzero(self.next)
        self.places = np.sort(self.next[inner] * (size + 1) + inner)
        self.ends = np.flatnonzero(self.next == 0)
        self.owner = np.argsort(rank[first + lengths])

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Numbers of letters in this index; letters that it lacks get one that never occurs."""
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + 1, len(self.alphabet) + 1)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more letter; they are empty if no word goes on like that."""
        key = letter * (self.size + 1)
        return self.words + np.searchsorted(self.places, key + low), self.words + np.searchsorted(self.places, key + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every letter that can follow each interval: number of the interval, letter, new interval."""
        # Equal prefixes share an interval and all others are disjoint, so this looks at each word once.
        one, first, back = np.unique(low, return_index=True, return_inverse=True)
        place, owner = ranges(one, high[first] - one)
        pairs = np.unique(owner * (len(self.alphabet) + 1) + self.next[place])
        owner, letter = np.divmod(pairs, len(self.alphabet) + 1)
        owner, letter = owner[letter > 0], letter[letter > 0]
        new_low, new_high = self.extend(letter, one[owner], high[first][owner])
        begin = np.searchsorted(owner, np.arange(len(one)))
        size = np.append(begin[1:], len(owner)) - begin
        row, source = ranges(begin[back], size[back])
        return source, letter[row], new_low[row], new_high[row]

    def near(self, points: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, word) of near words that share the first half; ``points`` has a row for each word of one length.

        ``own`` tells which of them are in this index. Once such a word is alone in its interval, its search ends.
        """
        letters = self.codes(points)
        count, length = letters.shape
        row, low, high = np.arange(count), np.zeros(count, np.int64), np.full(count, self.words)
        wrong = np.zeros((3, 0), np.int64)
        for at in range(length + 1):
            if at >= length // 2:
                source, letter, new_low, new_high = self.branches(low, high)
                branch = np.stack([row[source], new_low, new_high])
                if at < length:
                    branch = branch[:, letter != letters[branch[0], at]]
                # An inserted letter is followed by the word's own next one; a replaced or left out one is not.
                wrong = np.append(wrong, branch, 1)
            if at < length:
                wrong[1:] = self.extend(letters[wrong[0], at], *wrong[1:])
                if at >= length // 2:
                    wrong = np.concatenate([wrong, branch, [row, low, high]], 1)
                wrong = wrong[:, wrong[1] < wrong[2]]
                low, high = self.extend(letters[row, at], low, high)
                others = high - low > own[row]
                row, low, high = row[others], low[others], high[others]
                if not len(row) and not wrong.shape[1]:
                    break
        word = np.searchsorted(self.ends, wrong[1])
        whole = word < np.searchsorted(self.ends, wrong[2])
        found = np.unique(wrong[0, whole] * self.words + self.owner[word[whole]])
        return np.divmod(found, self.words)


def _search(block: pa.Table, asked: pa.Table) -> pa.Table:
    """Near words in one block for all words that visit it."""
    words, seekers = block.column("read").to_pylist(), asked.column("read").to_pylist()
    rows, found = [], []
    if words and seekers:
        index, held = WordIndex(words), set(words)
        own = np.array([w in held for w in seekers])
        lengths = np.array([len(w) for w in seekers])
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for at in range(0, len(same), SEARCHES):
                some = same[at:at + SEARCHES]
                points = np.frombuffer("".join(seekers[i] for i in some).encode("utf-32-le"), np.uint32)
                row, word = index.near(points.reshape(len(some), length), own[some])
                rows.append(some[row])
                found.append(word)
    rows, found = (pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (rows, found))
    return pa.table({"word": asked.column("word").take(rows), "near": block.column("word").take(found), "near_n": block.column("n").take(found)})


def near_pairs(words: DataFrame, backwards: bool) -> DataFrame:
    """``(word, near, near_n)`` for near words that share their first half, or their last half if read backwards."""
    read = words.withColumn("read", F.reverse("word") if backwards else F.col("word"))
    blocks = materialize(read.repartitionByRange(max(1, -(-words.count() // BLOCK_WORDS)), "read").withColumn("block", F.spark_partition_id()))
    # One row for each block, so it stays small.
    edges = sorted((r["low"], r["block"]) for r in blocks.groupBy("block").agg(F.min("read").alias("low")).collect())
    lows, numbers = [low for low, _ in edges], [number for _, number in edges]

    @F.udf("array<int>", useArrow=True)
    def visited(word: str) -> list[int]:
        half = word[:len(word) // 2]
        return numbers[max(0, bisect_right(lows, half) - 1):bisect_right(lows, half + "\U0010FFFF")]

    asked = blocks.select("word", "read", F.explode(visited("read")).alias("block"))
    return blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(_search, "word string, near string, near_n bigint")


def variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The form and root of every word of a table ``(word, n)`` without repeated words.

    ``form`` is the near word that occurs most, if at least ``ratio`` times as often as the word; ``form_n`` is its
    count, ``n_near`` the number of near words, and ``root`` the last word when forms are followed.
    """
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_pairs(words, False).union(near_pairs(words, True)).distinct().groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("best.n")).alias("form_n")))
    # Each step doubles how far a word has followed its forms; counts grow along the way, so there are no circles.
    hops = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        hops = materialize(hops.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = hops.where("moved").limit(1).count()
        hops = hops.select("word", "root")
        if not moved:
            break
    return formed.join(hops, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5, text: str = "text") -> DataFrame:
    """Forms and roots of all words of ``docs`` that have ``min_letters`` letters or more and occur at least ``min_count`` times."""
    return variants(word_counts(docs, min_letters, text).where(F.col("n") >= min_count), ratio)
