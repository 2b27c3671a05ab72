"""Periodic runs of words equal those found by comparing every word for every period."""

import random

import pytest

from feedlens.llm import periodic_runs


def all_periods(words):
    """Runs with at least 4 repeats and 6 words, from the definition."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= 4 * period:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items() if e - s >= 6)


def made_up(rng):
    """Random words with repeated stretches of all sizes, some of them made of repeats themselves."""
    few = rng.choice([1, 2, 3, 50])
    words = [str(rng.randrange(few)) for _ in range(rng.choice([0, 1, 5, 40, 200]))]
    for _ in range(rng.randrange(4)):
        block = [str(rng.randrange(few)) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 40]))]
        if rng.random() < 0.3:
            block = block * 4 + ["x"]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (block * 10)[:rng.randrange(len(block) * 3, len(block) * 9)]
    return words


def test_runs_equal_the_definition(spark):
    rng = random.Random(5)
    texts = [made_up(rng) for _ in range(600)]
    rows = [(i, " \t".join(words), "kept out") for i, words in enumerate(texts)]
    rows += [(600, None, ""), (601, "", ""), (602, " \n ", ""), (603, "é" * 9 + " a\u00a0b" * 6, ""), (None, "a " * 20, ""), (None, "a " * 20, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    for i, words in enumerate(texts):
        want = all_periods(words)
        assert [tuple(r) for r in found[i].runs] == want
        gone = {at for s, n, q in want for at in range(s + q, s + n)}
        assert found[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in gone)
    assert all(found[i].runs == [] and found[i].collapsed == "" for i in (600, 601, 602))
    # A no-break space is part of a word.
    assert tuple(found[603].runs[0]) == (1, 6, 1) and tuple(found[None].runs[0]) == (0, 20, 1)
    assert periodic_runs.find_runs(docs).count() == len(rows) and periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_report_of_a_very_long_text(spark):
    # 300,000 words: a part without repeats, then a block of 1,000 words over and over.
    words = [f"w{i}" for i in range(50_000)] + [f"v{i % 1000}" for i in range(250_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "no repeats here")], "doc_id bigint, text string")
    long, short = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert (long.n_runs, long.start, long.length, long.period, long.exponent_milli) == (1, 50_000, 250_000, 1000, 250_000)
    assert (short.n_runs, short.start, short.exponent_milli) == (0, None, None) and len(short.runs_sha256) == 64
    with pytest.raises(ValueError, match="4 repeats"):
        periodic_runs.find_runs(docs, min_repeats=3)
