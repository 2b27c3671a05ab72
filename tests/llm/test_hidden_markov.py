"""The likelihood of texts equals the sum over all paths of states, and word counts equal plain Python."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from feedlens.llm import hidden_markov as hmm

EN, DE = "the house is near the old river and we like it".split(), "das haus ist nahe dem alten fluss und wir haben es".split()


def test_forward_equals_all_paths(monkeypatch):
    monkeypatch.setattr(hmm, "WINDOW", 3)
    rng = np.random.default_rng(1)
    states = hmm.States(*(x / x.sum(-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)))), rng.random((hmm.SYMBOLS + 2, 2)))
    states.emit[hmm.NOTHING] = 1
    texts = [rng.integers(0, hmm.SYMBOLS + 1, n).astype(np.uint16) for n in (1, 3, 4, 9, 8)]
    for text, got in zip(texts, hmm.forward(texts, states)):
        want = 0
        for path in itertools.product(range(2), repeat=len(text)):
            p = states.start[path[0]] * states.emit[text[0], path[0]]
            for i in range(1, len(text)):
                p *= states.move[path[i - 1], path[i]] * states.emit[text[i], path[i]]
            want += p
        assert math.isclose(got, math.log(want), rel_tol=1e-9)


def test_expected_counts_equal_all_paths(monkeypatch):
    monkeypatch.setattr(hmm, "WINDOW", 4)
    rng = np.random.default_rng(2)
    states = hmm.States(*(x / x.sum(-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)))), rng.random((hmm.SYMBOLS + 2, 2)))
    states.emit[hmm.NOTHING] = 1
    text = np.array([5, 9, 5], np.uint16)
    want, whole = np.zeros((hmm.SYMBOLS + 5, 2)), 0
    for path in itertools.product(range(2), repeat=3):
        p = states.start[path[0]] * np.prod([states.emit[s, k] for s, k in zip(text, path)]) * states.move[path[0], path[1]] * states.move[path[1], path[2]]
        whole += p
        for symbol, state in zip(text, path):
            want[symbol, state] += p
        for a, b in itertools.pairwise(path):
            want[hmm.SYMBOLS + 2 + a, b] += p
        want[-1, path[0]] += p
    got = hmm.expected(hmm.in_windows(text), states)
    got[hmm.NOTHING] = 0
    assert np.allclose(got, want / whole, atol=1e-5)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    return [" ".join(rng.choice(EN if i % 2 else DE, rng.integers(30, 90))) for i in range(300)]


def test_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(hmm, "FREQUENT", 20)
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    odd = [(1, None), (2, ""), (3, "The THE x new words"), (4, texts[0]), (4, texts[0]), (None, "x"), (5, " ".join(texts * 10)), (6, texts[0] + " new")]
    docs = spark.createDataFrame(odd, "doc_id bigint, text string").selectExpr("*", "1 AS score", "2 AS word")
    counts = Counter(w for t in texts for w in [*t.split(), ""])
    n, v = sum(counts.values()), len(counts)
    for states in (1, 3):
        model = hmm.fit(train, states=states, smoothing=10.0)
        found = hmm.score(docs, model).collect()
        assert len(found) == len(odd)
        rows = {r.doc_id: r for r in found}
        for key, text in odd:
            said = [*(text or "").encode().lower().decode().replace(" ", "_").split(), ""]
            base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in said)
            assert (rows[key].n_tokens, rows[key].n_known, rows[key].train_tokens) == (len(said), sum(w in counts for w in said), n)
            assert math.isclose(rows[key].base_score, base, rel_tol=1e-9)
            if states == 1:
                assert math.isclose(rows[key].score, base, rel_tol=1e-9)
    # Two languages told apart are worth a factor of nearly 2 for every word.
    assert rows[5].score > rows[5].base_score + 0.2 * rows[5].n_tokens
    assert math.isclose(rows[6].score - rows[4].score, math.log10(0.5 / (n + 0.5 * (v + 1))), abs_tol=0.1)


def test_nothing_to_learn_or_score(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    row = hmm.score(docs, hmm.fit(docs.limit(0))).first()
    assert (row.n_known, row.base_score, row.score) == (0, 0, pytest.approx(0, abs=1e-12))
    assert hmm.score(docs.limit(0), hmm.fit(docs)).count() == 0
