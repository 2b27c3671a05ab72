"""Spelling variants equal those found by comparing all pairs of words."""

import random

from feedlens.llm import spelling


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def by_pairs(counts):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        out[word] = [best if best and counts[best] >= 5 * n else None, word, n, len(near)]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return sorted((w, form, root, n, near, counts[form] if form else None) for w, (form, root, n, near) in out.items())


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 150)
    monkeypatch.setattr(spelling, "SEARCHES", 70)
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))) for _ in range(700)}
    words |= {"aaaaaa", "aaaaaaa", "b" * 3000, "b" * 3001, "zÿ" * 4, "\U0001F600" * 6, "\U0001F600" * 5 + "a"}
    counts = {w: rng.choice([5, 5, 6, 25, 26, 130, 700]) for w in words}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert sorted(map(tuple, got.collect())) == by_pairs(counts)


def test_words_of_texts(spark):
    rows = [("Receive receive RECEIVE Été Étangs_Étangs",), ("recieve-receive receiv3 receive receive",), (None,), ("",), ("x" * 100_000,)]
    docs = spark.createDataFrame(rows, "text string").selectExpr("text", "1 AS word", "2 AS n")
    found = dict(map(tuple, spelling.word_counts(docs).collect()))
    assert found == {"receive": 6, "Étangs": 2, "recieve": 1, "receiv": 1, "x" * 100_000: 1}
    out = {r.word: r for r in spelling.spelling_variants(docs, min_count=1, ratio=5).collect()}
    assert out["receiv"].form == out["receiv"].root == "receive" and out["recieve"].form is None and out["receive"].n_near == 1
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
