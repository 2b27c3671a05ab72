"""Quality rules, mixing, sharding and packing: brute force, laws and odd rows. All texts are made up."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from feedlens.llm import packing, quality_rules, sharding, source_mixing

TEXTS = ["a b c a b c a b c", "x y z " * 9, "", None, "p q r s t u p q r s t u v w x u v w x", "a b", "\n\n a \n a \n a b\n",
         "é é é é é *&", "The quick brown fox can't jump 12,5 times!\n" * 20, "different words " * 3000, "<|endoftext|> and license"]
FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 2 else f"h{i % 3}", None if i == 1 else "en", 0) for i, t in enumerate(TEXTS * 8)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, shard int")


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        covered |= {i, i + 1, i + 2} if often[w] > 1 else set()
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("few", ["<= 256", "<= 0"])
def test_quality_counts(docs, monkeypatch, few):
    monkeypatch.setattr(quality_rules, "REPEATED_WORDS", quality_rules.REPEATED_WORDS.replace("<= 256", few))
    for r in quality_rules.judge(docs).collect():
        want = expected((TEXTS * 8)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0]) and not (r.kept and r.base_failed)


def test_failing_hosts_lose_their_good_documents(spark):
    # 30 usual hosts, one that mostly fails, and one with 2 of 3 documents failing, too few to tell.
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    hosts = {**{f"usual{i}": (19, 1) for i in range(30)}, "failing": (10, 50), "small": (1, 2)}
    texts = [(host, text) for host, counts in hosts.items() for text, n in zip((good, bad), counts) for _ in range(n)]
    judged = quality_rules.judge(spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id bigint, source string, text string"))
    assert judged.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    kept = Counter(row.host for row in judged.where("kept").collect())
    assert kept == {host: counts[0] for host, counts in hosts.items() if host != "failing"}


def test_shards_are_even_and_keep_equal_texts(docs):
    rows = sharding.shard(docs, shards=8).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == len(TEXTS) * 8 and sizes.max() - sizes.min() <= 1 and len(sizes) == 8
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard").slot)


@pytest.mark.parametrize("groups, split, most", [
    ([2] * 200, 0, 1), ([2] * 140 + [1] * 120, 0, 1), ([130] + [2] * 100 + [1] * 70, 1, 3), ([3] * 20 + [2] * 100 + [1] * 140, 0, 1)])
def test_groups_that_fit_are_not_split(spark, groups, split, most):
    texts = [f"text {g}" for g, n in enumerate(groups) for _ in range(n)]
    order = np.random.default_rng(3).permutation(len(texts))
    rows = sharding.shard(spark.createDataFrame([(int(i), t) for i, t in zip(order, texts)], "doc_id bigint, text string"), shards=8).toPandas()
    assert sorted(rows.doc_id) == list(range(400)) and set(rows.groupby("shard").size()) == {50}
    spread = rows.groupby("text_crc32").shard.nunique()
    assert (spread > 1).sum() == split and spread.max() == most


def test_documents_join_the_shard_that_most_of_their_group_have_as_first_label(spark):
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 150, F.concat(F.lit("text "), F.col("id") % 30))
                                    .otherwise(F.concat(F.lit("other "), F.col("id"))).alias("text"))
    first = rows.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(8)).alias("label"))
    dealt = sharding.shard(rows, shards=8).join(first, "doc_id").where("doc_id < 150").toPandas()
    for _, group in dealt.groupby("text_crc32"):
        labels = Counter(group.label)
        assert len(group) == 5 and group.shard.nunique() == 1 and labels[group.shard.iloc[0]] == max(labels.values())


def test_groups_wait_for_larger_ones_that_still_look_for_a_shard():
    # Two of the three groups of 4 want shard 0, which has room for one; the pairs wait until the other has moved.
    parts, room = sharding.settle({(4, 0): 2, (4, 1): 1, (2, 1): 3}, [6, 6, 6])
    assert parts == [(4, 0, 0, 1, 0, 4, 0), (4, 1, 0, 1, 0, 4, 1)] and room == [2, 2, 6]
    # No shard has room for 9, so this group is split at once.
    parts, room = sharding.settle({(9, 0): 1, (2, 1): 1}, [6, 6, 6])
    assert [p[4:] for p in parts] == [(0, 6, 0), (6, 9, 1), (0, 2, 1)] and room == [0, 1, 6]


def test_mixture_reaches_its_targets(spark):
    # Skewed and dependent: one source holds a third, and rare topics and languages crowd in some sources.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(30_000):
        source = 0 if rng.random() < 0.33 else int(rng.integers(1, 12))
        lang = rng.choice(["en", "de", "es"], p=[0.9, 0.06, 0.04] if source < 6 else [0.6, 0.3, 0.1])
        rows.append((i, "word " * int(rng.integers(5, 30)), f"s{source}", str(lang), str(rng.choice(["a", "b", "c"], p=[0.9, 0.07, 0.03]))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, subject string")
    out = source_mixing.mix(docs, topic="subject").toPandas()
    total = out.words.sum()
    assert len(out) == 30_000 and out.copies.max() <= 4 and abs((out.copies * out.words).sum() / total - 0.7) < 0.01
    for d in ("source", "lang", "topic"):
        share = (out.groupby(d).words.sum() / total) ** 0.5
        got = (out.words * out.copies).groupby(out[d]).sum() / (out.words * out.copies).sum()
        assert (got - share / share.sum()).abs().max() < 0.01


def test_values_too_scarce_for_their_target_are_used_up(spark):
    rows = [(i, "word " * 20, "big" if i % 100 else "small", "en") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    out = source_mixing.mix(docs, keep=0.5, flatten=0, most=1).toPandas()
    assert out[out.source == "small"].copies.eq(1).all() and abs(out.copies.mean() - 0.5) < 0.05
    assert np.allclose(out[out.source == "big"].expected, (1000 - 20) / 1980)


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
def test_packing_is_an_exact_round_trip(docs):
    out = packing.packed_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", capacity=256).toPandas()
    model = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for doc, pieces in out.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == model.encode((TEXTS * 8)[doc] or "", add_special_tokens=False).ids + [1]
    for _, pieces in out.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]] and pieces.length.sum() <= 256
    assert out.doc_id.nunique() == len(TEXTS) * 8


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")
@pytest.mark.parametrize("text", ["a  <|endoftext|>\n b<|endoftext|><|endoftext|>", "a" + " " * 1_200_000 + "b", "\n" * 1_200_000])
def test_special_tokens_and_long_blank_runs(text):
    model = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    ids = packing.Encoder(f"{FOLDER}/byte_bpe_50k.tiktoken").encode(text)
    assert ids.tolist() == model.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("lengths, sequences", [([1] * 20_000, 10), ([17] * 5000, 45), ([1, 17, 90, 129, 700, 1500, 2048] * 200, 500)])
def test_packing_leaves_little_room(spark, lengths, sequences):
    # At best: 10; 42 of 120 pieces each; and 200 for the longest, 200 for the second longest, 100 for pairs of the third.
    rows = spark.createDataFrame([(i if i % 3 else None, i, n) for i, n in enumerate(lengths)], "doc_id bigint, start bigint, length bigint")
    out = packing.pack(rows).toPandas()
    assert sorted(out.start) == list(range(len(lengths))) and out.sequence_id.nunique() <= sequences
    assert sorted(out.sequence_id.unique()) == list(range(out.sequence_id.nunique()))
    for _, pieces in out.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]] and pieces.length.sum() <= 2048


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality_rules.judge(none).count() == sharding.shard(none).count() == source_mixing.mix(none).count() == 0
    if FOLDER:
        assert packing.packed_documents(none, f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0
