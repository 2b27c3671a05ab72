"""Stages of the corpus pipeline on repeated rows and rows without an id. All texts are made up."""

import random

import pytest

import corpus_pipeline
from feedlens.llm import source_mixing


def text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(120))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, text(1), "a"), (1, text(1), "a"), (None, text(1), "a"), (2, text(2), "a"), (2, text(3), "a"),
            (None, text(4), "a"), (None, text(4), "a"), (None, text(5), None), (None, "too short", "a"), (3, "short", "a"), (3, text(6), "a")]
    return spark.createDataFrame([(*r, "en") for r in rows], "doc_id bigint, text string, source string, lang string")


def test_one_copy_of_every_text_stays_whole(spark, docs):
    good = corpus_pipeline.quality(spark, docs, "")
    assert good.columns == docs.columns and good.count() == 9
    single = corpus_pipeline.near_duplicates(spark, good, "")
    out = corpus_pipeline.repeats(spark, single, "")
    assert out.columns == docs.columns
    found = sorted((r.text, r.doc_id or 0) for r in out.collect())
    assert found == sorted((text(n), i) for n, i in [(1, 1), (2, 2), (3, 2), (4, 0), (5, 0), (6, 3)])


def test_mixing_draws_every_row_with_all_its_columns(spark):
    rows = [(None if i % 2 else 7, f"{i} " + "word " * 20, "a", "en", i, None) for i in range(1000)] + [(1, None, None, None, 0, 1), (2, "", "b", "de", 0, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, copies int, row int")
    drawn = source_mixing.mix(docs, keep=0.5).groupBy("doc_id").agg({"copies": "sum"}).collect()
    out = source_mixing.mixed(docs, keep=0.5)
    assert out.columns == docs.columns and out.where("doc_id < 3").count() == 2
    assert {tuple(r) for r in out.groupBy("doc_id").count().collect()} == {tuple(r) for r in drawn}
    assert all(150 < r[1] < 350 for r in drawn if r[0] not in (1, 2))
