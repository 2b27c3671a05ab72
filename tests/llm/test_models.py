"""Language mixtures, toxicity, vector search and tool calls on small made-up rows."""

import json

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm import language_id, tool_calls, toxicity, vector_search

EN, DE = "the house is near the old river and we like it ", "das haus ist nahe dem alten fluss und wir moegen es "


def test_languages(spark):
    train = spark.createDataFrame([(EN * 5, "en"), (DE * 5, "de"), (None, "de"), ("x", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, "we like the river"), (2, "wir moegen das haus"), (3, EN * 20 + DE * 20), (4, "12 !"), (5, None), (6, "")],
                                 "doc_id bigint, text string")
    out = {r.doc_id: r for r in language_id.predict(docs, language_id.fit(train)).collect()}
    assert [out[i].lang_pred for i in (1, 2, 4, 5, 6)] == ["en", "de", "und", "und", "und"]
    assert len(out[3].languages) == 2 and 0.3 < out[3].score < 0.7
    assert language_id.predict(docs, language_id.fit(train.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_toxic_texts_score_higher(spark):
    rows = [(i, f"some plain words {i} " + ("you badword otherbad" if i % 4 == 0 else "you friend"), int(i % 4 == 0)) for i in range(400)]
    both = spark.createDataFrame([*rows, (400, None, None)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit(both.drop("toxic"), both.where("doc_id < 200").select("doc_id", "toxic"))
    out = toxicity.score(both.drop("toxic"), model).toPandas().set_index("doc_id")
    assert all(out.toxic[i] == (i % 4 == 0) for i in range(200, 400)) and not out.toxic[400]
    assert list(model.thresholds) == sorted(model.thresholds)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 30)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(3)
    points = [*rng.normal(size=(150, 5)).round(2).tolist(), *[[0.5] * 5] * 60, None, [None, 1.0], [float("nan")] * 5]
    table = spark.createDataFrame(list(enumerate(points)), "vec_id bigint, embedding array<float>")
    whole = np.floor(np.array(points[:210], np.float32).astype(float) * 1024).astype(int)
    want = []
    for q in range(0, 210, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(210), -scores)) if i != q][:10]
        want += [(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.top_k(table, F.col("vec_id") % 10 == 0).collect())) == want
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_tool_calls_are_ordered_and_checked(spark):
    # Made-up turns: b needs a, c and d need each other, e has a wrong type and no answer.
    calls = [("b", "f", '{"x": {"result_of": "a"}}'), ("a", "f", '{"y":1, "x": "é"}'), ("c", "f", '{"x": {"result_of": "d"}}'),
             ("d", "f", '{"x": {"result_of": "c"}}'), ("e", "f", '{"x": 5}'), (None, "g", "no json"), ("a", "f", '{"x": "z"}')]
    turns = spark.createDataFrame([(1, 0, "assistant", None, calls, None), (1, 1, "tool", "done", None, "a"), (1, 2, "tool", "lost", None, "q")],
                                  "conv_id bigint, turn int, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string")
    rows = tool_calls.linked_calls(turns, {"f": {"properties": {"x": {"type": "string"}}, "required": ["x"]}}).orderBy("position").collect()
    order = [r.call_id for r in rows if r.level is not None]
    assert order.index("a") < order.index("b") and len(rows) == 7 and [r.position for r in rows] == list(range(7))
    assert {r.call_id for r in rows if r.valid} == {"a", "b"}
    first = next(r for r in rows if r.call_id == "a" and r.valid)
    assert first.message == '{"arguments":{"x":"é","y":1},"id":"a","name":"f","result":"done"}' and json.loads(first.message)
    assert [r.call_id for r in tool_calls.unlinked_results(turns).collect()] == ["q"]


def test_whole_conversations_are_formatted(spark):
    # Made-up turns, some repeated or with nulls: z needs s, which comes later in the same turn.
    calls = [("z", "f", '{"x": {"result_of": "s"}}'), ("s", "f", '{ "x": "a" }'), ("s", "f", '{"x": 5}')]
    long = "long é\n" * 50_000
    rows = [(1, 0, "system", "be kind", None, None), (1, 1, "user", long, None, None), (1, 2, "assistant", long, calls, None),
            (1, 3, "tool", "found", None, "s"), (1, 4, "tool", "lost", None, "q"), (2, 0, "user", "hello", None, None), (2, 0, "user", "hello", None, None),
            (3, 0, "assistant", None, [], None), (None, None, None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, "
                                  "calls array<struct<id:string,name:string,arguments:string>>, call_id string").withColumn("message", F.lit(1))
    schemas = {"f": {"properties": {"x": {"type": "string"}}}}
    out = tool_calls.formatted_turns(turns, schemas).collect()
    got = sorted(((r.conv_id or 0, r.turn or 0, json.loads(r.message)) for r in out), key=lambda r: r[:2])
    made = [{"id": "s", "name": "f", "arguments": {"x": "a"}, "result": "found"}, {"id": "z", "name": "f", "arguments": {"x": {"result_of": "s"}}, "result": None},
            {"id": "s", "name": "f", "arguments": {"x": 5}, "result": None}]
    hello = {"role": "user", "content": "hello"}
    assert got == [(0, 0, {}), (1, 0, {"role": "system", "content": "be kind"}), (1, 1, {"role": "user", "content": long}),
                   (1, 2, {"role": "assistant", "content": long, "tool_calls": made}), (1, 3, {"role": "tool", "content": "found", "tool_call_id": "s"}),
                   (1, 4, {"role": "tool", "content": "lost", "tool_call_id": "q"}), (2, 0, hello), (2, 0, hello), (3, 0, {"role": "assistant"})]
    assert [(r.n_calls, r.n_invalid) for r in out if r.n_calls] == [(3, 1)]
    assert tool_calls.formatted_turns(turns.limit(0), schemas).count() == 0
