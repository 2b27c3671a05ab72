"""Near-duplicate groups and repeated passages against brute force, on small made-up texts."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlens.llm import repeated_passages, simhash


def table(spark, texts):
    # An extra column with a name that the operators use themselves.
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, component_id string")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(rng.randint(1, 400))) for _ in range(40)]
    near = [t.replace(t.split()[0], word(), 1) for t in base for _ in range(2)]
    shared = " ".join(word() for _ in range(130))
    quoted = [base[i] + "\n" + shared + base[-i - 1][:50] for i in range(10)]
    return [*base, *near, *quoted, *base[:5], None, "", " \n", "one two", "ab " * 900, shared[:399]]


@pytest.mark.parametrize("crowded", [4096, 3])
def test_groups_equal_brute_force(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rows = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [simhash.fingerprint((t or "").encode(), 4) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if ((a ^ prints[j]) & (1 << 64) - 1).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [(rows[i].fingerprint, rows[i].component_id) for i in range(len(texts))] == list(zip(prints, group))


@pytest.mark.parametrize("chunk", [repeated_passages.CHUNK, 1000, 70])
def test_passages_equal_brute_force(spark, texts, monkeypatch, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    size, bodies = 400, [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + size] for b in bodies for i in range(len(b) - size + 1))
    cut = repeated_passages.without_repeats(table(spark, texts), size)
    rows = {r.doc_id: r for r in cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha")).collect()}
    for i, body in enumerate(bodies):
        gone = np.zeros(len(body), bool)
        for k in range(len(body) - size + 1):
            if seen[body[k:k + size]] > 1:
                gone[k:k + size] = True
        left = np.frombuffer(body, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert tuple(rows[i])[1:] == (len(body), gone.sum(), spans, hashlib.sha256(left).hexdigest())


def test_long_unique_text_stays_whole(spark):
    text = random.Random(7).randbytes(150_000).hex()
    row = repeated_passages.without_repeats(table(spark, [text])).first()
    assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(text), 0, text.encode())


def every_passage(bodies, size):
    """A batch of texts whose passages are all to be ranked."""
    starts = np.array([len(b) - size for b in bodies])
    places = repeated_passages.pack(np.zeros(len(bodies), np.int64), starts, np.zeros(len(bodies), bool))
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(bodies))), pa.array(bodies, pa.binary()), pa.array([[p.as_py()] for p in places])], ["_id", "_text", "_places"])


@pytest.mark.parametrize("together, chunk", [(1 << 20, 1 << 17), (300, 1000), (1, 70)])
def test_passages_ranked_in_parts_equal_brute_force(texts, monkeypatch, together, chunk):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    size, bodies = 400, [t.encode() for t in texts if t and len(t.encode()) >= 400]
    seen = Counter(b[i:i + size] for b in bodies for i in range(len(b) - size + 1))
    rows = pa.Table.from_batches(repeated_passages._passage_rows(size)(iter([every_passage(bodies, size)]))).to_pylist()
    ranked, found = Counter(r["rank"] for r in rows), set()
    for r in rows:
        if r["place"] & repeated_passages.FOUND or ranked[r["rank"]] > 1:
            first = r["place"] >> 32
            found |= {(r["_id"], k) for k in range(first, first + ((r["place"] & 0xFFFFFFFF) >> 2) + 1)}
    assert found == {(i, k) for i, b in enumerate(bodies) for k in range(len(b) - size + 1) if seen[b[k:k + size]] > 1}


def test_memory_does_not_grow_with_the_repeats_of_a_batch():
    batch = every_passage([random.Random(i % 50).randbytes(30_000) for i in range(150)], 400)
    tracemalloc.start()
    for _ in repeated_passages._passage_rows(400)(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6, f"{peak / 1e6:.0f} MB for 4.4 million passages"


def test_deduplicated_keeps_rows_and_columns(spark, texts):
    docs = table(spark, texts)
    out = repeated_passages.deduplicated(docs)
    assert out.columns == docs.columns and out.count() == len(texts)


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
