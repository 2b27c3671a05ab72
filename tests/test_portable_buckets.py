"""Buckets by the shared hash equal those of a reference library, and so do their totals and tests."""

import itertools
import math
import random
import struct
from statistics import mean, variance

import pytest
import xxhash

from feedlens.functions.columns import portable_bucket
from feedlens.operators import experiments
from feedlens.plans import queries
from feedlens.sources import tables


def bucket_of(number, buckets=50):
    return xxhash.xxh64(struct.pack("<q", number), seed=0).intdigest() % buckets


def test_known_and_random_numbers(spark):
    rng = random.Random(1)
    numbers = [1, 200000, 0, -1, 2**63 - 1, -2**63, *[rng.randrange(-2**63, 2**63) for _ in range(3000)]]
    df = spark.createDataFrame([(n,) for n in numbers], "n bigint")
    rows = df.select("n", portable_bucket("n").alias("a"), portable_bucket("n", 7).alias("b"), portable_bucket("n", 64).alias("c")).collect()
    assert [r.a for r in rows[:2]] == [19, 49]
    assert all((r.a, r.b, r.c) == tuple(bucket_of(r.n, k) for k in (50, 7, 64)) for r in rows)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_buckets_and_their_tests(spark, folder, request):
    base = request.getfixturevalue(folder)
    units = experiments.experiment_units(tables.feed(spark, base), tables.experiments(spark, base)).collect()
    groups, arms = {}, {}
    for u in units:
        groups.setdefault((u.exp_id, u.exp_group, bucket_of(u.user_id)), []).append(u)
        arms[u.exp_id, u.exp_group] = u.arm
    got = {(r.exp_id, r.exp_group, r.bucket): r for r in queries.experiment_buckets_hash(spark, base).collect()}
    assert set(got) == set(groups)
    samples = {}
    for key, members in groups.items():
        likes, views = sum(u.likes for u in members), sum(u.views for u in members)
        ctrs = sorted(u.ctr for u in members if u.ctr is not None)
        row = got[key]
        assert (row.users, row.likes, row.views) == (len(members), likes, views)
        assert row.bucket_ctr == (pytest.approx(likes / views) if views else None)
        assert row.ctr_p90 == (ctrs[math.floor(0.9 * len(ctrs))] if ctrs else None)
        if views:
            samples.setdefault(key[0], {}).setdefault(arms[key[:2]], []).append(likes / views)
    for (exp, _, _), row in got.items():
        c, t = (samples.get(exp, {}).get(arm, []) for arm in ("control", "treatment"))
        if c and t:
            assert row.u == sum((x > y) + (x == y) / 2 for x, y in itertools.product(c, t))
        else:
            assert row.u is None and row.mw_p_value is None
        spread = variance(c) / len(c) + variance(t) / len(t) if min(len(c), len(t)) > 1 else 0
        assert row.t == (pytest.approx((mean(c) - mean(t)) / math.sqrt(spread)) if spread else None)
        assert (row.t is None) == (row.t_p_value is None)
