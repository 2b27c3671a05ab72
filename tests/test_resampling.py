"""Resampling: repeatable by seed, independent of partitioning, and statistically sound."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.functions.stats import student_t_two_sided_p
from feedlens.operators import experiments as ex
from feedlens.plans.experiment_reports import ab_test_report
from feedlens.sources import tables
from tests.helpers import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def units(spark, sf001):
    return ex.experiment_units(tables.feed(spark, sf001), tables.experiments(spark, sf001)).cache()


def test_bootstrap_repeatable_and_partition_free(units):
    a = rows_of_spark(ex.poisson_bootstrap(units.repartition(3), 200, seed=7))
    b = rows_of_spark(ex.poisson_bootstrap(units.repartition(11, "user_id"), 200, seed=7))
    assert_same_rows(a, b, "partitioning")
    c = rows_of_spark(ex.poisson_bootstrap(units, 200, seed=8))
    assert sorted(a) != sorted(c)


def test_bootstrap_bounds(units):
    reps = 2000
    boot = ex.poisson_bootstrap(units, reps, seed=11).groupBy("exp_id", "exp_group").agg(
        F.avg("ctr").alias("m"), F.stddev_samp("ctr").alias("sd"))
    pdf = units.toPandas()
    for r in boot.collect():
        g = pdf[(pdf.exp_id == r["exp_id"]) & (pdf.exp_group == r["exp_group"])]
        ratio = g.likes.sum() / g.views.sum()
        se = math.sqrt(((g.likes - ratio * g.views) ** 2).sum()) / g.views.sum()
        assert abs(r["m"] - ratio) <= 3 * r["sd"] / math.sqrt(reps) + 1e-9
        assert abs(r["sd"] - se) <= 0.15 * se


def test_bootstrap_difference_matches_normal_approximation(spark, sf001, units):
    diff = {r["exp_id"]: r for r in ex.bootstrap_difference(ex.poisson_bootstrap(units, 2000, seed=3),
                                                           tables.experiments(spark, sf001)).collect()}
    pdf = units.toPandas()
    for exp_id, r in diff.items():
        if not r["replicates"]:
            assert r["mean_diff"] is None and pdf[pdf.exp_id == exp_id].arm.nunique() < 2
            continue
        parts = []
        for arm in ("control", "treatment"):
            g = pdf[(pdf.exp_id == exp_id) & (pdf.arm == arm)]
            ratio = g.likes.sum() / g.views.sum()
            se = math.sqrt(((g.likes - ratio * g.views) ** 2).sum()) / g.views.sum()
            parts.append((ratio, se))
        d, se = parts[1][0] - parts[0][0], math.hypot(parts[0][1], parts[1][1])
        assert abs(r["mean_diff"] - d) <= 3 * se / math.sqrt(r["replicates"]) + 1e-9
        assert abs(r["lo"] - (d - 1.96 * se)) <= 0.15 * (3.92 * se)
        assert abs(r["hi"] - (d + 1.96 * se)) <= 0.15 * (3.92 * se)
        assert abs(r["share_positive"] - 0.5 * math.erfc(-d / se / math.sqrt(2))) <= 0.05


def test_aa_resample_matches_brute_force(spark, units):
    aa = units.where("exp_id = 1")
    got = ex.aa_resample(aa, replicates=10000, size=500, seed=5).cache()
    assert got.where((F.col("p_value") < 0) | (F.col("p_value") > 1)).count() == 0
    shares = got.agg(F.avg((F.col("p_value") <= 0.05).cast("double")).alias("a"),
                     F.avg((F.col("p_value") <= 0.5).cast("double")).alias("b")).first()
    pdf = aa.where(F.col("ctr").isNotNull()).toPandas()
    c = pdf[pdf.arm == "control"].ctr.to_numpy()
    t = pdf[pdf.arm == "treatment"].ctr.to_numpy()
    rng = np.random.default_rng(0)
    n = 20000
    xc = c[rng.integers(0, len(c), (n, 500))]
    xt = t[rng.integers(0, len(t), (n, 500))]
    sc, st = xc.var(axis=1, ddof=1) / 500, xt.var(axis=1, ddof=1) / 500
    tt = (xc.mean(axis=1) - xt.mean(axis=1)) / np.sqrt(sc + st)
    df = (sc + st) ** 2 / (sc ** 2 / 499 + st ** 2 / 499)
    sim = spark.createDataFrame([(float(a), float(b)) for a, b in zip(tt, df)], "t double, df double")
    p = sim.select(student_t_two_sided_p(F.col("t"), F.col("df")).alias("p"))
    want = p.agg(F.avg((F.col("p") <= 0.05).cast("double")).alias("a"),
                 F.avg((F.col("p") <= 0.5).cast("double")).alias("b")).first()
    assert abs(shares["a"] - want["a"]) <= 0.015
    assert abs(shares["b"] - want["b"]) <= 0.015
    again = ex.aa_resample(aa, replicates=50, size=500, seed=5)
    assert_same_rows(rows_of_spark(again), rows_of_spark(got.where("replicate < 50")), "seed")


def test_false_positive_rate_bins(spark):
    p = spark.createDataFrame([(1, float(v)) for v in [0.01, 0.04, 0.05, 0.2, 0.99, 1.0]] + [(1, None)],
                              "exp_id int, p_value double")
    experiments = spark.createDataFrame([(1, "aa"), (2, "aa"), (3, "ab")], "exp_id int, kind string")
    r, planned = ex.false_positive_rate(p, experiments).orderBy("exp_id").collect()
    assert (planned["exp_id"], planned["replicates"], planned["fpr"], sum(planned["p_bins"])) == (2, 0, None, 0)
    assert r["replicates"] == 7 and r["fpr"] == pytest.approx(3 / 7)
    assert r["p_bins"] == [3, 0, 1, 0, 0, 0, 0, 0, 0, 2]


def test_dense_index_is_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("k"), (F.col("id") * 7919 % 100003).alias("user_id"))
    idx = ex.dense_index(df, ("k",), "user_id", blocks=8)
    per = idx.groupBy("k").agg(F.min("idx"), F.max("idx"), F.count("*"), F.count_distinct("idx")).collect()
    assert all(r[1] == 0 and r[2] == r[3] - 1 and r[3] == r[4] for r in per)


def test_bootstrap_distribution_holds_every_replicate(units):
    boot = ex.poisson_bootstrap(units, 100, seed=4).cache()
    rows = ex.bootstrap_distribution(boot, bins=5).collect()
    values = {(r["exp_id"], r["arm"]): r["n"] for r in boot.groupBy("exp_id", "arm").agg(F.count("ctr").alias("n")).collect()}
    for (exp_id, arm), n in values.items():
        own = sorted((r["bin"], r["replicates"], r["bin_lo"]) for r in rows if (r["exp_id"], r["series"]) == (exp_id, arm))
        assert [b for b, _, _ in own] == [0, 1, 2, 3, 4] and sum(c for _, c, _ in own) == n
    edges = {(r["exp_id"], r["bin"], r["bin_lo"]) for r in rows if r["series"] != "difference"}
    assert len(edges) == 5 * len({e for e, _ in values})


def test_report_repeats_the_single_tests(spark, sf001, units):
    feed, catalogue = tables.feed(spark, sf001), tables.experiments(spark, sf001)
    found = {(r["exp_id"], r["method"]): (r["effect"], r["statistic"], r["p_value"])
             for r in ab_test_report(feed, catalogue, replicates=50, seed=1).collect()}
    ab = catalogue.where("kind = 'ab'")
    assert len(found) == 7 * ab.count()
    single = {"t_ctr": (ex.welch_ttest_ctr, "t", "p_value"), "t_smoothed_ctr": (ex.smoothed_ctr_ttest, "t", "p_value"),
              "t_linearized": (ex.linearized_ttest, "t", "p_value"), "bucket_t": (ex.bucket_ctr_tests, "t", "t_p_value"),
              "bucket_mann_whitney": (ex.bucket_ctr_tests, "u", "mw_p_value")}
    for method, (test, statistic, p) in single.items():
        for r in test(units, ab).collect():
            got = found[r["exp_id"], method]
            assert got == (None, None, None) or got == pytest.approx((r["effect"], r[statistic], r[p]), rel=1e-6)
            assert (got[1] is None) == (r[statistic] is None)


def test_pools_are_never_broadcast(spark, capsys):
    units = spark.range(0, 400).select(F.lit(1).alias("exp_id"), F.when(F.col("id") % 2 == 0, "control").otherwise("treatment").alias("arm"),
                                       F.col("id").alias("user_id"), (F.col("id") / 400).alias("ctr"))
    # The joins are settled while a query runs, so the plans are read afterwards.
    for found, banned in ((ex.aa_resample(units, replicates=3, size=10), "BroadcastHashJoin"),
                          (ex.dense_index(units, ("exp_id", "arm"), "user_id"), "BuildLeft")):
        assert found.collect()
        found.explain()
        assert banned not in capsys.readouterr().out
