"""Experiment reports: split checks, side-by-side A/B verdicts and catalogue scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import experiments as ex
from feedlens.session import materialize


def aa_test_report(feed: DataFrame, experiments: DataFrame, replicates: int = 10000, size: int = 500,
                   seed: int = 0, alpha: float = 0.05) -> DataFrame:
    """For each A/A experiment: Welch on user CTR and the false-positive rate of resampled tests."""
    units = materialize(ex.experiment_units(feed, experiments, ("aa",)))
    t = ex.welch_ttest_ctr(units, experiments.where(F.col("kind") == "aa"))
    fpr = ex.false_positive_rate(ex.aa_resample(units, replicates, size, seed), experiments, alpha)
    return t.join(fpr, "exp_id").select("exp_id", "n_control", "n_treatment", "effect", "t", "df", "p_value", "replicates", "fpr")


def ab_test_report(feed: DataFrame, experiments: DataFrame, alpha: float = 5.0, replicates: int = 2000,
                   seed: int = 0, buckets: int = 50) -> DataFrame:
    """Every test method on each A/B experiment's CTR, one row per experiment and method.

    Methods: Welch on CTR, Mann-Whitney on CTR, Welch on smoothed CTR, Welch on
    linearized likes, Poisson bootstrap of the group-ratio difference
    (statistic = share of replicates above zero) and Welch / Mann-Whitney on
    hash-bucket CTR. Effects are treatment minus control.
    """
    ab = experiments.where(F.col("kind") == "ab")
    units = materialize(ex.experiment_units(feed, experiments, ("ab",)))
    welch = ex.welch_tests(ex.adjusted_units(units, alpha), ("ctr", "smoothed_ctr", "lin_likes"))
    ranks = ex.mann_whitney_ctr(units, ab).select("exp_id", F.struct("u", "p_value").alias("ranks"))
    boot = ex.bootstrap_difference(ex.poisson_bootstrap(units, replicates, seed), ab)
    bucket = ex.bucket_ctr_tests(units, ab, buckets).select("exp_id", F.struct("effect", "t", "t_p_value", "u", "mw_p_value").alias("bucket"))
    found = ranks.join(welch, "exp_id", "left").join(boot, "exp_id").join(bucket, "exp_id")
    methods = [
        ("t_ctr", "ctr.effect", "ctr.t", F.col("ctr.p_value")),
        ("mann_whitney_ctr", "ctr.effect", "ranks.u", F.col("ranks.p_value")),
        ("t_smoothed_ctr", "smoothed_ctr.effect", "smoothed_ctr.t", F.col("smoothed_ctr.p_value")),
        ("t_linearized", "lin_likes.effect", "lin_likes.t", F.col("lin_likes.p_value")),
        ("bootstrap", "mean_diff", "share_positive", F.lit(None).cast("double")),
        ("bucket_t", "bucket.effect", "bucket.t", F.col("bucket.t_p_value")),
        ("bucket_mann_whitney", "bucket.effect", "bucket.u", F.col("bucket.mw_p_value")),
    ]
    return found.select("exp_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("method"), F.col(effect).alias("effect"), F.col(statistic).alias("statistic"), p.alias("p_value"))
        for name, effect, statistic, p in methods])))


def linearized_ab_report(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """For each A/B experiment, Welch on linearized likes next to plain Welch on CTR."""
    ab = experiments.where(F.col("kind") == "ab")
    units = materialize(ex.experiment_units(feed, experiments, ("ab",)))
    lin = ex.linearized_ttest(units, ab).select("exp_id", "control_ctr", F.col("effect").alias("lin_effect"),
                                                F.col("t").alias("lin_t"), F.col("p_value").alias("lin_p_value"))
    ctr = ex.welch_ttest_ctr(units, ab).select("exp_id", F.col("effect").alias("ctr_effect"),
                                               F.col("t").alias("ctr_t"), F.col("p_value").alias("ctr_p_value"))
    return lin.join(ctr, "exp_id")


def experiment_catalog_scan(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """The exact CTR tests (Welch, Mann-Whitney, linearized Welch) for every experiment in one job."""
    units = materialize(ex.experiment_units(feed, experiments))
    t = ex.welch_ttest_ctr(units, experiments).select(
        "exp_id", "n_control", "n_treatment", F.col("effect").alias("ctr_effect"), F.col("p_value").alias("ctr_p_value"))
    mw = ex.mann_whitney_ctr(units, experiments).select(
        "exp_id", F.col("u").alias("mw_u"), F.col("p_value").alias("mw_p_value"))
    lin = ex.linearized_ttest(units, experiments).select(
        "exp_id", F.col("effect").alias("lin_effect"), F.col("p_value").alias("lin_p_value"))
    return t.join(mw, "exp_id").join(lin, "exp_id")
