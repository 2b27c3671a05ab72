"""Experiment units and tests: Welch, Mann-Whitney, smoothing, linearization,
hash buckets, Poisson bootstrap and A/A resampling.

Every operator works on all experiments of a catalogue at once: rows carry
``exp_id`` and ``arm`` ('control' or 'treatment'), and each test reduces the
distributed unit table to one row per experiment. Randomness comes from
hashes of (seed, replicate, ids), so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    hash_bucket, hash_uniform, is_like, is_view, poisson_weight, portable_bucket, safe_ratio, valid_rows, with_day, within_days,
)
from feedlens.functions.frames import broadcast_small
from feedlens.functions.stats import normal_two_sided_p, welch
from feedlens.operators.metrics import histogram
from feedlens.session import materialize, spread

CONTROL, TREATMENT = "control", "treatment"


def experiment_arms(experiments: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Two rows per experiment: its control and treatment groups with the window."""
    e = experiments if kinds is None else experiments.where(F.col("kind").isin(*kinds))
    arms = F.array(F.struct(F.col("control_group").alias("exp_group"), F.lit(CONTROL).alias("arm")),
                   F.struct(F.col("treatment_group").alias("exp_group"), F.lit(TREATMENT).alias("arm")))
    return (e.select("exp_id", "start_date", "end_date", F.explode(arms).alias("a"))
            .select("exp_id", "start_date", "end_date", "a.exp_group", "a.arm"))


def experiment_units(feed: DataFrame, experiments: DataFrame,
                     kinds: tuple[str, ...] | None = None) -> DataFrame:
    """One unit per experiment, arm group and user: likes, views and CTR in the window.

    The log is first reduced to counts per day, group and user, so overlapping
    experiments multiply these counts and not the events. The catalogue, expanded
    to (group, day) rows, is then joined on group and UTC day. The scan is cut to
    the span of all windows, so Parquet skips row groups and a date-partitioned
    log skips folders. A window that ends before it starts holds no day.
    """
    arms = experiment_arms(experiments, kinds).where("start_date <= end_date")
    arm_days = arms.select("exp_id", "exp_group", "arm", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    span = arms.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    rows = valid_rows(feed)
    if span["lo"] is not None:
        rows = within_days(rows, span["lo"], span["hi"])
    daily = (with_day(rows).groupBy("day", "exp_group", "user_id")
             .agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views")))
    units = (daily.join(broadcast_small(arm_days), ["exp_group", "day"])
             .groupBy("exp_id", "exp_group", "arm", "user_id")
             .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views")))
    return units.withColumn("ctr", safe_ratio("likes", "views"))


def catalogue(experiments: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    e = experiments if kinds is None else experiments.where(F.col("kind").isin(*kinds))
    return e.select("exp_id")


# --- moments and Welch ---------------------------------------------------

def _arm(name: str) -> Column:
    return F.col("arm") == F.lit(name)


def welch_tests(df: DataFrame, values: tuple[str, ...], by: tuple[str, ...] = ("exp_id",)) -> DataFrame:
    """Welch's test of each of ``values`` between arms per key; NULL values are left out.

    Every value gets a struct column of its own name. One aggregation holds the
    moments of all of them, so the unit table is read once and only partial
    sums cross the network.
    """
    moments, tests = [], []
    for name in values:
        sides = []
        for arm in (CONTROL, TREATMENT):
            v = F.when(_arm(arm), F.col(name).cast("double"))
            found = {"n": F.count(v), "mean": F.avg(v), "var": F.var_samp(v)}
            moments += [m.alias(f"_{k}_{arm}_{name}") for k, m in found.items()]
            sides.append([F.col(f"_{k}_{arm}_{name}") for k in found])
        (n_c, mean_c, var_c), (n_t, mean_t, var_t) = sides
        s = welch(n_c, mean_c, var_c, n_t, mean_t, var_t)
        tests.append(F.struct(n_c.alias("n_control"), n_t.alias("n_treatment"), mean_c.alias("mean_control"),
                              mean_t.alias("mean_treatment"),
                              *[s[k].alias(k) for k in ("effect", "t", "df", "p_value")]).alias(name))
    return df.groupBy(*by).agg(*moments).select(*by, *tests)


def welch_by(df: DataFrame, value: str, by: tuple[str, ...] = ("exp_id",)) -> DataFrame:
    """Welch's test of one value between arms per key, as plain columns."""
    return welch_tests(df, (value,), by).select(*by, f"{value}.*")


def _for_all(keys: DataFrame, stats: DataFrame, by: tuple[str, ...], zero: tuple[str, ...] = ()) -> DataFrame:
    out = keys.join(stats, list(by), "left")
    for c in zero:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def welch_ttest_ctr(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch's t-test of user CTR, control first; one row per experiment."""
    stats = welch_by(units, "ctr")
    return _for_all(catalogue(experiments), stats, ("exp_id",), ("n_control", "n_treatment")).select(
        "exp_id", "n_control", "n_treatment", "mean_control", "mean_treatment", "effect", "t", "df", "p_value")


# --- Mann-Whitney --------------------------------------------------------

def mann_whitney_by(df: DataFrame, value: str, by: tuple[str, ...] = ("exp_id",),
                    ranges: int = 64) -> DataFrame:
    """Two-sided Mann-Whitney U of the control sample, with tie and continuity corrections.

    ``u`` counts control-treatment pairs with the control value larger plus
    half the ties. Values are first reduced to counts per distinct value; to
    rank them without a single-task window, each key's values are cut into
    ``ranges`` ranges at approximate quantiles, ranked within each range, and
    shifted by the treatment count of all lower ranges. The boundaries only
    balance the work and are computed once; the statistic is exact.
    """
    v = F.col(value).cast("double")
    vals = (df.where(F.col(value).isNotNull()).withColumn("_v", v)
            .groupBy(*by, "_v")
            .agg(F.count_if(_arm(CONTROL)).cast("double").alias("c1"),
                 F.count_if(_arm(TREATMENT)).cast("double").alias("c2")))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = vals.groupBy(*by).agg(F.percentile_approx("_v", probs, 10000).alias("_bounds"))
        vals = (vals.join(broadcast_small(bounds), list(by))
                .withColumn("_rng", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
                .drop("_bounds"))
    else:
        vals = vals.withColumn("_rng", F.lit(0))
    inner = Window.partitionBy(*by, "_rng").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    vals = vals.withColumn("_below_in", F.coalesce(F.sum("c2").over(inner), F.lit(0.0)))
    per_range = vals.groupBy(*by, "_rng").agg(F.sum("c2").alias("_r2"))
    lower = Window.partitionBy(*by).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("_off", F.coalesce(F.sum("_r2").over(lower), F.lit(0.0))).drop("_r2")
    vals = vals.join(offsets, [*by, "_rng"])
    agg = vals.groupBy(*by).agg(
        F.sum("c1").alias("n1"), F.sum("c2").alias("n2"),
        F.sum(F.col("c1") * (F.col("_below_in") + F.col("_off") + F.col("c2") / 2)).alias("u"),
        F.sum(F.pow(F.col("c1") + F.col("c2"), 3) - (F.col("c1") + F.col("c2"))).alias("_ties"))
    n = F.col("n1") + F.col("n2")
    var = F.col("n1") * F.col("n2") / 12.0 * ((n + 1) - F.col("_ties") / (n * (n - 1)))
    sd = F.when((F.col("n1") > 0) & (F.col("n2") > 0) & (n > 1), F.sqrt(var))
    z = F.when(sd > 0, (F.abs(F.col("u") - F.col("n1") * F.col("n2") / 2) - 0.5) / sd)
    return agg.select(*by, F.col("n1").cast("bigint").alias("n_control"),
                      F.col("n2").cast("bigint").alias("n_treatment"),
                      F.when((F.col("n1") > 0) & (F.col("n2") > 0), F.col("u")).alias("u"), z.alias("z"),
                      normal_two_sided_p(z).alias("p_value"))


def mann_whitney_ctr(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Mann-Whitney test of user CTR per experiment (units without CTR left out)."""
    stats = mann_whitney_by(units, "ctr")
    return _for_all(catalogue(experiments), stats, ("exp_id",), ("n_control", "n_treatment")).select(
        "exp_id", "n_control", "n_treatment", "u", "z", "p_value")


# --- group ratios, smoothing and linearization --------------------------

def group_sizes(units: DataFrame) -> DataFrame:
    """Units per experiment and group, and how many have a defined CTR."""
    return units.groupBy("exp_id", "exp_group").agg(F.count(F.lit(1)).alias("users"),
                                                    F.count("ctr").alias("users_with_ctr"))


def global_ctr(units: DataFrame, by: tuple[str, ...] = ("exp_id", "exp_group")) -> DataFrame:
    """Group CTR as summed likes over summed views (not the mean of user CTR)."""
    g = units.groupBy(*by).agg(F.sum("likes").cast("bigint").alias("likes"),
                               F.sum("views").cast("bigint").alias("views"))
    return g.withColumn("global_ctr", safe_ratio("likes", "views"))


def arm_ctrs(units: DataFrame) -> DataFrame:
    """Summed likes over summed views of both groups, one row per experiment."""
    def ratio(arm: str) -> Column:
        return safe_ratio(F.sum(F.when(_arm(arm), F.col("likes"))), F.sum(F.when(_arm(arm), F.col("views"))))
    return units.groupBy("exp_id").agg(ratio(CONTROL).alias("g_control"), ratio(TREATMENT).alias("g_treatment"))


def adjusted_units(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """Units with both groups' CTR, smoothed CTR and linearized likes.

    ``smoothed_ctr`` is ``(likes + alpha*g) / (views + alpha)`` with ``g`` the unit's own
    group CTR; ``lin_likes`` is ``likes - g*views`` with ``g`` the control group's.
    """
    own = F.when(_arm(CONTROL), F.col("g_control")).otherwise(F.col("g_treatment"))
    return (units.join(broadcast_small(arm_ctrs(units)), "exp_id")
            .withColumn("smoothed_ctr", (F.col("likes") + alpha * own) / (F.col("views") + alpha))
            .withColumn("lin_likes", F.col("likes") - F.col("g_control") * F.col("views")))


def _adjusted_test(units: DataFrame, value: str, alpha: float = 5.0) -> DataFrame:
    """Welch's test of an adjusted value with both groups' CTR."""
    adjusted = adjusted_units(units, alpha)
    return welch_tests(adjusted, (value,), ("exp_id", "g_control", "g_treatment")).select(
        "exp_id", "g_control", "g_treatment", f"{value}.*")


def smoothed_ctr_ttest(units: DataFrame, experiments: DataFrame, alpha: float = 5.0) -> DataFrame:
    """Welch's test on smoothed CTR, with both groups' CTR."""
    return _for_all(catalogue(experiments), _adjusted_test(units, "smoothed_ctr", alpha), ("exp_id",)).select(
        "exp_id", "g_control", "g_treatment", "effect", "t", "df", "p_value")


def linearized_likes(units: DataFrame) -> DataFrame:
    """``likes - g_c * views`` for every unit, with ``g_c`` the control group's CTR."""
    return adjusted_units(units).select(*units.columns, F.col("g_control").alias("control_ctr"), "lin_likes")


def linearized_ttest(units: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch's test on linearized likes per experiment."""
    return _for_all(catalogue(experiments), _adjusted_test(units, "lin_likes"), ("exp_id",), ("n_control", "n_treatment")).select(
        "exp_id", F.col("g_control").alias("control_ctr"), "n_control", "n_treatment", "effect", "t", "df", "p_value")


# --- hash buckets --------------------------------------------------------

def experiment_buckets(units: DataFrame, buckets: int = 50, q: float = 0.9,
                       bucket_of: Callable[[str, int], Column] = hash_bucket) -> DataFrame:
    """Per experiment, group and non-empty user hash bucket: totals, bucket CTR and an exact quantile.

    ``ctr_p90`` is the element at 0-based position ``floor(q*n)`` of the bucket's
    sorted non-null user CTRs. It is found from counts per distinct CTR value,
    so the window runs over distinct values, not users.
    """
    b = units.withColumn("bucket", bucket_of("user_id", buckets))
    keys = ("exp_id", "exp_group", "arm", "bucket")
    totals = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"), F.sum("likes").cast("bigint").alias("likes"),
                                  F.sum("views").cast("bigint").alias("views"),
                                  F.count("ctr").alias("_n"))
    dist = b.where(F.col("ctr").isNotNull()).groupBy(*keys, "ctr").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("ctr").rowsBetween(Window.unboundedPreceding, 0)
    dist = dist.withColumn("_cum", F.sum("_c").over(w)).join(totals.select(*keys, "_n"), list(keys))
    target = F.floor(F.lit(q) * F.col("_n"))
    pick = (dist.where((F.col("_cum") > target) & (F.col("_cum") - F.col("_c") <= target))
            .select(*keys, F.col("ctr").alias("ctr_p90")))
    return (totals.join(pick, list(keys), "left")
            .select("exp_id", "exp_group", "arm", "bucket", "users", "likes", "views",
                    safe_ratio("likes", "views").alias("bucket_ctr"), "ctr_p90"))


def bucket_ctr_tests(units: DataFrame, experiments: DataFrame, buckets: int = 50) -> DataFrame:
    """Welch and Mann-Whitney tests on per-bucket CTR (ratio of sums per hash bucket)."""
    b = experiment_buckets(units, buckets)
    t = welch_by(b, "bucket_ctr")
    u = mann_whitney_by(b, "bucket_ctr").select("exp_id", "u", F.col("p_value").alias("mw_p_value"))
    out = _for_all(catalogue(experiments), t.join(u, "exp_id", "left"), ("exp_id",),
                   ("n_control", "n_treatment"))
    return out.select("exp_id", "n_control", "n_treatment", "effect", "t",
                      F.col("p_value").alias("t_p_value"), "u", "mw_p_value")


def tested_buckets(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Buckets by a hash that other systems share, each with its experiment's Welch and Mann-Whitney tests on bucket CTR."""
    b = materialize(experiment_buckets(units, buckets, bucket_of=portable_bucket))
    t = welch_by(b, "bucket_ctr").select("exp_id", "t", F.col("p_value").alias("t_p_value"))
    u = mann_whitney_by(b, "bucket_ctr").select("exp_id", "u", F.col("p_value").alias("mw_p_value"))
    # One row for each experiment.
    tests = broadcast_small(t.join(u, "exp_id", "left"))
    return b.drop("arm").join(tests, "exp_id", "left")


# --- paired comparison ---------------------------------------------------

def experiment_shift(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """How many users' CTR rose or fell against their own time before the experiment, per group.

    The earlier period has as many days as the experiment and ends the day before it. Users without a view in
    either period are not compared; a group without compared users has a row of zeros. An average
    can hide that an experiment helped some users and harmed others; these counts show it.
    """
    arms = materialize(experiment_arms(experiments).drop("arm").distinct())
    days = F.datediff("end_date", "start_date") + 1
    periods = arms.where("start_date <= end_date").select(
        "exp_id", "exp_group", "start_date", F.explode(F.sequence(F.date_sub("start_date", days), "end_date")).alias("day"))
    span = periods.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    rows = valid_rows(feed) if span["lo"] is None else within_days(valid_rows(feed), span["lo"], span["hi"])
    daily = with_day(rows).groupBy("day", "exp_group", "user_id").agg(
        F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))

    def ctr(during: Column) -> Column:
        return safe_ratio(F.sum(F.when(during, F.col("likes"))), F.sum(F.when(during, F.col("views"))))

    inside = F.col("day") >= F.col("start_date")
    users = (daily.join(broadcast_small(periods), ["exp_group", "day"]).groupBy("exp_id", "exp_group", "user_id")
             .agg((ctr(inside) - ctr(~inside)).alias("delta")).where("delta IS NOT NULL"))
    found = users.groupBy("exp_id", "exp_group").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("delta") > 0).alias("rose"), F.count_if(F.col("delta") < 0).alias("fell"),
        F.count_if(F.col("delta") == 0).alias("same"), F.avg("delta").alias("mean_delta"),
        F.stddev_samp("delta").alias("sd_delta"))
    return _for_all(arms.select("exp_id", "exp_group"), found, ("exp_id", "exp_group"), ("users", "rose", "fell", "same"))


# --- distributions -------------------------------------------------------

def experiment_histogram(units: DataFrame, bins: int = 20) -> DataFrame:
    """User CTR counts per experiment and group on bins shared by both groups of the experiment."""
    return histogram(units, "ctr", by=("exp_group",), bins=bins, shared_by=("exp_id",))


def value_distributions(units: DataFrame, bins: int = 20, alpha: float = 5.0) -> DataFrame:
    """Counts of smoothed CTR and linearized likes per group, on bins shared by both groups of an experiment.

    The two tests weigh users with few views differently; their distributions show where they part.
    """
    values = adjusted_units(units, alpha).withColumnRenamed("lin_likes", "linearized_likes").unpivot(
        ["exp_id", "exp_group"], ["smoothed_ctr", "linearized_likes"], "metric", "value")
    return histogram(values, "value", by=("exp_group",), bins=bins, shared_by=("exp_id", "metric"))


def bootstrap_distribution(replicates: DataFrame, bins: int = 20) -> DataFrame:
    """How the bootstrapped CTR of both groups, and their difference, spread over equal-width bins.

    Both groups share their bins, so overlap is visible; the difference has its own.
    Bins without a value are listed with 0.
    """
    values = materialize(_paired(replicates).unpivot(
        ["exp_id"], ["control", "treatment", "difference"], "series", "value").where("value IS NOT NULL")
        .withColumn("is_difference", F.col("series") == "difference"))
    scale = ["exp_id", "is_difference"]
    ranges = values.groupBy(*scale).agg(F.min("value").alias("lo"), ((F.max("value") - F.min("value")) / bins).alias("width"))
    every = (values.select(*scale, "series").distinct().join(ranges, scale)
             .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))))
    counts = histogram(values, "value", by=("series",), bins=bins, shared_by=tuple(scale)).select("exp_id", "series", "bin", "users")
    low = F.col("lo") + F.col("bin") * F.col("width")
    return every.join(counts, ["exp_id", "series", "bin"], "left").select(
        "exp_id", "series", "bin", low.alias("bin_lo"), (low + F.col("width")).alias("bin_hi"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("replicates"))


# --- resampling ----------------------------------------------------------

def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = 0) -> DataFrame:
    """Group CTR as ``sum(k*likes) / sum(k*views)`` for each Poisson(1) replicate.

    Each unit's weight in replicate r is drawn from a hash of (seed, r,
    experiment, group, user). Units are spread over all tasks first, since each
    makes one row per replicate. These are partially aggregated before the shuffle,
    which carries only one sum per (experiment, group, replicate) per task.
    """
    rep = spread(units.select("exp_id", "exp_group", "arm", "user_id", "likes", "views"), "exp_id", "user_id").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    k = poisson_weight(hash_uniform(F.lit(seed), F.col("replicate"), F.col("exp_id"),
                                    F.col("exp_group"), F.col("user_id")))
    agg = (rep.withColumn("_k", k).groupBy("exp_id", "exp_group", "arm", "replicate")
           .agg(F.sum(F.col("_k") * F.col("likes")).alias("_l"), F.sum(F.col("_k") * F.col("views")).alias("_v")))
    return agg.select("exp_id", "exp_group", "arm", F.col("replicate").cast("int").alias("replicate"),
                      safe_ratio("_l", "_v").alias("ctr"))


def _paired(replicates: DataFrame) -> DataFrame:
    """CTR of both groups and treatment minus control, a row per experiment and replicate."""
    return (replicates.groupBy("exp_id", "replicate")
            .agg(F.max(F.when(_arm(CONTROL), F.col("ctr"))).alias("control"),
                 F.max(F.when(_arm(TREATMENT), F.col("ctr"))).alias("treatment"))
            .withColumn("difference", F.col("treatment") - F.col("control")))


def bootstrap_difference(replicates: DataFrame, experiments: DataFrame, level: float = 0.95) -> DataFrame:
    """Treatment-minus-control CTR per replicate, summarised: mean, interval and share above zero.

    An experiment without replicates, such as a planned one, has a row with 0 of them.
    """
    per = _paired(replicates).select("exp_id", F.col("difference").alias("diff")).where("diff IS NOT NULL")
    tail = (1 - level) / 2
    stats = per.groupBy("exp_id").agg(
        F.count(F.lit(1)).alias("replicates"), F.avg("diff").alias("mean_diff"),
        F.percentile("diff", tail).alias("lo"), F.percentile("diff", 1 - tail).alias("hi"),
        F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"))
    return _for_all(catalogue(experiments), stats, ("exp_id",), ("replicates",))


def dense_index(df: DataFrame, by: tuple[str, ...], order: str, blocks: int = 64) -> DataFrame:
    """Number rows 0..n-1 within each key without a single-task window.

    Rows are spread over ``blocks`` hash blocks; each block is numbered on its
    own and shifted by the sizes of the lower blocks of the same key.
    """
    d = df.withColumn("_blk", hash_bucket(order, blocks))
    local = Window.partitionBy(*by, "_blk").orderBy(order)
    d = d.withColumn("_pos", F.row_number().over(local) - 1)
    sizes = d.groupBy(*by, "_blk").agg(F.count(F.lit(1)).alias("_sz"))
    lower = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_sz").over(lower), F.lit(0))).drop("_sz")
    # At most one row per key and block, however many rows there are to number.
    return (d.join(F.broadcast(offsets), [*by, "_blk"])
            .withColumn("idx", (F.col("_pos") + F.col("_off")).cast("bigint"))
            .drop("_blk", "_pos", "_off"))


def aa_resample(units: DataFrame, replicates: int = 10000, size: int = 500, seed: int = 0) -> DataFrame:
    """Welch's test on ``size`` units drawn with replacement from each arm, per replicate.

    Pools are the units with a CTR. Draw j of replicate r picks index
    ``floor(u * n)`` with ``u`` hashed from (seed, experiment, arm, r, j). Draws
    are generated from one row per (experiment, arm, replicate), spread over
    tasks first, and joined to the indexed pool on (experiment, arm, index). Both sides
    of that join are shuffled: a pool holds every user of an arm, too many to broadcast.
    """
    pool = materialize(dense_index(units.where(F.col("ctr").isNotNull()).select("exp_id", "arm", "user_id", "ctr"),
                                   ("exp_id", "arm"), "user_id"))
    sizes = pool.groupBy("exp_id", "arm").agg(F.count(F.lit(1)).alias("_n"))
    reps = spread(sizes.select("exp_id", "arm", "_n", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))
                               .alias("replicate")), "exp_id", "replicate")
    draws = reps.select("exp_id", "arm", "replicate", "_n",
                        F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("_j"))
    u = hash_uniform(F.lit(seed), F.col("exp_id"), F.col("arm"), F.col("replicate"), F.col("_j"))
    draws = draws.withColumn("idx", F.least(F.floor(u * F.col("_n")), F.col("_n") - 1).cast("bigint"))
    picked = draws.select("exp_id", "arm", "replicate", "idx").join(
        pool.select("exp_id", "arm", "idx", "ctr").hint("shuffle_hash"), ["exp_id", "arm", "idx"])
    stats = welch_by(picked, "ctr", by=("exp_id", "replicate"))
    return stats.select("exp_id", F.col("replicate").cast("int").alias("replicate"), "t", "p_value")


def false_positive_rate(pvalues: DataFrame, experiments: DataFrame, alpha: float = 0.05, bins: int = 10) -> DataFrame:
    """Share of replicate p-values at or below ``alpha`` and their histogram on [0, 1].

    An A/A experiment without replicates has a row with 0 of them and no rate.
    """
    b = F.when(F.col("p_value").isNotNull(), F.least(F.floor(F.col("p_value") * bins), F.lit(bins - 1)))
    stats = pvalues.groupBy("exp_id").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg(F.coalesce((F.col("p_value") <= alpha), F.lit(False)).cast("double")).alias("fpr"),
        F.array(*[F.count_if(b == i) for i in range(bins)]).alias("p_bins"))
    return _for_all(catalogue(experiments, ("aa",)), stats, ("exp_id",), ("replicates",)).withColumn(
        "p_bins", F.coalesce("p_bins", F.array_repeat(F.lit(0).cast("bigint"), bins)))
