"""Quality rules for documents, with a verdict on whole hosts.

Every document is measured by simple text rules. Failures are then counted per host,
and each host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to them, so that a host with few documents is not judged by chance. A host whose
shrunk rate is above the limit loses all its documents.

Everything is a built-in column expression. Counts of a document come from its own row,
without a shuffle.

Cases: a null or empty text has no words and fails; a null host is nobody's host, and its
documents are judged one by one; an empty table gives an empty result. Only the named
columns are read, and internal names start with an underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import broadcast_if_small, with_row_key, without_rows
from feedlens.session import materialize

SYMBOLS = "[#*$%&|<>]+"

# Positions of the three-word windows that occur twice or more, in text order. Sorting the window
# hashes shows which ones repeat. A few of them are looked up directly; for many, sorting the
# windows with their positions is cheaper.
REPEATED_WINDOWS = """
transform(array(sort_array(_windows)), s ->
  transform(array(array_distinct(filter(s, (h, k) -> k > 0 AND s[k - 1] = h))), twice ->
    CASE WHEN size(twice) <= 256 THEN
      filter(transform(_windows, (h, p) -> CASE WHEN array_contains(twice, h) THEN p END), p -> p IS NOT NULL)
    ELSE
      transform(array(array_sort(transform(_windows, (h, p) -> struct(h AS h, p AS p)))), t ->
        array_sort(transform(filter(t, (x, k) ->
          (k > 0 AND t[k - 1].h = x.h) OR (k < size(t) - 1 AND t[k + 1].h = x.h)), x -> x.p)))[0]
    END))[0][0]"""

# Each repeated window covers three words, less those that the next one covers too.
REPEATED_WORDS = f"""
CASE WHEN size(_windows) = size(array_distinct(_windows)) THEN 0L ELSE
  transform(array({REPEATED_WINDOWS}), found ->
    aggregate(transform(found, (p, k) -> CASE WHEN k = size(found) - 1 THEN 3 ELSE least(3, found[k + 1] - p) END),
              0L, (total, n) -> total + n))[0] END"""


def measures(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """``carry`` columns with the counts that the rules use.

    A word is a run of characters other than ASCII white space. ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words in three-word windows found twice or more).
    """
    # A null text is measured as an empty one.
    body = docs.select(*carry, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    split = body.select(
        *carry, "_text", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    hashed = split.select(
        *carry, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"))
    windows = F.expr("""CASE WHEN size(_hashes) < 3 THEN array() ELSE
        transform(slice(_hashes, 1, size(_hashes) - 2), (h, i) -> xxhash64(h, _hashes[i + 1], _hashes[i + 2])) END""")
    counted = hashed.withColumn("_windows", windows).drop("_hashes")
    return counted.withColumn("n_repeat_words", F.expr(REPEATED_WORDS)).drop("_windows")


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """``(host, documents, failures, shrunk_rate)`` per host, by an empirical beta prior.

    The prior's mean and weight follow from the mean and variance of the hosts' own rates.
    Where hosts do not differ, or there is only one, their common rate stands for all.
    """
    hosts = materialize(judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread")).first()
    mean, spread = prior["mean"] or 0.0, prior["spread"] or 0.0
    if spread <= 0:
        return hosts.withColumn("shrunk_rate", F.lit(float(mean)))
    weight = max(mean * (1 - mean) / spread - 1, 0.0)
    return hosts.withColumn("shrunk_rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def judge(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text", min_words: int = 50,
          max_repeated: float = 0.5, max_host_rate: float = 0.5) -> DataFrame:
    """Every document with its counts and verdicts.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` of them in repeated
    windows. ``host_rate``: the host's shrunk failure rate. ``kept``: neither the document
    nor its host has failed.
    """
    percent = round(100 * max_repeated)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > percent * F.col("n_words"))
    carried = docs.select(F.col(key).alias("_key"), F.col(host).alias("_host"), F.col(text).alias("_body"))
    judged = materialize(measures(carried, ["_key", "_host"], "_body").withColumn("base_failed", failed))
    hosts = materialize(host_rates(judged, "_host", "base_failed").select("_host", F.col("shrunk_rate").alias("host_rate")))
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
    return (judged.join(broadcast_if_small(hosts), "_host", "left").withColumn("kept", kept)
            .select(F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", F.col("_host").alias("host"), "host_rate"))


def passing(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` without the rejected documents; all columns stay."""
    keyed = with_row_key(docs, rules.pop("key", "doc_id"))
    return without_rows(keyed, judge(keyed, key="_row", **rules).where("NOT kept")).drop("_row")
