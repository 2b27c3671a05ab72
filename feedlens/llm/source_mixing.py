"""Mixing documents so that sources, languages and topics reach target shares of the words.

Words are summed per cell, a combination of source, language and topic. Iterative proportional
fitting (raking) scales the cells to each target marginal in turn until all of them fit. The result is
how often a document of each cell is expected in the mixture: below 1 it is sampled, above 1
scarce text is repeated. A cell at the limit of ``most`` copies is held there, and the raking goes on around it.

A document's copies are drawn by a hash of its key and text, so a repeated or recovered task draws the same ones.
Everything is a built-in column expression or a join, and cells stay in Spark, so there may be
millions of sources. Texts are never shuffled.

Cases: a null category counts as a value of its own; documents without words are kept once, since
they cannot change a share; equal rows share their fate; an empty table gives an empty result. A value too scarce
for its target even at ``most`` copies gets as many words as it can, and the others of its dimension share the
rest. Targets that exclude each other, for example when a language occurs in one source only, are met as
far as ``passes`` rounds reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import broadcast_if_small
from feedlens.session import materialize

# Words that tell a topic. The first topic with a word in the text counts, and "general" if none has.
TOPICS = {
    "legal": ["license", "copyright", "warranty"],
    "contact": ["@", "http", "phone"],
    "tables": [" | "],
}
DIMENSIONS = ("source", "lang", "topic")


def topic_of(text: Column, topics: dict[str, list[str]] = TOPICS) -> Column:
    lowered, found = F.lower(text), F.lit("general")
    for name, words in reversed(topics.items()):
        matches = F.lit(False)
        for word in words:
            matches = matches | F.contains(lowered, F.lit(word))
        found = F.when(matches, F.lit(name)).otherwise(found)
    return found


def targets(cells: DataFrame, keep: float = 0.7, flatten: float = 0.5, most: float = 4.0) -> DataFrame:
    """``(dimension, value, words, target)``: the words that every source, language and topic should get.

    Targets of a dimension add up to ``keep`` of all words. They are in proportion to a value's share to the power
    ``flatten``: 1 keeps the shares as they are, 0 makes all values equal. None exceeds ``most`` times the value's words.
    """
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS]))
    values = materialize(cells.select(each.alias("of"), "words").groupBy("of.dimension", "of.value").agg(F.sum("words").alias("words")))
    total = cells.agg(F.sum("words")).first()[0] or 0
    part, limit = F.pow(F.col("words") / F.lit(float(total)), F.lit(flatten)), F.col("words") * F.lit(most)
    scale, before = {d: 0.0 for d in DIMENSIONS}, None
    while scale != before:  # a round adds values to those at their limit, or is the last
        before = dict(scale)
        factor = F.element_at(F.create_map(*[F.lit(x) for pair in scale.items() for x in pair]), F.col("dimension"))
        full = part * factor >= limit
        for row in values.groupBy("dimension").agg(F.sum(F.when(full, limit).otherwise(0.0)).alias("held"),
                                                   F.sum(F.when(~full, part)).alias("rest")).collect():
            if row["rest"]:
                scale[row["dimension"]] = max(scale[row["dimension"]], (keep * total - row["held"]) / row["rest"])
    return values.withColumn("target", F.least(part * factor, limit))


def rake(cells: DataFrame, wanted: DataFrame, most: float = 4.0, passes: int = 25, tolerance: float = 0.002) -> DataFrame:
    """``cells`` with ``expected``, the copies of each of their words that give every value its target of ``wanted``."""
    wanted = materialize(wanted)
    for d in DIMENSIONS:
        cells = cells.join(wanted.where(F.col("dimension") == d).select(F.col("value").alias(d), F.col("target").alias(f"_{d}")), d)
    cells = materialize(cells.withColumn("expected", F.lit(1.0)))
    for _ in range(passes):
        for d in DIMENSIONS:
            held, free = F.col("expected") >= most, F.col("words") * F.col("expected")
            now = cells.groupBy(d).agg(F.sum(F.when(held, F.col("words") * most).otherwise(0.0)).alias("_held"),
                                       F.sum(F.when(held, 0.0).otherwise(free)).alias("_free"))
            target, reached = F.col(f"_{d}"), F.col("_held") + F.col("_free")
            ratio = F.when((target > F.col("_held")) & (F.col("_free") > 0), (target - F.col("_held")) / F.col("_free")).otherwise(target / reached)
            cells = cells.join(now, d).withColumn("expected", F.col("expected") * ratio).withColumn(
                f"_off_{d}", F.abs(reached / target - 1)).drop("_held", "_free")
        cells = materialize(cells)
        off = [f"_off_{d}" for d in DIMENSIONS]
        worst = cells.agg(F.max(F.greatest(*off))).first()[0]
        cells = cells.drop(*off)
        if worst is None or worst < tolerance:
            break
    return cells.select(*DIMENSIONS, F.least("expected", F.lit(most)).alias("expected"))


def described(docs: DataFrame, seed: int, key: str, text: str, source: str, lang: str, topic: str | None) -> DataFrame:
    """Every document as the struct ``row``, with its cell, its words and a number from 0 to 1 that decides its draw."""
    none, body = F.lit("(none)"), F.coalesce(F.col(text), F.lit(""))
    words = F.size(F.array_remove(F.split(body, r"\s+"), "")).cast("long")
    return docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(source).cast("string"), none).alias("source"),
        F.coalesce(F.col(lang).cast("string"), none).alias("lang"),
        (F.coalesce(F.col(topic).cast("string"), none) if topic else topic_of(body)).alias("topic"), words.alias("words"),
        (F.pmod(F.xxhash64(F.col(key), F.col(text), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)).alias("chance"))


def drawn(docs: DataFrame, cells: DataFrame, keep: float, flatten: float, most: float) -> DataFrame:
    """Described ``docs`` with their ``expected`` copies and the ``copies`` drawn."""
    cells = materialize(cells.where("words > 0").groupBy(*DIMENSIONS).agg(F.sum("words").alias("words")))
    fitted = materialize(rake(cells, targets(cells, keep, flatten, most), most))
    expected = F.when(F.col("words") > 0, F.col("expected")).otherwise(F.lit(1.0))
    whole = F.floor("expected")
    return docs.join(broadcast_if_small(fitted), list(DIMENSIONS), "left").withColumn("expected", expected).withColumn(
        "copies", (whole + (F.col("chance") < F.col("expected") - whole).cast("int")).cast("int"))


def mix(docs: DataFrame, keep: float = 0.7, flatten: float = 0.5, most: float = 4.0, seed: int = 1, key: str = "doc_id",
        text: str = "text", source: str = "source", lang: str = "lang", topic: str | None = None) -> DataFrame:
    """Every document with its cell, its ``expected`` copies in the mixture and the ``copies`` drawn.

    The mixture has about ``keep`` times the words of ``docs``. ``topic`` names a column; without it,
    topics are told by the words in ``TOPICS``.
    """
    rows = materialize(described(docs, seed, key, text, source, lang, topic).withColumn("row", F.col("row")[key]))
    return drawn(rows, rows, keep, flatten, most).select(F.col("row").alias(key), *DIMENSIONS, "words", "expected", "copies")


def mixed(docs: DataFrame, keep: float = 0.7, flatten: float = 0.5, most: float = 4.0, seed: int = 1, key: str = "doc_id",
          text: str = "text", source: str = "source", lang: str = "lang", topic: str | None = None) -> DataFrame:
    """The mixture itself, each document as often as drawn, with all its columns; see ``mix``."""
    rows = described(docs, seed, key, text, source, lang, topic)
    return drawn(rows, rows, keep, flatten, most).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
