"""Mixing sources to target shares by iterative proportional fitting.

Documents are summed to cells of source, language and topic. The cells' token
weights are scaled to the target shares of one dimension after the other until
all hold at once; this keeps what the corpus says about how the dimensions go
together. A document is then drawn as often as gives its cell its weight: with
a probability where the corpus has plenty, several times where it has too little.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table
from salesmart.session import written

LOG = logging.getLogger(__name__)
# The power of each dimension's token shares that is aimed at; topics keep theirs.
TEMPER = {"source": 0.7, "lang": 0.9, "topic": 1.0}
TOLERANCE = 1e-3
MOST_SWEEPS = 32
SWEEPS_AT_ONCE = 4
BYTES_PER_TOKEN = 4
NONE = "(none)"
# Words that mark a topic; a text has the first topic with one of its words.
TOPICS = {
    "licences": ("Licensed under", "Copyright", "All rights reserved"),
    "software": ("api_key", "password", "token", "http://", "https://"),
    "contacts": ("@", "Tel", "+1"),
}


def topic_of(text: Column, topics: Mapping[str, Sequence[str]] = TOPICS) -> Column:
    """The first topic with a word in the text, or ``general``."""
    out = F.lit("general")
    for name, words in reversed(topics.items()):
        found = F.lit(False)
        for word in words:
            found = found | F.contains(F.coalesce(text, F.lit("")), F.lit(word))
        out = F.when(found, name).otherwise(out)
    return out


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Targets (value, target) in proportion to each value's tokens to a power.

    With a power below 1 large values shrink and small ones grow.
    """
    return cells.groupBy(F.col(dimension).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (the dimensions, tokens) with ``weight``, shares that meet every dimension's targets.

    ``targets`` has a table (value, target) for each dimension; targets are
    taken in proportion to their sum over the values that occur. A value
    without a target has weight zero. Fitting ends when no share is off by
    more than ``tolerance`` of its target, or after MOST_SWEEPS rounds, since
    targets that contradict the empty cells can't all be met; the log then
    tells how far they are off.
    """
    weighted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name, target in targets.items():
        there = cells.where("tokens > 0").select(F.col(name).alias("value")).distinct()
        goals = target.where("target > 0").dropDuplicates(["value"]).join(there, "value")
        weighted = weighted.join(goals.select(F.col("value").alias(name), (
            F.col("target") / F.sum("target").over(Window.partitionBy())).alias(f"goal_{name}")), name, "left")
    weighted = written(weighted, "cells")

    def now(name: str) -> Column:
        return F.sum("weight").over(Window.partitionBy(name))

    worst = 0.0
    for _ in range(0, MOST_SWEEPS, SWEEPS_AT_ONCE):
        # There are few cells, so several sweeps run in one task, where no window needs a shuffle.
        weighted = weighted.coalesce(1)
        for name in [*targets] * SWEEPS_AT_ONCE:
            weighted = weighted.withColumn("weight", F.coalesce(
                F.col("weight") * F.col(f"goal_{name}") / F.nullif(now(name), F.lit(0.0)), F.lit(0.0)))
        off = [F.abs(now(name) / F.col(f"goal_{name}") - 1) for name in targets]
        weighted = written(weighted.withColumn("off", F.greatest(F.lit(0.0), *off)), "cells")
        worst = weighted.where("weight > 0").agg(F.max("off")).first()[0] or 0.0
        weighted = weighted.drop("off")
        if worst <= tolerance:
            break
    else:
        LOG.warning("the targets can't all be met: a share is off by %.1f%% of its target", 100 * worst)
    return weighted.drop(*[f"goal_{name}" for name in targets])


def expected_copies(cells: DataFrame) -> DataFrame:
    """Raked cells with ``expected``, the mean number of copies of a document, in proportion to weight per token.

    The scale is set so that all but the scarcest cells, with up to a hundredth
    of the tokens, are drawn once at most. Those are repeated as their weight
    asks, so that a few scarce documents don't shrink the whole mixture.
    """
    rate = F.col("weight") / F.nullif("tokens", F.lit(0))
    # Rounded rates are few, whatever the number of cells; rounded up, they repeat no cell at the scale itself.
    scale = cells.where("weight > 0").agg(
        F.percentile(F.ceil(100 * F.ln(rate)) / 100, F.lit(0.99), F.col("tokens").cast("long"))).first()[0]
    return cells.withColumn("expected", F.coalesce(rate * F.exp(F.lit(-(scale or 0.0))), F.lit(0.0)))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang",
        targets: Mapping[str, DataFrame] | None = None, tokens: str | None = None, seed: int = 42) -> DataFrame:
    """Per row of ``docs``: ``doc`` (all its columns), source, lang, topic, n_tokens, weight, probability, kept and copies.

    ``copies`` is how often the row is drawn, ``kept`` whether it is at all and
    ``probability`` the chance of that. The tokens of all copies have the
    shares that the weights state, up to the luck of the draw.

    ``targets`` has a table (value, target) for source, lang and topic; a
    dimension without one gets tempered shares. ``tokens`` names a column with
    each document's number of tokens; without it they are taken from the text's
    length in bytes, which also holds for languages without blanks. Null values
    are a value of their own, ``(none)``. The draw depends on the seed, id and
    text alone, so fully repeated rows share their fate. Empty texts weigh
    nothing and are drawn as their cell is.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    luck = F.xxhash64(F.lit(seed), F.col(key), whole).cast("double") / F.lit(2.0 ** 64) + 0.5
    size = F.ceil(F.octet_length(whole) / BYTES_PER_TOKEN) if tokens is None else F.greatest(F.lit(0), F.coalesce(tokens, F.lit(0)))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.coalesce(F.col(source).cast("string"), F.lit(NONE)).alias("source"),
        F.coalesce(F.col(lang).cast("string"), F.lit(NONE)).alias("lang"),
        topic_of(whole).alias("topic"), luck.alias("luck"),
        size.cast("long").alias("n_tokens"))
    dimensions = ["source", "lang", "topic"]
    cells = written(rows.groupBy(*dimensions).agg(F.sum("n_tokens").alias("tokens")), "cells")
    goals = {d: (targets or {}).get(d, None) for d in dimensions}
    goals = {d: tempered(cells, d, TEMPER[d]) if t is None else t for d, t in goals.items()}
    drawn = expected_copies(rake(cells, goals)).drop("tokens")
    whole_copies = F.floor("expected")
    copies = whole_copies + (F.col("luck") < F.col("expected") - whole_copies).cast("long")
    return rows.join(drawn, dimensions).select(
        "doc", *dimensions, "n_tokens", "weight", F.least(F.lit(1.0), "expected").alias("probability"),
        (copies > 0).alias("kept"), copies.alias("copies"))


def draw(docs: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns, each as often as it is drawn; see ``mix``."""
    drawn = mix(docs, **options).where("kept")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its cell's weight, its probability and how often it is drawn."""
    mixed = mix(read_table(spark, folder, "documents"))
    return mixed.select("doc.doc_id", *[c for c in mixed.columns if c != "doc"])
