"""Drawn shares of tokens against their targets."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.mixing import draw, mix, rake

SCHEMA = "doc_id long, text string, source string, lang string, weight string, tokens int"


def test_a_scarce_source_reaches_its_target(spark):
    # Made-up texts of ten words; one in 200 is from the scarce source.
    docs = spark.range(8000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("a b c d e f g h i "), "id").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 200 == 0, "scarce").otherwise("common").alias("source"))
    goals = spark.createDataFrame([("scarce", 0.3), ("common", 0.7)], "value string, target double")
    drawn = draw(docs, targets={"source": goals})
    assert drawn.columns == docs.columns
    n = {r.source: r["count"] for r in drawn.groupBy("source").count().collect()}
    assert n["scarce"] / sum(n.values()) == pytest.approx(0.3, abs=0.01)
    # The common source isn't thinned out for it, nor repeated.
    assert n["common"] > 7800 and drawn.where("source = 'common'").distinct().count() == n["common"]
    mixed = mix(docs, targets={"source": goals})
    assert mixed.agg(F.sum("copies")).first()[0] == sum(n.values())
    assert mixed.where("kept != (copies > 0) OR probability > 1").count() == 0


def test_weights_equal_plain_fitting(spark):
    luck = random.Random(3)
    cells = [(f"s{i % 7}", f"l{i % 3}", f"t{i % 2}", luck.choice([0, luck.randint(1, 10_000)])) for i in range(42)]
    goals = [{f"{d}{i}": luck.uniform(0.5, 3) for i in range(n)} for d, n in (("s", 7), ("l", 3), ("t", 2))]
    names = ["source", "lang", "topic"]
    found = rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), {
        name: spark.createDataFrame([*goal.items(), ("absent", 9.0)], "value string, target double") for name, goal in zip(names, goals)},
        tolerance=1e-9)
    weights = [float(c[3]) for c in cells]
    for _ in range(200):
        for d, goal in enumerate(goals):
            now = Counter()
            for cell, w in zip(cells, weights):
                now[cell[d]] += w
            weights = [w * goal[c[d]] / sum(goal.values()) / now[c[d]] for c, w in zip(cells, weights)]
    got = {tuple(r[n] for n in names): r.weight for r in found.collect()}
    assert got == pytest.approx({c[:3]: w for c, w in zip(cells, weights)}, abs=1e-6)


def test_a_language_without_blanks_reaches_its_share(spark):
    # Texts of equal length in bytes that say nothing, with and without blanks.
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, F.repeat(F.lit("字"), 200)).otherwise(F.repeat(F.lit("ab "), 200)).alias("text"),
        F.when(F.col("id") % 4 == 0, "zh").otherwise("en").alias("lang"), F.lit("web").alias("source"))
    goals = spark.createDataFrame([("zh", 0.5), ("en", 0.5)], "value string, target double")
    n = Counter(r.lang for r in draw(docs, targets={"lang": goals}).select("lang").collect())
    assert n["zh"] / sum(n.values()) == pytest.approx(0.5, abs=0.03)


def test_odd_documents(spark):
    rows = [(1, "a b", "x", "en", "w", 5), (1, "a b", "x", "en", "w", 5), (None, None, None, None, None, None), (3, "", "x", None, "w", 0),
            (4, "word " * 50_000, "y", "de", "w", 70_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for tokens in (None, "tokens"):
        mixed = mix(docs, tokens=tokens)
        assert mixed.count() == 5 and mixed.where("copies IS NULL OR weight IS NULL OR kept IS NULL").count() == 0
        assert mixed.where("doc.doc_id = 1").select("copies").distinct().count() == 1
    assert set(map(tuple, draw(docs).collect())) <= set(rows)
    assert draw(docs.where("false")).columns == docs.columns and mix(docs.where("false")).count() == 0
