"""All stages of the corpus pipeline on a small corpus with many copies."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_texts_and_drop_copies(spark, tmp_path):
    luck = random.Random(2)

    def prose(n: int) -> str:
        return " ".join("".join(luck.choices("etaoinshrdlu", k=luck.randint(2, 8))) + luck.choice(["", "", "", "", ",", "."]) for _ in range(n))

    def junk(n: int) -> str:
        return " ".join(luck.choice(["$$#", "|>*", "&%&", "X9Q"]) for _ in range(n))

    # Made-up texts: clean ones, junk, one text copied often, one copied nearly, and odd rows.
    clean = [(i, prose(150), "en", luck.choice(["web", "books"])) for i in range(300)]
    bad = [(1000 + i, junk(120), "en", "web") for i in range(60)]
    exact = [(2000 + i, clean[0][1], "en", "web") for i in range(150)]
    near = [(3000 + i, f"{clean[1][1]}{'.' * (i % 40)}", "en", "web") for i in range(120)]
    odd = [(4000, None, None, None), (4001, "", "en", None), (4001, "", "en", None)]
    docs = spark.createDataFrame([(*r, 0) for r in clean + bad + exact + near + odd],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    labels = [(r[0], 1, 0) for r in clean if r[0] % 2] + [(r[0], 0, 0) for r in bad if r[0] % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))

    kept, left = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.written(stage(spark, kept, str(tmp_path)), name)
        left[name] = {r.doc_id for r in kept.select("doc_id").collect()}
        assert name == "packing" or kept.columns == docs.columns
    ids = {r[0] for r in clean}
    assert len(ids - left["quality"]) <= 6 and len(left["quality"] & {r[0] for r in bad}) <= 6
    assert len(ids - left["exact_duplicates"]) <= 6 and not left["exact_duplicates"] & set(range(2000, 2150))
    assert len(left["near_duplicates"] & set(range(3000, 3120))) == 0 and len(ids - left["near_duplicates"]) <= 6
    assert left["packing"] == left["mixing"] <= left["near_duplicates"]
    pieces = kept.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    # A document drawn several times is packed as often.
    assert pieces.where("n % all != 0").count() == 0
