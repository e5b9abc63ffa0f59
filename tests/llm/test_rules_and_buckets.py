"""What votes of rules are worth, and sequences read by their length."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import packing, quality_rules
from salesmart.llm.tables import tokenizer_file

WORDS = tokenizer_file("word_bpe_49k.json")
SCHEMA = "doc_id long, text string, length string, n_words int"


def test_rates_of_simulated_rules_are_found():
    luck = random.Random(5)
    on_good, on_bad = (0.02, 0.3, 0.1), (0.9, 0.6, 0.7)
    votes = Counter()
    for _ in range(60_000):
        rates = on_good if luck.random() < 0.8 else on_bad
        votes[tuple(None if luck.random() < 0.2 else luck.random() >= r for r in rates)] += 1
    found = quality_rules.estimate(votes, ["a", "b", "c"])
    assert found.good_share == pytest.approx(0.8, abs=0.03)
    assert list(found.on_good.values()) == pytest.approx(on_good, abs=0.03)
    assert list(found.on_bad.values()) == pytest.approx(on_bad, abs=0.06)


def test_a_rule_that_is_often_wrong_loses_its_weight(spark):
    luck = random.Random(4)

    # Made-up texts: prose, a third of it with many harmless bars, and junk in which every word has symbols.
    def prose(mark: str) -> str:
        return " ".join("".join(luck.choices("etaoinshrdlu", k=luck.randint(3, 8))) + luck.choice(["", "", "", "", ",", "."]) for _ in range(80)) + mark

    texts = [(i, prose(" " + "|" * 30 if i % 3 == 0 else ""), None, 0) for i in range(900)]
    texts += [(2000 + i, prose("").replace(" ", "$$# "), None, 0) for i in range(90)]
    found = quality_rules.judge(spark.createDataFrame(texts, SCHEMA)).collect()
    assert sum(r.symbols is False for r in found) == 390
    assert all(r.kept == (r.doc_id < 2000) for r in found)


def test_all_good_texts_are_kept():
    votes = {(True, True, True): 5000, (None, True, True): 300, (True, None, None): 40}
    found = quality_rules.estimate(votes, ["a", "b", "c"])
    assert found.good_share > 0.99


def test_one_length_is_read_by_itself(spark, tmp_path):
    # Texts that say nothing, of one to three hundred words, with repeated, empty and null ones.
    docs = spark.createDataFrame([(i % 190, "word " * (i * 7 % 300) if i % 9 else None, "x", 0) for i in range(200)], SCHEMA)
    packed = packing.pack(docs, WORDS, window=64)
    read = packing.write_buckets(packed, os.path.join(tmp_path, "sequences"))
    assert read.columns == packed.columns
    names = [c for c in packed.columns if c != "sequence_id"]
    assert Counter(map(str, read.select(names).collect())) == Counter(map(str, packed.select(names).collect()))
    assert read.select("sequence_id").distinct().count() == packed.count()
    whole = read.where("length = 64")
    files = {os.path.dirname(r[0]) for r in whole.select(F.input_file_name()).distinct().collect()}
    assert len(files) == 1 and files.pop().endswith("length=64")
    assert "PartitionFilters: [isnotnull(length" in whole._jdf.queryExecution().toString()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality_rules.judge(docs).count() == 0
    assert packing.pack_in_buckets(docs, WORDS).count() == 0
