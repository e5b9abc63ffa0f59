"""Weights, weighted draws, labels and jitter: exact where SQL can state them, else by distribution."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart import jobs, reference_sql
from salesmart.operators import sampling
from salesmart.plans import samples
from salesmart.plans.star import Star
from tests.helpers import assert_same


@pytest.mark.parametrize("name", ["segment_weights", "uniform_jitter"])
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


def test_weights_sum_to_one(spark, odd):
    total = jobs.segment_weights(spark, odd).agg(F.sum("weight")).first()[0]
    assert abs(total - 1.0) < 1e-9


def test_weighted_sample_follows_weights_and_repeats(spark):
    # Made-up items: weight 0 is never drawn; draws are proportional to weight.
    items = spark.createDataFrame([(f"K{i:03d}", float(i % 4)) for i in range(200)], "k string, w double")
    n = 40000
    a = sampling.weighted_sample(items, "k", "w", n, seed=7)
    b = sampling.weighted_sample(items.repartition(3), "k", "w", n, seed=7, buckets=97)
    assert a.count() == n
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r.k: r["count"] for r in a.groupBy("k").count().collect()}
    total_w = sum(i % 4 for i in range(200))
    for i in range(200):
        expected = n * (i % 4) / total_w
        got = counts.get(f"K{i:03d}", 0)
        if i % 4 == 0:
            assert got == 0
        else:
            assert abs(got - expected) < 5 * expected ** 0.5 + 1


def test_sample_query_draws_known_customers(spark, sf0001):
    star = Star.from_raw(spark, sf0001)
    drawn = samples.weighted_sale_sample(star)
    assert drawn.count() == star.customers.count()
    assert drawn.join(star.customers, "customer_id", "left_anti").count() == 0


def test_labels_follow_shares(spark, sf001):
    labelled = jobs.weighted_label(spark, sf001)
    n = labelled.count()
    share = {r.drawn_payment_type: r["count"] / n for r in labelled.groupBy("drawn_payment_type").count().collect()}
    shares = samples.payment_shares(Star.from_raw(spark, sf001))
    assert len(shares) == 5 and abs(sum(shares.values()) - 1) < 1e-9
    for label, p in shares.items():
        assert abs(share[label] - p) < 4 * (p * (1 - p) / n) ** 0.5 + 1e-3


def test_group_labels_follow_group_mix(spark):
    # Made-up rows: two groups with opposite mixes, one group without a distribution.
    rows = [(f"C{i:05d}", "A" if i % 2 else "B") for i in range(20000)] + [("X1", "Z")]
    df = spark.createDataFrame(rows, "id string, g string")
    mix = {"A": {"x": 0.9, "y": 0.1}, "B": {"x": 0.1, "y": 0.9}}
    out = sampling.assign_label_by_group(df, "id", "g", mix, seed=3, name="lab")
    assert out.count() == len(rows)
    assert out.where("g = 'Z'").first().lab is None
    a = out.where("g = 'A'")
    assert abs(a.where("lab = 'x'").count() / a.count() - 0.9) < 0.02


def test_day_offsets_cover_both_ends(spark):
    df = spark.range(20000).select(sampling.day_offset(F.col("id"), 3, seed=1).alias("d"))
    assert sorted(r.d for r in df.distinct().collect()) == [0, 1, 2, 3]
