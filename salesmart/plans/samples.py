"""Sample-table building blocks applied to the delivered tables.

These re-aim the sales generator's table operations as Spark operators:
draw weights from attributes, weighted draws with replacement, labels from
fixed or per-group distributions, and price and date jitter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import sampling
from salesmart.plans.star import Star

# Customer draw weight by segment (largest accounts drawn most often).
SEGMENT_FACTORS = {"Corporativo": 4.5, "Pyme": 2.0, "Particular": 1.0}

SEED = 42


def segment_weights(star: Star) -> DataFrame:
    """Each customer's draw weight from its segment, scaled to sum to one."""
    c = star.customers.select("customer_id", "segment")
    return sampling.mapped_weight(c, "segment", SEGMENT_FACTORS).orderBy("customer_id")


def weighted_sale_sample(star: Star, n: int | None = None, seed: int = SEED) -> DataFrame:
    """Draw customers with replacement in proportion to their segment weight.

    Without ``n`` it draws as many customers as the table holds.
    """
    weighted = segment_weights(star)
    draws = n if n is not None else star.customers.count()
    return sampling.weighted_sample(weighted, "customer_id", "weight", draws, seed, columns=["segment"]) \
        .orderBy("draw_id")


def payment_shares(star: Star) -> dict[str, float]:
    """Each payment type's share of the current sales; spellings count as one, by the most frequent."""
    named = star.sales.where("payment_type IS NOT NULL").groupBy(F.lower(F.rtrim("payment_type")).alias("kind"))
    counts = named.agg(F.mode("payment_type", True).alias("label"), F.count(F.lit(1)).alias("n"))
    rows = counts.orderBy("kind").collect()  # a few labels
    return {r["label"]: r["n"] / sum(x["n"] for x in rows) for r in rows}


def segment_mix(star: Star) -> dict[str, dict[str, float]]:
    """The number of customers of each segment by region."""
    known = star.customers.where("region IS NOT NULL AND segment IS NOT NULL")
    mix: dict[str, dict[str, float]] = {}
    # Regions and segments are a few labels each.
    for r in known.groupBy("region", "segment").count().orderBy("region", "segment").collect():
        mix.setdefault(r["region"], {})[r["segment"]] = float(r["count"])
    return mix


def weighted_label(star: Star, seed: int = SEED) -> DataFrame:
    """Each current sale with a payment type drawn in the shares of all current sales."""
    s = star.sales.select("sale_id", "payment_type")
    return sampling.assign_label(s, "sale_id", payment_shares(star), seed, "drawn_payment_type")


def conditional_label(star: Star, seed: int = SEED) -> DataFrame:
    """Each customer with a segment drawn from its region's segment mix."""
    c = star.customers.select("customer_id", "region", "segment")
    return sampling.assign_label_by_group(c, "customer_id", "region", segment_mix(star), seed, "drawn_segment")


def uniform_jitter(star: Star, seed: int = SEED, base_date: str = "2019-01-01", days: int = 1460) -> DataFrame:
    """Each product's list price times a factor in [0.95, 1.05), and a date shifted 0..days."""
    p = star.products.select("product_id", "list_price")
    factor = F.lit(0.95) + sampling.uniform(seed, "price", "product_id") * F.lit(0.10)
    offset = sampling.day_offset("product_id", days, seed)
    return p.select(
        "product_id", "list_price",
        factor.alias("price_factor"),
        F.round(F.col("list_price").cast("double") * factor, 2).alias("jittered_price"),
        offset.alias("offset_days"),
        F.date_add(F.to_date(F.lit(base_date)), offset).alias("jittered_date"),
    ).orderBy("product_id")
