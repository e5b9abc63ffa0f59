"""Where sales come from and go to: change by product, customers won and lost,
reorders due, products bought together, and the demand to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import year_month
from salesmart.functions.numbers import MONEY
from salesmart.plans.analyses import completed
from salesmart.plans.star import Star
from salesmart.session import cut_lineage

ACTIVE_MONTHS = 3


def revenue_bridge(star: Star, year: int = 2024, prior_year: int = 2023) -> DataFrame:
    """Per product: what volume, price and assortment add to the change in revenue between two years.

    A product sold in both years changes by the units sold, at the old price,
    and by the price, on the new units. One sold in a single year changes the
    assortment. The three effects add up to the change.
    """
    sums = [F.coalesce(F.sum(F.when(F.year("sale_date") == y, F.col(c))), F.lit(0)).cast(kind).alias(f"{name}_{y}")
            for name, c, kind in (("units", "quantity", "bigint"), ("revenue", "amount", MONEY)) for y in (prior_year, year)]
    per_product = completed(star).where(F.year("sale_date").isin(prior_year, year)).groupBy("product_id").agg(*sums)
    units_0, units_1 = F.col(f"units_{prior_year}"), F.col(f"units_{year}")
    revenue_0, revenue_1 = F.col(f"revenue_{prior_year}").cast("double"), F.col(f"revenue_{year}").cast("double")
    both, price_0 = (units_0 > 0) & (units_1 > 0), F.try_divide(revenue_0, units_0)
    return per_product.join(star.products.select("product_id", "product_name", "category"), "product_id", "left").select(
        "product_id", "product_name", "category", *[c for c in per_product.columns if c != "product_id"],
        F.when(both, (units_1 - units_0) * price_0).otherwise(0.0).alias("volume_effect"),
        F.when(both, revenue_1 - units_1 * price_0).otherwise(0.0).alias("price_effect"),
        F.when(both, 0.0).otherwise(revenue_1 - revenue_0).alias("assortment_effect"))


def active_customer_base(star: Star) -> DataFrame:
    """Per month: revenue of twelve months, and customers active, joining and lapsing.

    A customer is active in the month of a purchase and the two after it. So
    each purchase month tells by its neighbours whether the customer joins
    with it and lapses after it; counting these needs one row per customer
    and purchase month, and the active ones are the running difference.
    """
    bought = completed(star).groupBy("customer_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("amount").alias("revenue"))
    own = Window.partitionBy("customer_id").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    bought = bought.select(
        "month", "revenue", F.add_months("month", ACTIVE_MONTHS).alias("gone"),
        (F.col("customer_id").isNotNull() & (before.isNull() | (before < F.add_months("month", -ACTIVE_MONTHS)))).alias("joins"),
        (F.col("customer_id").isNotNull() & (after.isNull() | (after > F.add_months("month", ACTIVE_MONTHS)))).alias("lapses"))
    events = bought.select(F.inline(F.array(
        F.struct("month", "revenue", "joins", F.lit(False).alias("lapses"), F.lit(True).alias("sold")),
        F.struct(F.col("gone").alias("month"), F.lit(None).cast(MONEY).alias("revenue"), F.lit(False).alias("joins"),
                 "lapses", F.lit(False).alias("sold")))))
    # From here on there is one row per month.
    monthly = cut_lineage(events.groupBy("month").agg(
        F.sum("revenue").alias("revenue"), F.count_if("joins").alias("joined"), F.count_if("lapses").alias("lapsed"),
        F.max("sold").alias("sold")))
    months = monthly.where("sold").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    in_order = Window.orderBy("month")
    joined, lapsed = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("joined", "lapsed"))
    return months.join(monthly, "month", "left").select(
        year_month("month").alias("year_month"),
        F.sum(F.coalesce("revenue", F.lit(0))).over(in_order.rowsBetween(-11, 0)).cast(MONEY).alias("revenue_12m"),
        F.sum(joined - lapsed).over(in_order).alias("active"), joined.alias("joined"), lapsed.alias("lapsed"),
    ).orderBy("year_month")


def reorder_due(star: Star) -> DataFrame:
    """Per customer with two purchase days or more: their usual gap, and how far they are beyond it.

    Sales are reduced to purchase days first, so a large customer weighs no
    more than the days of the calendar.
    """
    days = completed(star).where("customer_id IS NOT NULL").select("customer_id", "sale_date").distinct()
    gap = F.datediff("sale_date", F.lag("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date")))
    customers = cut_lineage(days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.max("sale_date").alias("last_purchase"),
        F.median("gap").alias("usual_gap")))
    today = customers.agg(F.max("last_purchase").alias("today"))
    return customers.where("purchase_days >= 2").crossJoin(F.broadcast(today)).select(
        "customer_id", "purchase_days", "last_purchase", "usual_gap",
        (F.datediff("today", "last_purchase") - F.col("usual_gap")).alias("days_overdue"))


def product_affinity(star: Star) -> DataFrame:
    """Per pair of products: the customers of each and of both, and how far that is beyond chance.

    A customer's basket holds each product once, so it is bounded by the
    catalogue, and pairs are counted before they are shuffled: each task
    sends one row per pair at most.
    """
    bought = completed(star).where("customer_id IS NOT NULL").select("customer_id", "product_id").distinct() \
        .join(star.products.select("product_id"), "product_id", "left_semi")
    baskets = bought.groupBy("customer_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
    # A product paired with itself counts its customers, and the pair of nulls counts all customers.
    pairs = F.flatten(F.transform("basket", lambda a, i: F.transform(
        F.slice("basket", i + 1, F.size("basket")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    everyone = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = cut_lineage(baskets.select(F.inline(F.concat(everyone, pairs))).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n")))
    single = counts.where("a = b")
    a = single.select(F.col("a").alias("product_a"), F.col("n").alias("customers_a"))
    b = single.select(F.col("b").alias("product_b"), F.col("n").alias("customers_b"))
    total = counts.where("a IS NULL").select(F.col("n").alias("customers"))
    both = counts.where("a < b").select(F.col("a").alias("product_a"), F.col("b").alias("product_b"),
                                        F.col("n").alias("customers_both"))
    chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return both.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "customers_a", "customers_b", "customers_both",
        (F.col("customers_both").cast("double") * F.col("customers") / chance).alias("lift"))


def demand_forecast(star: Star, first: str = "2024-10", months: int = 3) -> DataFrame:
    """Expected and actual units per product for ``months`` months from ``first``, from the sales before.

    All products together are expected to sell what they did in the same month
    a year earlier, times the growth since then over the months known in both
    years. Without that month their mean month is taken. A product gets the share it
    had in the last twelve months; one without sales then gets none.
    """
    start = F.to_date(F.lit(f"{first}-01"))
    # One row per product and month: bounded by the catalogue and the calendar.
    units = cut_lineage(
        completed(star).join(star.products.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id", F.trunc("sale_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))
    history = units.where(F.col("month") < start)
    monthly = history.groupBy("month").agg(F.sum("units").alias("all_units"))
    year_before = monthly.select(F.add_months("month", 12).alias("month"), F.col("all_units").alias("before"))
    growth = monthly.join(year_before, "month").agg(F.try_divide(F.sum("all_units"), F.sum("before")).alias("growth"))
    usual = monthly.agg(F.avg("all_units").alias("usual"))
    ahead = F.explode(F.array(*[F.add_months(start, i) for i in range(months)]))
    expected = star.spark.range(1).select(ahead.alias("month")).join(year_before, "month", "left") \
        .crossJoin(growth).crossJoin(usual).select("month", F.coalesce(
            F.col("before") * F.coalesce("growth", F.lit(1.0)), "usual", F.lit(0.0)).alias("expected"))

    recent = history.where(F.col("month") >= F.add_months(start, -12))
    own = recent.groupBy("product_id").agg(F.sum("units").alias("own"))
    share = own.crossJoin(recent.agg(F.sum("units").alias("whole"))).select(
        "product_id", F.try_divide("own", "whole").alias("share"))
    return star.products.select("product_id").crossJoin(expected) \
        .join(share, "product_id", "left").join(units, ["product_id", "month"], "left").select(
            "product_id", year_month("month").alias("year_month"),
            (F.col("expected") * F.coalesce("share", F.lit(0.0))).alias("forecast_units"),
            F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units"))
