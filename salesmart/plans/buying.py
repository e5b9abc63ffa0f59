"""How customers buy over time: prices paid before, spells and pauses, returns,
the order in which they take up product groups, and buyers over any period.

A large customer may hold a good part of all sales. Sales are therefore
reduced to one row per customer and day (and product, where it matters) before
anything is ordered within a customer, so such a customer weighs no more than
the days of the calendar.
"""

from __future__ import annotations

import os

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import year_month
from salesmart.functions.numbers import MONEY
from salesmart.plans.analyses import completed
from salesmart.plans.star import Star
from salesmart.session import cut_lineage

LONGEST_PAUSE = 30
SKETCH_BITS = 14


def last_price_paid(star: Star) -> DataFrame:
    """Every completed sale with what its customer last paid for the product on an earlier day.

    The price in force is looked up per customer, product and day, where each
    day knows the last one before it that has a price. Of several sales on
    that day the one with the greatest id counts.
    """
    keys = ["customer_id", "product_id", "sale_date"]
    # Kept, so that the sales are read once for both sides of the join.
    sales = cut_lineage(completed(star).where("customer_id IS NOT NULL AND product_id IS NOT NULL").select(
        "sale_id", *keys, "unit_price"))
    paid = F.when(F.col("unit_price").isNotNull(), F.struct("sale_id", "sale_date", "unit_price"))
    earlier = Window.partitionBy("customer_id", "product_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, -1)
    days = sales.groupBy(*keys).agg(F.max(paid).alias("paid")).select(
        *keys, F.last("paid", ignorenulls=True).over(earlier).alias("previous"))
    previous = F.col("previous.unit_price")
    return sales.join(days, keys).select(
        "sale_id", *keys, "unit_price", F.col("previous.sale_id").alias("previous_sale_id"),
        F.col("previous.sale_date").alias("previous_date"), previous.alias("previous_price"),
        (F.try_divide(F.col("unit_price").cast("double"), previous.cast("double")) - 1).alias("price_change"))


def buying_spells(star: Star, longest_pause: int = LONGEST_PAUSE) -> DataFrame:
    """Runs of purchase days of a customer, each at most ``longest_pause`` days after the one before."""
    days = completed(star).where("customer_id IS NOT NULL").groupBy("customer_id", "sale_date").agg(
        F.sum("amount").alias("revenue"))
    in_order = Window.partitionBy("customer_id").orderBy("sale_date")
    pause = F.datediff("sale_date", F.lag("sale_date").over(in_order))
    days = days.withColumn("pause", pause).withColumn(
        "spell", (1 + F.count_if(F.col("pause") > longest_pause).over(in_order)).cast("int"))
    return days.groupBy("customer_id", "spell").agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"),
        F.count(F.lit(1)).alias("purchase_days"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.max(F.when(F.col("pause") > longest_pause, F.col("pause"))).alias("pause_days"))


def time_to_next_purchase(star: Star) -> DataFrame:
    """Per segment and number of days: the share of purchases followed by another within so many days.

    A purchase that wasn't followed yet counts as long as it has been watched,
    up to the latest sale of all, so recent purchases don't make customers
    look slower than they are (the product-limit estimate).
    """
    days = completed(star).where("customer_id IS NOT NULL").select("customer_id", "sale_date").distinct()
    following = F.lead("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    cases = days.select("customer_id", "sale_date", following.alias("following")).select(
        "customer_id", F.datediff("following", "sale_date").alias("days"),
        F.when(F.col("following").isNull(), F.col("sale_date")).alias("open_since"))
    # At most one row for each segment and day of the calendar, twice.
    counts = cases.join(star.customers.select("customer_id", "segment"), "customer_id", "left").groupBy(
        "segment", "days", "open_since").agg(F.count(F.lit(1)).alias("cases"))
    today = F.max("open_since").over(Window.partitionBy())
    lasted = counts.select("segment", F.coalesce("days", F.datediff(today, "open_since")).alias("days"), "cases",
                           F.when(F.col("open_since").isNull(), F.col("cases")).otherwise(0).alias("returned"))
    lasted = lasted.groupBy("segment", "days").agg(F.sum("cases").alias("cases"), F.sum("returned").alias("returned"))
    at_risk = F.sum("cases").over(Window.partitionBy("segment").orderBy(F.col("days").desc()))
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("segment").orderBy("days"))
    return lasted.withColumn("at_risk", at_risk).where("returned > 0").select(
        "segment", "days", "at_risk", "returned", (1 - stayed).alias("share_returned"))


def purchase_sequences(star: Star, percent: int = 5) -> DataFrame:
    """Orders in which at least ``percent`` hundredths of the customers first bought product groups.

    A customer is the sequence of the days on which they took up groups, so
    it is bounded by the catalogue; frequent subsequences are then mined.
    """
    group = F.concat_ws("/", "category", "subcategory").alias("group")
    starts = completed(star).where("customer_id IS NOT NULL").join(star.products.select("product_id", group), "product_id") \
        .groupBy("customer_id", "group").agg(F.min("sale_date").alias("day"))
    days = starts.groupBy("customer_id", "day").agg(F.collect_list("group").alias("groups"))
    histories = cut_lineage(days.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "groups"))).alias("days")).select(F.col("days.groups").alias("sequence")))
    customers = histories.count()
    # The miner rounds the smallest count up from a fraction; the exact limit is applied after it.
    miner = PrefixSpan(minSupport=max(0.0, (percent / 100) * (1 - 1e-9)), maxPatternLength=max(
        1, star.products.select(group).distinct().count()))
    found = miner.findFrequentSequentialPatterns(histories)
    return found.where((F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1)
                       & (100 * F.col("freq") >= percent * customers)).select(
        F.concat_ws(" > ", F.flatten("sequence")).alias("sequence"), F.size("sequence").alias("length"),
        F.col("freq").alias("customers"), (F.col("freq") / customers).alias("share"))


def keep_monthly_buyers(star: Star, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Write a summary of each month's buyers below ``path``, and return them all (year_month, buyers).

    A summary is a sketch of a few kilobytes, null without sales. Only those of
    the calendar's months from ``first`` to ``last`` ('yyyy-MM') are replaced.
    """
    months = star.calendar.select("year_month").distinct().where(
        F.col("year_month").between(first or star.calendar_start[:7], last or star.calendar_end[:7]))
    buyers = completed(star).where("customer_id IS NOT NULL").groupBy(year_month("sale_date").alias("year_month")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers"))
    months.join(buyers, "year_month", "left").write.partitionBy("year_month").option(
        "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return star.spark.read.schema("buyers binary, year_month string").parquet(path)


def buyers_any_period(star: Star, root: str) -> DataFrame:
    """Estimated distinct buyers for every span of calendar months, from the kept summaries alone."""
    summaries = keep_monthly_buyers(star, os.path.join(root, "monthly_buyers"))
    months = star.calendar.select("year_month").distinct()
    spans = months.select(F.col("year_month").alias("first_month")).join(
        months.select(F.col("year_month").alias("last_month")), F.col("first_month") <= F.col("last_month"))
    buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers"))
    return spans.join(summaries, F.col("year_month").between(F.col("first_month"), F.col("last_month")), "left").groupBy(
        "first_month", "last_month").agg(F.coalesce(buyers, F.lit(0)).cast("double").alias("unique_customers_estimate"))
