"""Estimates from the sales history: reaction to prices, unusual months of an
agent, and what a month will have brought in once its sales have settled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import year_month
from salesmart.functions.labels import PENDING, is_completed, matches
from salesmart.functions.numbers import MONEY
from salesmart.plans.analyses import completed
from salesmart.plans.star import Star
from salesmart.session import cut_lineage

FEWEST_MONTHS = 3
UNUSUAL = 5
SETTLED_AFTER = 2


def _in_calendar(star: Star):
    return F.col("sale_date").between(F.to_date(F.lit(star.calendar_start)), F.to_date(F.lit(star.calendar_end)))


def price_elasticity(star: Star) -> DataFrame:
    """Per product: the slope of its share of all units against its price, both as logarithms, over months.

    The price is the one before volume discounts, and the share takes the
    season out. A slope of -2 means that 1% on the price costs 2% of the
    units; ``std_error`` says how far that may be off.
    """
    quantity, discount = F.col("quantity").cast("double"), F.col("discount").cast("double")
    months = completed(star).where(
        _in_calendar(star) & (F.col("quantity") > 0) & (F.col("unit_price") > 0) & (F.col("discount") < 1)
        & F.col("product_id").isNotNull()).groupBy("product_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("quantity").alias("units"),
        F.sum(quantity * F.col("unit_price").cast("double") / (1 - discount)).alias("list_value"))
    # One row per product and month from here on.
    share = F.col("units") / F.sum("units").over(Window.partitionBy("month"))
    months = months.select("product_id", F.log(F.col("list_value") / F.col("units")).alias("x"), F.log(share).alias("y"))
    fits = months.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"), (F.max("x") - F.min("x")).alias("spread"), F.regr_slope("y", "x").alias("slope"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    # Equal prices differ by rounding in the last places only.
    varied = F.col("spread") > 1e-12
    left = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return fits.where(F.col("months") >= FEWEST_MONTHS).select(
        "product_id", "months", F.when(varied, F.col("slope")).alias("elasticity"),
        F.when(varied, F.sqrt(left / (F.col("months") - 2) / F.col("sxx"))).alias("std_error"))


def unusual_agent_months(star: Star, limit: float = UNUSUAL) -> DataFrame:
    """Every agent's months with the revenue to expect from season and usual share, and how far they are off.

    Medians set what is usual and how much shares vary, so an odd month
    doesn't hide itself.
    """
    month = F.trunc("sale_date", "month").alias("month")
    agents = star.agents.select("agent_id")
    # One row per agent and month: bounded by the agents and the calendar.
    sold = cut_lineage(completed(star).where(_in_calendar(star)).join(agents, "agent_id", "left_semi").groupBy(
        "agent_id", month).agg(F.sum("amount").alias("revenue")))
    totals = sold.groupBy("month").agg(F.sum("revenue").alias("total")).where("total > 0")
    own = Window.partitionBy("agent_id")
    total = F.col("total").cast("double")
    cells = agents.crossJoin(totals).join(sold, ["agent_id", "month"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY)).withColumn("share", F.col("revenue").cast("double") / total)
    cells = cells.withColumn("usual", F.median("share").over(own))
    cells = cells.withColumn("spread", F.median(F.abs(F.col("share") - F.col("usual"))).over(own))
    score = F.try_divide(F.col("share") - F.col("usual"), F.col("spread"))
    return cells.select("agent_id", year_month("month").alias("year_month"), "revenue",
                        (F.col("usual") * total).alias("expected_revenue"), score.alias("score"),
                        F.coalesce(F.abs(score) > limit, F.lit(False)).alias("unusual"))


def month_close_estimate(star: Star, first: str = "2024-01", last: str = "2024-12") -> DataFrame:
    """Per month: its revenue as known at its close, as estimated then, and as it is now.

    Earlier months tell what becomes of sales from a month's close until
    ``SETTLED_AFTER`` months later: how much of the completed revenue stays,
    how much of the pending is completed, and how much comes on top from late
    sales. These three shares, from months settled by the close in question,
    are applied to what is known at it. Without such a month the known revenue is the estimate.
    """
    versions = star.raw["sale_facts"].select(
        "sale_id", F.trunc("sale_date", "month").alias("month"), "loaded_at", F.coalesce("amount", F.lit(0)).alias("amount"),
        is_completed("status").alias("done"), matches("status", PENDING).alias("open"))

    def current_at(months_after: int):
        """Whether a version is its sale's current one so many months after the close of its month."""
        moment = F.add_months("month", 1 + months_after).cast("timestamp")
        return (F.col("loaded_at") < moment) & (F.col("next").isNull() | (F.col("next") >= moment))

    of_sale = Window.partitionBy("sale_id")
    versions = versions.withColumn("next", F.lead("loaded_at").over(of_sale.orderBy("loaded_at")))
    versions = versions.withColumns({"at_close": current_at(0), "settled": current_at(SETTLED_AFTER) & F.col("done"),
                                     "final": F.col("next").isNull() & F.col("done")})
    versions = versions.withColumns({
        "was_done": F.max(F.col("at_close") & F.col("done")).over(of_sale),
        "was_open": F.max(F.col("at_close") & F.col("open")).over(of_sale)})

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast(MONEY)

    # One row per month of the calendar from here on.
    at_close, settled = F.col("at_close"), F.col("settled")
    monthly = cut_lineage(versions.groupBy("month").agg(
        total(at_close & F.col("done")).alias("known"), total(at_close & F.col("open")).alias("pending"),
        total(settled & F.col("was_done")).alias("stayed"), total(settled & F.col("was_open")).alias("came_in"),
        total(settled & ~F.col("was_done") & ~F.col("was_open")).alias("late"), total(F.col("final")).alias("final")))
    months = star.spark.sql(f"SELECT explode(sequence(DATE '{first}-01', DATE '{last}-01', INTERVAL 1 MONTH)) AS month")
    past = monthly.select(F.col("month").alias("past"), *[F.col(c).cast("double").alias(f"past_{c}") for c in (
        "known", "pending", "stayed", "came_in", "late")])
    shares = months.join(past, F.col("past") <= F.add_months("month", -SETTLED_AFTER)).groupBy("month").agg(
        F.try_divide(F.sum("past_stayed") + F.sum("past_late"), F.sum("past_known")).alias("of_known"),
        F.try_divide(F.sum("past_came_in"), F.sum("past_pending")).alias("of_pending"))
    known, pending = (F.coalesce(c, F.lit(0)).cast("double") for c in ("known", "pending"))
    estimate = known * F.coalesce("of_known", F.lit(1.0)) + pending * F.coalesce("of_pending", F.lit(0.0))
    return months.join(monthly, "month", "left").join(shares, "month", "left").select(
        year_month("month").alias("year_month"), F.coalesce("known", F.lit(0)).cast(MONEY).alias("known_revenue"),
        F.greatest(estimate, F.lit(0.0)).alias("estimated_revenue"),
        F.coalesce("final", F.lit(0)).cast(MONEY).alias("final_revenue"))
