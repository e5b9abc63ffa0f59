"""Further analyses of the same star: monthly attainment, shares, restatement,
RFM over time, estimates for very large inputs and display formatting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import year_month
from salesmart.functions.numbers import MONEY, pct_of, ratio
from salesmart.functions.labels import is_completed
from salesmart.operators.roles import for_roles
from salesmart.plans.analyses import completed, customer_activity, score_rfm
from salesmart.plans.measures import MEASURES, evaluate, evaluate_levels
from salesmart.plans.star import Star
from salesmart.session import cut_lineage, written

ZONE_YEARS = {"zone_year": ("zone", "year"), "zone": ("zone",), "total": ()}


def agent_monthly_attainment(star: Star) -> DataFrame:
    """Per agent and month: revenue, attainment of the monthly target, rank in the zone."""
    monthly = completed(star).groupBy("agent_id", year_month("sale_date").alias("year_month")).agg(
        F.sum("amount").alias("revenue"))
    a = monthly.join(star.agents.select("agent_id", "agent_name", "zone", "monthly_target"),
                     "agent_id")
    # Agents per zone and month are bounded by the fixed agent dimension.
    w = Window.partitionBy("zone", "year_month").orderBy(F.col("revenue").desc())
    return a.select(
        "agent_id", "year_month", "agent_name", "zone",
        F.col("revenue").cast(MONEY).alias("revenue"),
        ratio(F.col("revenue"), F.col("monthly_target")).alias("attainment"),
        F.rank().over(w).alias("zone_rank"),
    ).orderBy("agent_id", "year_month")


def category_monthly_share(star: Star) -> DataFrame:
    """Each category's share of the month's completed revenue (unknown products as null)."""
    cells = evaluate(star, ["revenue"], by=["year_month", "category"])
    # At most a handful of categories per month: a bounded window.
    month_total = F.sum("revenue").over(Window.partitionBy("year_month"))
    return cells.withColumn("share", ratio(F.col("revenue"), month_total)).orderBy("year_month", "category")


def top_products_by_zone(star: Star, k: int = 3) -> DataFrame:
    """The k products with the most completed revenue in each agent zone; ties kept."""
    pairs = completed(star).groupBy("agent_id", "product_id").agg(
        F.sum("amount").alias("revenue"), F.sum("quantity").alias("units"))
    pairs = pairs.join(star.agents.select("agent_id", "zone"), "agent_id") \
        .join(star.products.select("product_id", "product_name"), "product_id")
    per_zone = pairs.groupBy("zone", "product_id", "product_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    w = Window.partitionBy("zone").orderBy(F.col("revenue").desc())
    ranked = per_zone.select("zone", "product_id", "product_name",
                             F.col("revenue").cast(MONEY).alias("revenue"),
                             F.col("units").cast("bigint").alias("units"),
                             F.rank().over(w).alias("zone_rank"))
    return ranked.where(F.col("zone_rank") <= k).orderBy("zone", "zone_rank", "product_id")


def month_close_restatement(star: Star) -> DataFrame:
    """Revenue per month as known at the month's close versus now, and late sales.

    A version is the one seen at the close of month M when it was loaded
    before the close and the sale's next version (if any) was not; it is the
    current one when there is no next. Each version is tested only against the
    close of its own sale month, so one window over the versions of each sale
    tells all of this in a single pass. Of identical repeats only the last
    can be either, so they count once.
    """
    versions = Window.partitionBy("sale_id")
    following = F.lead("loaded_at").over(versions.orderBy("loaded_at"))
    place = F.row_number().over(versions.orderBy("loaded_at"))
    # The session time zone is UTC, so a date cast to timestamp is its first UTC instant.
    close = F.add_months(F.trunc("sale_date", "month"), 1).cast("timestamp")
    v = star.raw["sale_facts"].select(
        "amount", "loaded_at", year_month("sale_date").alias("year_month"), is_completed("status").alias("_completed"),
        close.alias("_close"), following.alias("_next"), F.min("loaded_at").over(versions).alias("_first"),
        (place == F.count(F.lit(1)).over(versions)).alias("_current"))
    seen = (F.col("loaded_at") < F.col("_close")) & (F.col("_next").isNull() | (F.col("_next") >= F.col("_close")))
    out = v.where(F.col("year_month").between(star.calendar_start[:7], star.calendar_end[:7])) \
        .groupBy("year_month").agg(
            F.sum(F.when(seen & F.col("_completed"), F.col("amount"))).alias("revenue_at_close"),
            F.sum(F.when(F.col("_current") & F.col("_completed"), F.col("amount"))).alias("revenue_now"),
            F.count_if(F.col("_current") & (F.col("_first") >= F.col("_close"))).alias("late_sales"),
            F.count_if("_current").alias("_sales"),
        ).where("_sales > 0")
    return out.select(
        "year_month",
        F.col("revenue_at_close").cast(MONEY).alias("revenue_at_close"),
        F.col("revenue_now").cast(MONEY).alias("revenue_now"),
        (F.coalesce("revenue_now", F.lit(0)) - F.coalesce("revenue_at_close", F.lit(0))).cast(MONEY).alias("difference"),
        F.col("late_sales").cast("bigint").alias("late_sales"),
    ).orderBy("year_month")


def approx_unique_customers_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (relative error about ``rsd``)."""
    s = completed(star).where(F.col("sale_date").between(
        F.to_date(F.lit(star.calendar_start)), F.to_date(F.lit(star.calendar_end))))
    return s.groupBy(year_month("sale_date").alias("year_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("unique_customers_estimate")
    ).orderBy("year_month")


def approx_value_quartile_cuts(star: Star, accuracy: int = 10000) -> DataFrame:
    """Estimated customer values at the quartile cuts of the value-descending order.

    Cut c targets position ceil(c*n/4) counted from the top, i.e. the c/4
    quantile of the negated values; ``percentile_approx`` keeps a bounded
    sketch per partition, so no task sees all customers.
    """
    activity = customer_activity(completed(star)).join(star.customers.select("customer_id"), "customer_id")
    values = activity.select(F.col("_value").alias("value"))
    q = values.agg(F.percentile_approx(-F.col("value"), [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "v")).select(
        (F.col("i") + 1).cast("int").alias("cut"), (-F.col("v")).cast(MONEY).alias("value_estimate")
    ).orderBy("cut")


def _months(first: str, last: str) -> list[str]:
    """The months 'yyyy-MM' from first to last."""
    count = [int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first, last)]
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(count[0], count[1] + 1)]


def _snapshot_activity(star: Star, months: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Per (snapshot, customer) activity and per snapshot anchor, at the ends of ``months``.

    Sales are reduced per customer and month and then added up month by month.
    Each running total holds for the snapshots until the customer's next month
    with sales, so every row of the result is made once.
    """
    ends = F.array(*[F.last_day(F.to_date(F.lit(m + "-01"))) for m in months])
    monthly = completed(star).groupBy("customer_id", F.last_day("sale_date").alias("_from")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"), F.max("sale_date").alias("last_purchase"))
    in_order = Window.partitionBy("customer_id").orderBy("_from")  # a customer has one row for each month
    totals = monthly.select(
        "customer_id", "last_purchase", "_from", F.lead("_from").over(in_order).alias("_until"),
        F.sum("_n").over(in_order).alias("frequency"), F.sum("_sum").over(in_order).alias("_value"))
    held = F.filter(ends, lambda e: (e >= F.col("_from")) & (F.col("_until").isNull() | (e < F.col("_until"))))
    # Kept, so that the sales are read once for both the customers and the anchors.
    activity = written(totals.withColumn("_end", F.explode(held)).select(
        F.date_format("_end", "yyyy-MM").alias("snapshot_month"), "customer_id", "frequency", "_value", "last_purchase"),
        "snapshot_activity")
    anchors = activity.groupBy("snapshot_month").agg(F.max("last_purchase").alias("anchor"))
    return activity.join(star.customers.select("customer_id"), "customer_id"), anchors


def rfm_snapshots(star: Star, months: Sequence[str]) -> DataFrame:
    """RFM scores of every customer as of the end of each of ``months``."""
    activity, anchors = _snapshot_activity(star, months)
    scored = score_rfm(activity, anchors, partition_by=("snapshot_month",))
    return scored.select("snapshot_month", "customer_id", "frequency", "value", "days_inactive",
                         "f", "m", "r", "rfm_segment")


def rfm_monthly_snapshots(star: Star, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """RFM scores of every customer as of each month end from ``first`` to ``last``."""
    return rfm_snapshots(star, _months(first, last)).orderBy("snapshot_month", "customer_id")


def rfm_segment_migration(star: Star, before: str = "2023-12", after: str = "2024-12") -> DataFrame:
    """Customers moving from each segment at ``before`` to each segment at ``after``."""
    snaps = rfm_snapshots(star, [before, after])
    a = snaps.where(F.col("snapshot_month") == after).select("customer_id", F.col("rfm_segment").alias("segment_to"))
    b = snaps.where(F.col("snapshot_month") == before).select("customer_id",
                                                             F.col("rfm_segment").alias("segment_from"))
    moved = a.join(b, "customer_id", "left")
    return moved.groupBy("segment_from", "segment_to").agg(F.count(F.lit(1)).cast("bigint").alias("customers")) \
        .orderBy("segment_from", "segment_to")


def _group_digits(whole: Column) -> Column:
    """Thousands separated by '.', as in Argentine notation."""
    return F.translate(F.format_number(F.abs(whole), 0), ",", ".")


def argentine_money(x: Column) -> Column:
    r = F.round(x.cast("decimal(38,2)"), 0)
    return F.when(r.isNotNull(), F.concat(F.when(r < 0, "-").otherwise(""), F.lit("$ "), _group_digits(r)))


def argentine_count(x: Column) -> Column:
    return F.when(x.isNotNull(), F.concat(F.when(x < 0, "-").otherwise(""), _group_digits(x)))


def argentine_percent(pct: Column) -> Column:
    """A percentage already rounded to one place: '38,4 %'."""
    text = F.translate(F.format_number(F.abs(pct), 1), ",.", ".,")
    return F.when(pct.isNotNull(), F.concat(F.when(pct < 0, "-").otherwise(""), text, F.lit(" %")))


def formatted_exec_kpis(star: Star) -> DataFrame:
    """Executive cards as display text: '$ 1.234.568', '1.234', '38,4 %'."""
    k = evaluate(star, ["revenue", "transactions", "avg_ticket", "gross_margin", "unique_customers"])
    avg_ticket = F.try_divide(F.col("revenue").cast("decimal(24,2)"),
                              F.col("transactions").cast("decimal(20,0)"))
    return k.select(
        argentine_money(F.col("revenue")).alias("revenue"),
        argentine_count(F.col("transactions")).alias("transactions"),
        argentine_money(avg_ticket).alias("avg_ticket"),
        argentine_percent(pct_of(F.col("gross_margin"), F.col("revenue"), 1)).alias("margin_ratio"),
        argentine_count(F.col("unique_customers")).alias("unique_customers"),
    )


def measure_evaluation(star: Star, measures: Sequence[str] = MEASURES,
                       levels: Mapping[str, Sequence[str]] = ZONE_YEARS,
                       filters: Mapping[str, Any] | None = None, roles: Sequence[str] | None = None,
                       known: Sequence[str] = ()) -> DataFrame:
    """Report measures at several levels of grouping, under slicers and as report roles see them.

    ``levels`` maps a label to the attributes that it groups by; none give the
    grand total. ``filters`` maps an attribute to a value, a list of values or
    a range ``{"low": .., "high": ..}``. ``roles`` limits the sales to what any
    of these roles sees. Dimensions in ``known`` drop sales with an unknown
    reference instead of giving them a blank group. Without options these are
    all 25 measures by agent zone and calendar year, with subtotals.
    """
    if roles is not None:
        star = star.with_sales(for_roles(star.sales, roles))
    df = evaluate_levels(star, list(measures), list(levels.items()), filters, known)
    if "year" in df.columns:
        df = df.withColumn("year", F.col("year").cast("int"))
    return df.orderBy("level", *dict.fromkeys(a for by in levels.values() for a in by))


def payment_mix(star: Star) -> DataFrame:
    """Completed revenue, transactions and revenue share per payment type.

    Labels that differ only in case or trailing spaces are one payment type,
    shown with its most frequent spelling (alphabetically first on ties).
    """
    s = completed(star).withColumn("_key", F.lower(F.rtrim("payment_type")))
    # One row per spelling, kept, so that the sales are read once.
    spellings = cut_lineage(s.groupBy("_key", "payment_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_revenue")))
    label = spellings.groupBy("_key").agg(
        F.min_by("payment_type", F.struct((-F.col("_n")).alias("n"), F.col("payment_type").alias("p")))
        .alias("label"))
    totals = spellings.groupBy("_key").agg(F.sum("_revenue").alias("revenue"), F.sum("_n").alias("transactions"))
    mix = totals.join(label, totals["_key"].eqNullSafe(label["_key"]), "left").drop(label["_key"])
    # One row per payment type: a handful of rows, so the share window is bounded.
    share = ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()))
    return mix.select(F.col("label").alias("payment_type"), F.col("revenue").cast(MONEY).alias("revenue"),
                      F.col("transactions").cast("bigint").alias("transactions"),
                      share.alias("revenue_share")).orderBy(F.col("revenue").desc_nulls_last(), "payment_type")


def load_latency_by_month(star: Star) -> DataFrame:
    """Per sale month: current sales, sales first exported after their sale day, and delay in days."""
    # Two values per sale, so versions are reduced before the shuffle.
    cur = star.raw["sale_facts"].where("sale_id IS NOT NULL").groupBy("sale_id").agg(
        F.min("loaded_at").alias("_first"), F.max_by("sale_date", "loaded_at").alias("sale_date"))
    delay = F.datediff(F.to_date("_first"), F.col("sale_date"))
    start, end = star.calendar_start[:7], star.calendar_end[:7]
    out = cur.groupBy(year_month("sale_date").alias("year_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.count_if(delay >= 1).cast("bigint").alias("late_sales"),
        F.avg(delay).cast("double").alias("avg_delay_days"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return out.where(F.col("year_month").between(start, end)).orderBy("year_month")


def weekday_revenue(star: Star) -> DataFrame:
    """Completed revenue, transactions and mean ticket per weekday (Monday 0) over the calendar."""
    df = evaluate(star, ["revenue", "transactions", "avg_ticket"], by=["weekday", "weekday_name"])
    return df.withColumn("weekday", F.col("weekday").cast("int")).orderBy("weekday")
