"""The six sales analyses and the load summary.

Every analysis reads completed current sales only. Aggregation happens
before any dimension join, so joins see one row per agent, product or
customer instead of one per sale line. Windows without a partition key run
only over bounded inputs (months, agents, products, at most six segments);
customer quartiles use the range-partitioned NTILE of
``salesmart.operators.quartiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import elapsed_months, in_range, month_name, year_month
from salesmart.functions.labels import COMPLETED
from salesmart.functions.numbers import pct_change, pct_of, round_int
from salesmart.operators.quartiles import ntile
from salesmart.plans.star import Star
from salesmart.session import cut_lineage

_WORK = "decimal(24,2)"


def mean_round(total, count, places: int = 0, as_type: str = "bigint"):
    """total / count rounded half up on decimals (null when count is 0)."""
    q = F.try_divide(total.cast(_WORK), F.when(count != 0, count).cast("decimal(20,0)"))
    return F.round(q, places).cast(as_type)


def completed(star: Star) -> DataFrame:
    return star.sales.where("is_completed")


# ---------------------------------------------------------------- monthly growth

def monthly_growth(star: Star, first: str | None = None, last: str | None = None,
                   partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Monthly revenue, transactions, buyers and ticket with MoM and YoY change.

    One row per month with completed sales in [first, last]. The comparison
    looks back 1 and 12 *output rows*, so a month without sales shifts it.
    ``partition_by`` runs the analysis per group (for example per role).
    """
    first = first or star.calendar_start
    last = last or star.calendar_end
    sales = completed(star).where(in_range("sale_date", first, last))
    months = sales.groupBy(*partition_by, year_month("sale_date").alias("year_month")).agg(
        F.sum("amount").alias("_revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("amount").alias("_amount_sum"),
        F.count("amount").alias("_amount_rows"),
    )
    # One row per month (and group): a bounded input per window partition.
    w = Window.partitionBy(*partition_by).orderBy("year_month")
    prev = F.lag("_revenue", 1).over(w)
    prev12 = F.lag("_revenue", 12).over(w)
    month = F.substring("year_month", 6, 2).cast("int")
    return months.select(
        *partition_by,
        "year_month",
        month_name(month).alias("month_name"),
        F.substring("year_month", 1, 4).cast("int").alias("year"),
        round_int("_revenue").alias("revenue"),
        F.col("transactions").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        mean_round(F.col("_amount_sum"), F.col("_amount_rows")).alias("avg_ticket"),
        round_int(prev).alias("prev_month_revenue"),
        pct_change("_revenue", prev).alias("mom_pct"),
        pct_change("_revenue", prev12).alias("yoy_pct"),
    ).orderBy(*partition_by, "year_month")


# ---------------------------------------------------------------- agent ranking

def agent_ranking(star: Star) -> DataFrame:
    """Per agent: revenue, mean over months with sales, attainment and three ranks.

    Revenue and the monthly mean are rounded before ranking and dividing, so
    equal rounded revenues tie. The attainment rank is dense on the ratio
    rounded to 4 places, null ratios last sharing one rank.
    """
    monthly = completed(star).groupBy("agent_id", year_month("sale_date").alias("ym")).agg(
        F.sum("amount").alias("month_revenue")
    )
    per_agent = monthly.groupBy("agent_id").agg(
        F.sum("month_revenue").alias("_sum"),
        F.sum("month_revenue").alias("_msum"),
        F.count("month_revenue").alias("_months"),
    )
    a = per_agent.join(star.agents, "agent_id")
    a = a.select(
        "agent_id", F.col("agent_name").alias("agent"), "zone", "manager", "monthly_target",
        round_int("_sum").alias("revenue"),
        mean_round(F.col("_msum"), F.col("_months")).alias("avg_monthly_revenue"),
    )
    target = F.when(F.col("monthly_target") != 0, F.col("monthly_target"))
    ratio4 = F.round(F.try_divide(F.col("avg_monthly_revenue").cast("decimal(20,0)"), target), 4)
    # Agents are a fixed, small dimension: global windows over them are bounded.
    return a.select(
        "agent", "zone", "manager",
        "revenue", "avg_monthly_revenue",
        F.col("monthly_target").cast("decimal(12,2)"),
        pct_of(F.col("avg_monthly_revenue"), target, 1).alias("attainment_pct"),
        F.rank().over(Window.orderBy(F.col("revenue").desc())).alias("overall_rank"),
        F.rank().over(Window.partitionBy("zone").orderBy(F.col("revenue").desc())).alias("zone_rank"),
        F.dense_rank().over(Window.orderBy(ratio4.desc_nulls_last())).alias("attainment_rank"),
    ).orderBy("overall_rank", "agent")


# ---------------------------------------------------------------- top products

def product_totals(star: Star) -> DataFrame:
    """Completed revenue, units, cost and buyers per known product.

    Cost is quantity x the product's current unit cost; since the cost is
    constant per product it equals unit_cost x units, so the fact is reduced
    to one row per product before the join.
    """
    per_product = completed(star).groupBy("product_id").agg(
        F.sum("amount").alias("revenue_raw"),
        F.sum("quantity").alias("units"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    p = per_product.join(star.products, "product_id")
    return p.withColumn("cost", F.col("unit_cost") * F.col("units").cast("decimal(20,0)"))


def top_products(star: Star, k: int = 3) -> DataFrame:
    """The k best products of each category by completed revenue; ties at the cut stay."""
    p = product_totals(star)
    revenue = F.col("revenue_raw")
    margin = F.when(F.col("cost").isNotNull() & (revenue != 0),
                    pct_of(revenue.cast(_WORK) - F.col("cost").cast(_WORK), revenue, 1))
    # Products are a fixed dimension (one row each here), so these windows are bounded.
    share = pct_of(revenue, F.sum(revenue).over(Window.partitionBy()), 2)
    rank = F.rank().over(Window.partitionBy("category").orderBy(revenue.desc()))
    ranked = p.select(
        "category", "product_id", F.col("product_name").alias("product"), "subcategory",
        round_int(revenue).alias("revenue"),
        F.col("units").cast("bigint"),
        margin.alias("margin_pct"),
        share.alias("share_pct"),
        F.col("unique_customers").cast("bigint"),
        rank.alias("category_rank"),
    )
    return ranked.where(F.col("category_rank") <= k).orderBy("category", "category_rank", "product_id")


# ---------------------------------------------------------------- RFM

SEGMENT_RULES = [
    # (label, rule); the first matching rule wins.
    ("Champions", "r = 1 AND f = 1 AND m = 1"),
    ("Leales de Alto Valor", "m <= 2 AND r <= 2"),
    ("Nuevos Prometedores", "r = 1 AND f >= 3"),
    ("En Riesgo", "f >= 3 AND r >= 3"),
    ("Perdidos", "r = 4"),
]
OTHER_SEGMENT = "Potenciales"


def rfm_segment() -> F.Column:
    expr = None
    for label, rule in SEGMENT_RULES:
        expr = (F.when(F.expr(rule), label) if expr is None else expr.when(F.expr(rule), label))
    return expr.otherwise(OTHER_SEGMENT)


def customer_activity(sales: DataFrame) -> DataFrame:
    """Per customer id (null included): rows, value, mean ticket, last purchase."""
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("_value"),
        F.count("amount").alias("_amount_rows"),
        F.max("sale_date").alias("last_purchase"),
    )


def score_rfm(activity: DataFrame, anchor: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Recency, frequency and value quartiles and the segment of each customer.

    ``activity`` has one row per customer (and group); ``anchor`` one row per
    group with column ``anchor``. Quartile 1 is best; ties break on
    customer_id ascending. Only the key and the three measures go through
    the quartile steps, which write their rows; other columns are joined later.
    """
    scored = activity.join(F.broadcast(anchor), list(partition_by)) if partition_by else \
        activity.crossJoin(F.broadcast(anchor))
    scored = scored.select(
        *partition_by, "customer_id", F.col("frequency").cast("bigint").alias("frequency"), round_int("_value").alias("value"),
        F.datediff("anchor", "last_purchase").cast("int").alias("days_inactive"))
    cid = F.col("customer_id").asc()
    scored = ntile(scored, 4, [F.col("frequency").desc(), cid], "f", partition_by)
    scored = ntile(scored, 4, [F.col("value").desc(), cid], "m", partition_by)
    scored = ntile(scored, 4, [F.col("days_inactive").asc(), cid], "r", partition_by)
    return scored.withColumn("rfm_segment", rfm_segment())


def rfm_customers(star: Star) -> DataFrame:
    """RFM scores of every buying customer.

    Recency runs to the latest completed sale date in the data (the anchor),
    not to today. Sales of unknown or null customers count for the anchor
    but give no row.
    """
    # Kept, so that the sales are read once for both the customers and the anchor.
    activity = cut_lineage(customer_activity(completed(star)))
    anchor = activity.agg(F.max("last_purchase").alias("anchor"))
    scored = score_rfm(activity.join(star.customers.select("customer_id"), "customer_id"), anchor)
    details = activity.select("customer_id", "last_purchase", mean_round(F.col("_value"), F.col("_amount_rows")).alias("avg_ticket"))
    return scored.join(details, "customer_id").join(star.customers, "customer_id").select(
        "customer_id", F.col("customer_name").alias("name"), "segment", "region",
        "frequency", "value", "avg_ticket", "last_purchase", "days_inactive",
        "f", "m", "r", "rfm_segment",
    )


def rfm_segments(star: Star, customers: DataFrame | None = None) -> DataFrame:
    """Size, means and revenue share of each RFM segment (at most six rows)."""
    c = customers if customers is not None else rfm_customers(star)
    seg = c.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("value").alias("segment_value"),
        F.sum("frequency").alias("_freq"),
        F.sum("days_inactive").alias("_days"),
    )
    n = F.col("customers")
    return seg.select(
        "rfm_segment",
        F.col("customers").cast("bigint"),
        mean_round(F.col("segment_value"), n).alias("avg_value"),
        mean_round(F.col("_freq"), n, 1, "double").alias("avg_frequency"),
        mean_round(F.col("_days"), n).alias("avg_days_inactive"),
        F.col("segment_value").cast("bigint"),
        pct_of(F.col("segment_value"), F.sum("segment_value").over(Window.partitionBy()), 2)
        .alias("revenue_share_pct"),
    ).orderBy(F.col("segment_value").desc(), "rfm_segment")


# ---------------------------------------------------------------- year to date

def ytd_comparison(star: Star, year: int = 2024, prior_year: int = 2023) -> DataFrame:
    """Monthly and cumulative revenue of ``year`` next to ``prior_year``.

    Prior columns are null when the prior year has no sales in that month,
    prior YTD included, even if earlier prior-year months exist.
    """
    sales = completed(star).withColumns({"y": F.year("sale_date"), "m": F.month("sale_date")})
    monthly = sales.where(F.col("y").isin(year, prior_year)).groupBy("y", "m").agg(
        F.sum("amount").alias("rev")
    )
    # At most 24 rows: the running sum per year is bounded.
    running = Window.partitionBy("y").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    monthly = monthly.withColumn("ytd", F.sum("rev").over(running))
    cur = monthly.where(F.col("y") == year).select("m", F.col("rev").alias("cur"), F.col("ytd").alias("cur_ytd"))
    pri = monthly.where(F.col("y") == prior_year).select("m", F.col("rev").alias("pri"), F.col("ytd").alias("pri_ytd"))
    j = cur.join(pri, "m", "left")
    return j.select(
        F.col("m").cast("int").alias("month"),
        round_int("cur").alias("revenue_current"),
        round_int("pri").alias("revenue_prior"),
        pct_change("cur", "pri").alias("month_growth_pct"),
        round_int("cur_ytd").alias("ytd_current"),
        round_int("pri_ytd").alias("ytd_prior"),
        pct_change("cur_ytd", "pri_ytd").alias("ytd_growth_pct"),
    ).orderBy("month")


# ---------------------------------------------------------------- cohorts

def cohort_cells(star: Star) -> DataFrame:
    """Active customers per first-purchase cohort and elapsed month.

    Sales are first reduced to distinct (customer, day) pairs, so a customer
    holding a large share of all rows contributes at most one row per day to
    the join with its first purchase.
    """
    days = completed(star).where(F.col("customer_id").isNotNull()) \
        .select("customer_id", "sale_date").distinct()
    first = days.groupBy("customer_id").agg(F.min("sale_date").alias("first"))
    first = first.withColumn("cohort", year_month("first"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = days.join(first, "customer_id").select(
        "customer_id", "cohort", elapsed_months("first", "sale_date").alias("month_offset")
    )
    cells = activity.groupBy("cohort", "month_offset").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )
    cells = cells.join(F.broadcast(sizes), "cohort")
    return cells.select(
        "cohort",
        F.col("cohort_size").cast("bigint"),
        "month_offset",
        F.col("active_customers").cast("bigint"),
        pct_of(F.col("active_customers"), F.col("cohort_size"), 1).alias("retention_pct"),
    )


def cohort_retention(star: Star, first: str = "2023-01", last: str = "2023-09",
                     months: int = 12) -> DataFrame:
    """Retention of cohorts ``first``..``last`` over offsets 0..months-1."""
    cells = cohort_cells(star)
    return cells.where(F.col("cohort").between(first, last)
                       & F.col("month_offset").between(0, months - 1)) \
        .orderBy("cohort", "month_offset")


def cohort_retention_full(star: Star) -> DataFrame:
    """Retention of every cohort at every elapsed month with buyers."""
    return cohort_cells(star).select(
        "cohort", "month_offset", "cohort_size", "active_customers", "retention_pct"
    ).orderBy("cohort", "month_offset")


# ---------------------------------------------------------------- load summary

def sales_summary(star: Star, cutoff: str = "2024-01-01") -> DataFrame:
    """Completed revenue, rows, mean ticket and revenue before / from ``cutoff``.

    Completed here means the status is exactly the completed label, byte for
    byte, as in the export's own summary.
    """
    s = star.sales.where(F.col("status") == COMPLETED)
    before = F.col("sale_date") < F.to_date(F.lit(cutoff))
    agg = s.agg(
        F.sum("amount").alias("_rev"),
        F.count(F.lit(1)).alias("transactions"),
        F.count("amount").alias("_n"),
        F.sum(F.when(before, F.col("amount"))).alias("_before"),
        F.sum(F.when(~before, F.col("amount"))).alias("_from"),
    )
    return agg.select(
        round_int("_rev").alias("revenue"),
        F.col("transactions").cast("bigint"),
        mean_round(F.col("_rev"), F.col("_n")).alias("avg_ticket"),
        round_int("_before").alias("revenue_before"),
        round_int("_from").alias("revenue_from"),
    )
