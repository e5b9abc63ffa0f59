"""The relational steps the analyses are built from, each as a small query.

Every function reads the star and shows one step on the real tables with
Spark's built-ins: projections and filters, joins, aggregations, windows,
sorts and top-k, and scalar date, number and text functions. Rows come from
current sales; "completed" means the completed status ignoring case and
trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import elapsed_months, month_name, weekday_name, year_month
from salesmart.functions.numbers import MONEY, pct_change, ratio, round_int
from salesmart.operators.quartiles import ntile
from salesmart.operators.ranking import top_ranked
from salesmart.plans.analyses import completed
from salesmart.plans.extras import argentine_money
from salesmart.plans.star import Star
from salesmart.session import cut_lineage

# Over how many tasks a join deals the sales of one customer.
CUSTOMER_PARTS = 16


def join_customers(sales: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    """``sales`` joined to ``customers``, which have one row per ``customer_id``.

    One customer can hold a large part of all sales, so each customer's are
    dealt over several tasks. For that the customers are repeated, which Spark's
    size estimate leaves out; the hint keeps it from collecting them all to broadcast them.
    """
    parts = customers.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1))))
    dealt = sales.withColumn("_part", F.pmod(F.hash("sale_id"), F.lit(CUSTOMER_PARTS)))
    return dealt.join(parts.hint("merge"), ["customer_id", "_part"], how).drop("_part")


def _money(c) -> F.Column:
    return c.cast(MONEY)


# ---------------------------------------------------------------- projections and filters

def project_computed(star: Star) -> DataFrame:
    """Each current sale with computed columns: month key, line value and a completed flag."""
    return star.sales.select(
        "sale_id", "sale_date", year_month("sale_date").alias("year_month"),
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast(MONEY).alias("line_value"),
        "amount", F.col("is_completed").alias("completed"))


def filter_status(star: Star) -> DataFrame:
    """Current sales that are completed."""
    return completed(star).select("sale_id", "sale_date", "amount")


def filter_range(star: Star) -> DataFrame:
    """Current sales with quantity 5..19 in months 2024-01..2024-06 (inclusive ranges)."""
    return star.sales.where(F.col("quantity").between(5, 19)
                            & year_month("sale_date").between("2024-01", "2024-06")) \
        .select("sale_id", "quantity", "sale_date")


def filter_boolean(star: Star) -> DataFrame:
    """Completed sales above 100,000, or any sale stored with zone Sur or Oeste."""
    return star.sales.where((F.col("is_completed") & (F.col("amount") > 100000))
                            | F.col("zone").isin("Sur", "Oeste")).select("sale_id", "zone", "amount", "status")


def cte_reuse(star: Star) -> DataFrame:
    """Months whose completed revenue beats the mean month: the monthly table is read twice."""
    months = completed(star).groupBy(year_month("sale_date").alias("year_month")).agg(F.sum("amount").alias("revenue"))
    mean = months.agg(F.avg("revenue").alias("mean_revenue"))
    return months.crossJoin(F.broadcast(mean)).where(F.col("revenue") > F.col("mean_revenue")) \
        .select("year_month", _money(F.col("revenue")).alias("revenue"))


def scalar_subquery(star: Star) -> DataFrame:
    """Each buyer's last purchase and days since, against the latest completed sale date of all."""
    # One row per customer, kept, so that the sales are read once; those without a customer count for the latest date.
    last = cut_lineage(completed(star).groupBy("customer_id").agg(F.max("sale_date").alias("last_purchase")))
    anchor = last.agg(F.max("last_purchase").alias("anchor"))
    return last.where("customer_id IS NOT NULL").crossJoin(F.broadcast(anchor)).select(
        "customer_id", "last_purchase", F.datediff("anchor", "last_purchase").alias("days_inactive"))


def slicer_filter(star: Star) -> DataFrame:
    """Completed sales passing the slicers year 2024, quarter 4, category Insumos, agent zone Sur or Oeste."""
    p = star.products.where(F.col("category") == "Insumos").select("product_id")
    a = star.agents.where(F.col("zone").isin("Sur", "Oeste")).select("agent_id")
    s = completed(star).where((F.year("sale_date") == 2024) & (F.quarter("sale_date") == 4))
    return s.join(p, "product_id", "left_semi").join(a, "agent_id", "left_semi").select("sale_id", "amount")


# ---------------------------------------------------------------- joins

def join_dimension(star: Star) -> DataFrame:
    """Completed sales joined to their product and calendar day."""
    s = completed(star).join(star.products.select("product_id", "category"), "product_id")
    s = s.join(F.broadcast(star.calendar.select(F.col("date").alias("sale_date"), "month_name")), "sale_date")
    return s.select("sale_id", "category", "month_name")


def join_preaggregated(star: Star) -> DataFrame:
    """Revenue per agent and month, joined to the agent after aggregating."""
    m = completed(star).groupBy("agent_id", year_month("sale_date").alias("year_month")).agg(F.sum("amount").alias("revenue"))
    m = m.join(star.agents.select("agent_id", "agent_name"), "agent_id")
    return m.select("agent_id", "year_month", "agent_name", _money(F.col("revenue")).alias("revenue"))


def join_own_aggregate(star: Star) -> DataFrame:
    """Each completed sale with its customer's first completed purchase date."""
    # Kept, so that the sales are read once for both sides of the join.
    s = cut_lineage(completed(star).where(F.col("customer_id").isNotNull()).select("sale_id", "customer_id", "sale_date"))
    first = s.groupBy("customer_id").agg(F.min("sale_date").alias("first_purchase"))
    return join_customers(s.select("sale_id", "customer_id"), first).select("sale_id", "customer_id", "first_purchase")


def left_self_join(star: Star) -> DataFrame:
    """Completed revenue of each 2024 month next to the same month of 2023 (null when absent)."""
    m = completed(star).groupBy(F.year("sale_date").alias("y"), F.month("sale_date").alias("m")).agg(
        F.sum("amount").alias("rev"))
    cur = m.where("y = 2024").select("m", F.col("rev").alias("revenue_2024"))
    pri = m.where("y = 2023").select("m", F.col("rev").alias("revenue_2023"))
    return cur.join(pri, "m", "left").select(F.col("m").cast("int").alias("month"),
                                             _money(F.col("revenue_2024")).alias("revenue_2024"),
                                             _money(F.col("revenue_2023")).alias("revenue_2023"))


def star_filter_propagation(star: Star) -> DataFrame:
    """Every agent with its completed revenue on category Insumos; the product filter narrows sales only."""
    p = star.products.where(F.col("category") == "Insumos").select("product_id")
    rev = completed(star).join(p, "product_id", "left_semi").groupBy("agent_id").agg(F.sum("amount").alias("revenue"))
    return star.agents.select("agent_id", "agent_name").join(rev, "agent_id", "left") \
        .select("agent_id", "agent_name", _money(F.col("revenue")).alias("revenue"))


def related_lookup(star: Star) -> DataFrame:
    """Each completed sale with its product's current unit cost and line cost (null when unknown)."""
    p = star.products.select("product_id", "unit_cost")
    s = completed(star).join(p, "product_id", "left")
    return s.select("sale_id", "unit_cost",
                    (F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")).cast(MONEY).alias("line_cost"))


# ---------------------------------------------------------------- aggregations

def group_by_expression(star: Star) -> DataFrame:
    """Completed revenue per year and quarter, grouped on expressions of the sale date."""
    return completed(star).groupBy(F.year("sale_date").alias("year"), F.quarter("sale_date").alias("quarter")).agg(
        _money(F.sum("amount")).alias("revenue"))


def agg_sum(star: Star) -> DataFrame:
    """Per category: completed revenue and the sum of quantity x unit cost."""
    p = star.products.select("product_id", "category", "unit_cost")
    s = completed(star).join(p, "product_id")
    return s.groupBy("category").agg(
        _money(F.sum("amount")).alias("revenue"),
        _money(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost"))).alias("cost"))


def agg_count(star: Star) -> DataFrame:
    """Per month of current sales: rows, rows with a customer, rows with an amount."""
    return star.sales.groupBy(year_month("sale_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("customer_id").alias("with_customer"),
        F.count("amount").alias("with_amount"))


def agg_count_distinct(star: Star) -> DataFrame:
    """Per month of completed sales: exact distinct customers, products and agents."""
    return completed(star).groupBy(year_month("sale_date").alias("year_month")).agg(
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("product_id").alias("products"),
        F.count_distinct("agent_id").alias("agents"))


def agg_avg(star: Star) -> DataFrame:
    """Per customer segment: mean completed amount per row and mean completed value per buyer."""
    per_customer = completed(star).groupBy("customer_id").agg(
        F.sum("amount").alias("value"), F.sum("amount").alias("_s"), F.count("amount").alias("_n"))
    c = per_customer.join(star.customers.select("customer_id", "segment"), "customer_id")
    return c.groupBy("segment").agg(
        (F.sum("_s").cast("double") / F.sum("_n")).alias("avg_amount"),
        F.avg(F.col("value").cast("double")).alias("avg_customer_value"))


def agg_min_max(star: Star) -> DataFrame:
    """Per buyer: first and last completed purchase date."""
    return completed(star).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("sale_date").alias("first_purchase"), F.max("sale_date").alias("last_purchase"))


def agg_global(star: Star) -> DataFrame:
    """One row over all completed sales: revenue, rows and distinct buyers."""
    return completed(star).agg(_money(F.sum("amount")).alias("revenue"), F.count(F.lit(1)).alias("rows"),
                               F.count_distinct("customer_id").alias("customers"))


def agg_two_level(star: Star) -> DataFrame:
    """Per agent: mean and best month of completed revenue (agent-month sums, then per agent)."""
    m = completed(star).groupBy("agent_id", year_month("sale_date").alias("ym")).agg(F.sum("amount").alias("rev"))
    return m.groupBy("agent_id").agg(F.avg(F.col("rev").cast("double")).alias("avg_month_revenue"),
                                     _money(F.max("rev")).alias("best_month_revenue"))


def agg_filtered(star: Star) -> DataFrame:
    """Per month of current sales: completed revenue, cancelled revenue and pending rows."""
    pending = F.lower(F.rtrim("status")) == "pendiente"
    return star.sales.groupBy(year_month("sale_date").alias("year_month")).agg(
        _money(F.sum(F.when(F.col("is_completed"), F.col("amount")))).alias("completed_revenue"),
        _money(F.sum(F.when(F.col("is_cancelled"), F.col("amount")))).alias("cancelled_revenue"),
        F.count_if(pending).alias("pending_rows"))


def agg_subtotals(star: Star) -> DataFrame:
    """Completed revenue by category and subcategory with rollup subtotals and grouping level."""
    p = star.products.select("product_id", "category", "subcategory")
    s = completed(star).join(p, "product_id")
    return s.rollup("category", "subcategory").agg(
        F.grouping_id().cast("int").alias("level"), _money(F.sum("amount")).alias("revenue"))


# ---------------------------------------------------------------- windows

def _monthly(star: Star) -> DataFrame:
    return completed(star).groupBy(year_month("sale_date").alias("year_month")).agg(F.sum("amount").alias("rev"))


def _agent_totals(star: Star) -> DataFrame:
    a = completed(star).groupBy("agent_id").agg(F.sum("amount").alias("rev"))
    return a.join(star.agents.select("agent_id", "agent_name", "zone"), "agent_id")


def window_lag(star: Star) -> DataFrame:
    """Monthly completed revenue with the values 1 and 12 rows earlier (one row per month: bounded)."""
    w = Window.orderBy("year_month")
    return _monthly(star).select("year_month", _money(F.col("rev")).alias("revenue"),
                                 _money(F.lag("rev", 1).over(w)).alias("lag_1"),
                                 _money(F.lag("rev", 12).over(w)).alias("lag_12"))


def window_rank(star: Star) -> DataFrame:
    """Agents ranked by completed revenue, gaps after ties (48 agents: bounded)."""
    return _agent_totals(star).select("agent_id", _money(F.col("rev")).alias("revenue"),
                                      F.rank().over(Window.orderBy(F.col("rev").desc())).alias("rank"))


def window_rank_partitioned(star: Star) -> DataFrame:
    """Products ranked by completed revenue within their category."""
    p = completed(star).groupBy("product_id").agg(F.sum("amount").alias("rev"))
    p = p.join(star.products.select("product_id", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.col("rev").desc())
    return p.select("category", "product_id", _money(F.col("rev")).alias("revenue"), F.rank().over(w).alias("rank"))


def window_dense_rank(star: Star) -> DataFrame:
    """Agents dense-ranked by completed revenue rounded to whole pesos."""
    r = _agent_totals(star).withColumn("revenue", round_int("rev"))
    return r.select("agent_id", "revenue", F.dense_rank().over(Window.orderBy(F.col("revenue").desc())).alias("rank"))


def window_ntile(star: Star) -> DataFrame:
    """Buyers in four value buckets (1 = highest), ties broken by customer id; no single-task window."""
    v = completed(star).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("amount").alias("rev"))
    v = v.withColumn("value", round_int("rev"))
    return ntile(v, 4, [F.col("value").desc(), F.col("customer_id").asc()], "bucket").select(
        "customer_id", "value", "bucket")


def window_share(star: Star) -> DataFrame:
    """Each category's share of completed revenue (one row per category: bounded)."""
    p = star.products.select("product_id", "category")
    c = completed(star).join(p, "product_id").groupBy("category").agg(F.sum("amount").alias("rev"))
    return c.select("category", _money(F.col("rev")).alias("revenue"),
                    ratio(F.col("rev"), F.sum("rev").over(Window.partitionBy())).alias("share"))


def window_over_aggregate(star: Star) -> DataFrame:
    """Completed revenue per customer segment next to the grand total of the segment sums."""
    per_customer = completed(star).groupBy("customer_id").agg(F.sum("amount").alias("rev"))
    c = per_customer.join(star.customers.select("customer_id", "segment"), "customer_id")
    seg = c.groupBy("segment").agg(F.sum("rev").alias("rev"))
    return seg.select("segment", _money(F.col("rev")).alias("revenue"),
                      _money(F.sum("rev").over(Window.partitionBy())).alias("total_revenue"))


def window_running_sum(star: Star) -> DataFrame:
    """Monthly completed revenue with a running total that restarts each year."""
    m = _monthly(star).withColumns({"year": F.substring("year_month", 1, 4).cast("int")})
    w = Window.partitionBy("year").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select("year_month", _money(F.col("rev")).alias("revenue"), _money(F.sum("rev").over(w)).alias("running"))


# ---------------------------------------------------------------- sorts and top-k

def sort_multi_key(star: Star) -> DataFrame:
    """Agents with sales ordered by zone ascending, then completed revenue descending."""
    return _agent_totals(star).select("zone", "agent_name", _money(F.col("rev")).alias("revenue")) \
        .orderBy(F.col("zone").asc(), F.col("revenue").desc(), "agent_name")


def top_k_per_group(star: Star, k: int = 2) -> DataFrame:
    """The k buyers with the most completed revenue in each customer region; ties stay."""
    per = completed(star).groupBy("customer_id").agg(F.sum("amount").alias("rev"))
    per = per.join(star.customers.select("customer_id", "region"), "customer_id")
    ranked = per.withColumn("rank", F.rank().over(Window.partitionBy("region").orderBy(F.col("rev").desc())))
    return ranked.where(F.col("rank") <= k).select("region", "customer_id", _money(F.col("rev")).alias("revenue"), "rank")


def top_n_by_measure(star: Star, n: int = 5) -> DataFrame:
    """The n buyers with the most completed revenue; ties at the cut stay.

    Buyers grow with the data, so the rank window runs only over the buyers
    at or above the n-th revenue (see ``top_ranked``).
    """
    per = completed(star).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum("amount").alias("rev"))
    ranked = top_ranked(per, n, "rev")
    return ranked.select("customer_id", _money(F.col("rev")).alias("revenue"), "rank")


# ---------------------------------------------------------------- scalar functions

def date_month_key(star: Star) -> DataFrame:
    """Each current sale's 'yyyy-MM' month key."""
    return star.sales.select("sale_id", year_month("sale_date").alias("year_month"))


def date_parts(star: Star) -> DataFrame:
    """Each current sale's year, quarter, month and day of month."""
    d = F.col("sale_date")
    return star.sales.select("sale_id", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                             F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


def date_week_parts(star: Star) -> DataFrame:
    """Each current sale's ISO week, weekday (Monday 0) and weekend flag."""
    d = F.col("sale_date")
    return star.sales.select("sale_id", F.weekofyear(d).alias("iso_week"), F.weekday(d).alias("weekday"),
                             F.when(F.weekday(d) >= 5, 1).otherwise(0).alias("is_weekend"))


def date_names(star: Star) -> DataFrame:
    """Each current sale's Spanish month and weekday names."""
    d = F.col("sale_date")
    return star.sales.select("sale_id", month_name(F.month(d)).alias("month_name"),
                             weekday_name(F.weekday(d)).alias("weekday_name"))


def string_labels(star: Star) -> DataFrame:
    """Each current sale's quarter label ('Q1'..'Q4') and year-quarter label ('2024-Q4')."""
    d = F.col("sale_date")
    q = F.concat(F.lit("Q"), F.quarter(d))
    return star.sales.select("sale_id", q.alias("quarter_label"),
                             F.concat_ws("-", F.year(d).cast("string"), q).alias("year_quarter"))


def date_from_parts(star: Star) -> DataFrame:
    """Each current sale's month start rebuilt from year and month."""
    d = F.col("sale_date")
    return star.sales.select("sale_id", F.make_date(F.year(d), F.month(d), F.lit(1)).alias("month_start"))


def date_parse_shift(star: Star) -> DataFrame:
    """Each current sale's export day (timestamp to date) and a due date 30 days after the sale."""
    return star.sales.select("sale_id", F.to_date("loaded_at").alias("export_day"),
                             F.date_add("sale_date", 30).alias("due_date"))


def date_diff_days(star: Star) -> DataFrame:
    """Each current sale's days from sale date to export day."""
    return star.sales.select("sale_id", F.datediff(F.to_date("loaded_at"), F.col("sale_date")).alias("days"))


def date_diff_months(star: Star) -> DataFrame:
    """Per buyer: whole months from first to last completed purchase."""
    m = agg_min_max(star)
    return m.select("customer_id", elapsed_months("first_purchase", "last_purchase").alias("months"))


def math_round(star: Star) -> DataFrame:
    """Per product: completed revenue rounded half up to 0, 1 and 2 places, and mean amount to 4."""
    p = completed(star).groupBy("product_id").agg(F.sum("amount").alias("rev"), F.count("amount").alias("n"))
    mean = F.try_divide(F.col("rev").cast("decimal(24,2)"), F.col("n").cast("decimal(20,0)"))
    return p.select("product_id", F.round("rev", 0).cast("decimal(38,0)").alias("revenue_0"),
                    F.round("rev", 1).cast("decimal(38,1)").alias("revenue_1"),
                    F.round("rev", 2).cast("decimal(38,2)").alias("revenue_2"),
                    F.round(mean, 4).cast("decimal(38,4)").alias("mean_amount_4"))


def math_safe_ratio(star: Star) -> DataFrame:
    """Per agent: revenue over monthly target (null for a zero or missing target) and change vs last month."""
    m = completed(star).groupBy("agent_id", year_month("sale_date").alias("year_month")).agg(F.sum("amount").alias("rev"))
    m = m.join(star.agents.select("agent_id", "monthly_target"), "agent_id")
    w = Window.partitionBy("agent_id").orderBy("year_month")
    return m.select("agent_id", "year_month", ratio(F.col("rev"), F.col("monthly_target")).alias("to_target"),
                    pct_change(F.col("rev"), F.lag("rev", 1).over(w)).alias("change_pct"))


def case_when(star: Star) -> DataFrame:
    """Each current sale's size band by amount; the first matching branch wins."""
    a = F.col("amount")
    band = (F.when(a.isNull(), "sin monto").when(a >= 500000, "grande").when(a >= 50000, "mediana")
            .otherwise("chica"))
    return star.sales.select("sale_id", "amount", band.alias("band"))


def format_measures(star: Star) -> DataFrame:
    """Per category: completed revenue as Argentine display text ('$ 1.234.568')."""
    p = star.products.select("product_id", "category")
    c = completed(star).join(p, "product_id").groupBy("category").agg(F.sum("amount").alias("rev"))
    return c.select("category", argentine_money(F.col("rev")).alias("revenue"))
