"""Report datasets: the data behind each dashboard visual, and measure slices.

Each dataset is a short declaration over ``measures.evaluate``: a grouping,
the measures shown, and the slicers of its page. Names follow the pages of
the sales dashboard (executive, agents, products, customers, trend).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.measures import attach, evaluate, evaluate_levels
from salesmart.plans.star import Star

CORE_MEASURES = [
    "revenue", "transactions", "avg_ticket", "unique_customers", "units_sold", "total_cost",
    "gross_margin", "margin_ratio", "avg_customer_value", "cancellation_rate",
]
TIME_MEASURES = [
    "revenue", "revenue_ytd", "revenue_qtd", "revenue_mtd", "revenue_prev_month",
    "revenue_last_year", "revenue_ytd_last_year", "mom_change", "mom_ratio", "yoy_change",
    "yoy_ratio", "ytd_growth",
]


def _int(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("int") for c in cols})


# ---------------------------------------------------------------- measure slices

def core_measures_by_month(star: Star) -> DataFrame:
    """Additive and ratio measures for every calendar month."""
    return evaluate(star, CORE_MEASURES, by=["year_month"]).orderBy("year_month")


def time_measures_by_month(star: Star) -> DataFrame:
    """To-date, previous-month and last-year revenue with changes, per calendar month."""
    return evaluate(star, TIME_MEASURES, by=["year_month"]).orderBy("year_month")


def revenue_to_date_daily(star: Star) -> DataFrame:
    """Daily revenue with year-, quarter- and month-to-date totals and last year's."""
    return evaluate(star, ["revenue", "revenue_ytd", "revenue_qtd", "revenue_mtd",
                           "revenue_last_year", "revenue_ytd_last_year"], by=["date"]).orderBy("date")


def agent_year_attainment(star: Star) -> DataFrame:
    """Per agent and year: revenue, mean per calendar month, target and attainment."""
    df = evaluate(star, ["revenue", "avg_monthly_revenue", "monthly_target", "target_attainment"],
                  by=["agent_name", "year"], known=["agents"])
    return _int(df, "year").orderBy("agent_name", "year")


def cancellation_rate_by_agent(star: Star) -> DataFrame:
    """Share of each agent's current sales that were cancelled."""
    return evaluate(star, ["revenue", "transactions", "cancellation_rate"],
                    by=["agent_name", "zone"], known=["agents"]).orderBy("agent_name")


def units_by_category_month(star: Star) -> DataFrame:
    """Completed units and revenue per category and calendar month."""
    return evaluate(star, ["units_sold", "revenue"], by=["category", "year_month"],
                    known=["products"]).orderBy("category", "year_month")


def margin_by_category_year(star: Star) -> DataFrame:
    """Revenue, cost at current product cost, margin and margin ratio per category and year."""
    df = evaluate(star, ["revenue", "total_cost", "gross_margin", "margin_ratio"],
                  by=["category", "year"], known=["products"])
    return _int(df, "year").orderBy("category", "year")


def sliced_measures(star: Star, year: int = 2024, quarter: int = 4, category: str = "Insumos",
                    zones: tuple[str, ...] = ("Sur", "Oeste")) -> DataFrame:
    """Headline measures under year, quarter, category and agent-zone slicers."""
    return evaluate(
        star,
        ["revenue", "transactions", "unique_customers", "margin_ratio", "revenue_last_year", "yoy_ratio"],
        filters={"year": year, "quarter": quarter, "category": category, "zone": list(zones)},
    )


# ---------------------------------------------------------------- executive page

def exec_kpis(star: Star) -> DataFrame:
    return evaluate(star, ["revenue", "transactions", "avg_ticket", "margin_ratio", "unique_customers"])


def exec_monthly_trend(star: Star) -> DataFrame:
    return evaluate(star, ["revenue", "revenue_last_year"], by=["year_month"]).orderBy("year_month")


def exec_by_category(star: Star) -> DataFrame:
    return evaluate(star, ["revenue"], by=["category"]).orderBy(F.col("revenue").desc())


def exec_by_zone(star: Star) -> DataFrame:
    return evaluate(star, ["revenue"], by=["zone"]).orderBy("zone")


def exec_by_year(star: Star) -> DataFrame:
    df = evaluate(star, ["revenue", "yoy_ratio", "margin_ratio"], by=["year"])
    return _int(df, "year").orderBy("year")


# ---------------------------------------------------------------- agents page

def attainment_band(attainment: F.Column, low: float = 0.8, high: float = 1.0) -> F.Column:
    """'bajo' below ``low``, 'alto' above ``high``, 'medio' between; null when blank."""
    return (F.when(attainment.isNull(), F.lit(None))
            .when(attainment < low, "bajo").when(attainment > high, "alto").otherwise("medio"))


def agent_matrix(star: Star) -> DataFrame:
    """Agent matrix with agent and grand subtotals, dense sales rank and band."""
    measures = ["revenue", "avg_monthly_revenue", "monthly_target", "target_attainment", "agent_rank"]
    df = evaluate_levels(star, measures, [
        ("leaf", ["agent_name", "zone"]), ("agent", ["agent_name"]), ("total", []),
    ])
    return df.withColumn("band", attainment_band(F.col("target_attainment"))) \
        .orderBy("level", "agent_name", "zone")


def agent_vs_target(star: Star) -> DataFrame:
    """Revenue per agent with the agents' mean monthly target as reference line."""
    per_agent = evaluate(star, ["revenue"], by=["agent_name"], known=["agents"])
    reference = evaluate(star, ["monthly_target"]).withColumnRenamed("monthly_target", "reference_target")
    return attach(per_agent, reference, star.apart_by).orderBy("agent_name")


def attainment_gauge(star: Star, low: float = 0.0, high: float = 1.5, goal: float = 1.0) -> DataFrame:
    """Overall target attainment with the gauge's fixed scale."""
    g = evaluate(star, ["target_attainment"])
    return g.withColumns({"gauge_min": F.lit(low), "gauge_max": F.lit(high), "gauge_goal": F.lit(goal)})


# ---------------------------------------------------------------- products page

def product_hierarchy(star: Star) -> DataFrame:
    """Revenue by category and subcategory with category subtotals and a grand total."""
    return evaluate_levels(star, ["revenue"], [
        ("subcategory", ["category", "subcategory"]), ("category", ["category"]), ("total", []),
    ]).orderBy("level", "category", "subcategory")


def price_vs_margin(star: Star) -> DataFrame:
    """Per product: list price, margin ratio and revenue."""
    return evaluate(star, ["margin_ratio", "revenue"],
                    by=["product_id", "product_name", "category", "list_price"],
                    known=["products"]).orderBy("product_id")


def top_ten_products(star: Star, n: int = 10) -> DataFrame:
    """Product names with the most revenue; names tied at the cut stay."""
    df = evaluate(star, ["revenue"], by=["product_name"], known=["products"])
    # Product names come from a fixed catalogue, so this window is bounded.
    ranked = df.withColumn("revenue_rank", F.rank().over(
        Window.partitionBy(*star.apart_by).orderBy(F.col("revenue").desc())))
    return ranked.where(F.col("revenue_rank") <= n).orderBy("revenue_rank", "product_name")


# ---------------------------------------------------------------- customers page

def customer_kpis(star: Star) -> DataFrame:
    return evaluate(star, ["unique_customers", "avg_customer_value", "cancellation_rate"])


def customers_by_segment(star: Star) -> DataFrame:
    return evaluate(star, ["revenue", "unique_customers"], by=["segment"]).orderBy("segment")


def customers_by_region(star: Star) -> DataFrame:
    return evaluate(star, ["revenue"], by=["region"]).orderBy("region")


def customer_detail(star: Star) -> DataFrame:
    return evaluate(star, ["revenue", "unique_customers", "avg_ticket"],
                    by=["segment", "region"]).orderBy("segment", "region")


# ---------------------------------------------------------------- trend page

def trend_ytd(star: Star, year: int = 2024) -> DataFrame:
    """Year-to-date revenue by month number for ``year`` next to the year before."""
    df = evaluate(star, ["revenue_ytd", "revenue_ytd_last_year"], by=["month"], filters={"year": year})
    return _int(df, "month").orderBy("month")


def trend_mom(star: Star) -> DataFrame:
    """Month-on-month ratio per calendar month, flagged when negative."""
    df = evaluate(star, ["mom_ratio"], by=["year_month"])
    return df.withColumn("is_negative", F.col("mom_ratio") < 0).orderBy("year_month")


def trend_kpis(star: Star, year: int = 2024) -> DataFrame:
    """Cards for ``year``: YTD revenue, YTD growth, MoM and YoY ratios."""
    return evaluate(star, ["revenue_ytd", "ytd_growth", "mom_ratio", "yoy_ratio"], filters={"year": year})
