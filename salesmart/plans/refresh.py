"""Refresh every report dataset for every report role and write report-ready tables.

The current sales are written once, and so are their sums by agent, product
and customer. Most datasets read only sums, which hardly grow with the sales.
Each dataset is computed for all roles in one pass and written as one table
partitioned by ``role_name``, so a report for one role reads only its folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.labels import loose
from salesmart.operators.roles import ROLES, with_roles
from salesmart.plans import reports
from salesmart.plans.star import Star, summed_sales
from salesmart.session import written

# The datasets behind the dashboard visuals, page by page.
DATASETS = {
    "exec_kpis": reports.exec_kpis,
    "exec_monthly_trend": reports.exec_monthly_trend,
    "exec_by_category": reports.exec_by_category,
    "exec_by_zone": reports.exec_by_zone,
    "exec_by_year": reports.exec_by_year,
    "agent_matrix": reports.agent_matrix,
    "agent_vs_target": reports.agent_vs_target,
    "attainment_gauge": reports.attainment_gauge,
    "product_hierarchy": reports.product_hierarchy,
    "price_vs_margin": reports.price_vs_margin,
    "top_ten_products": reports.top_ten_products,
    "customer_kpis": reports.customer_kpis,
    "customers_by_segment": reports.customers_by_segment,
    "customers_by_region": reports.customers_by_region,
    "customer_detail": reports.customer_detail,
    "trend_ytd": reports.trend_ytd,
    "trend_mom": reports.trend_mom,
    "trend_kpis": reports.trend_kpis,
}

# What the datasets need sums by, beside the roles.
SUMMED_BY = [("sale_date", "agent_id"), ("sale_date", "product_id"), ("customer_id",)]


def refresh_by_role(star: Star, root: str, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """Write every dataset for every role below ``root``; return rows per (role, dataset)."""
    spark = star.spark
    sales = written(star.sales, "current_sales")

    def seen(rows: DataFrame) -> DataFrame:
        return with_roles(rows).where(F.col("role_name").isin(*roles))

    folded = sales.withColumn("zone", loose("zone"))  # as roles match it, so there are few zones
    summed = [written(summed_sales(folded, "zone", *by), "summed_sales") for by in SUMMED_BY]
    # Without the folded zone, which is not the one on the sale.
    current = star.with_sales(seen(sales), apart=spark.createDataFrame([(r,) for r in roles], "role_name string"),
                              summed=tuple(seen(rows).drop("zone") for rows in summed))
    counts = None
    for name, build in DATASETS.items():
        path = os.path.join(root, name)
        build(current).write.mode("overwrite").partitionBy("role_name").parquet(path)
        c = spark.read.parquet(path).groupBy("role_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
            .select("role_name", F.lit(name).alias("dataset"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.orderBy("role_name", "dataset")
