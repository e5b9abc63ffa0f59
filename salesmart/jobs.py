"""Runnable jobs: each takes a session and the folder of raw exports.

These are the entry points a scheduler calls. Each builds the star from the
raw Parquet exports in ``folder`` and returns a DataFrame. Most jobs run when
that is read. Those that write tables, or keep a step between, such as RFM
scores, run part of their work when called. Sale rows never go to the driver.

What a job returns is said at the function that it runs. That function's own
options, such as ``year`` or ``k``, can be given to the job by name, and so can
``start`` and ``end``, the first and last day of the calendar::

    jobs.ytd_comparison(spark, folder, end="2025-12-31", year=2025, prior_year=2024)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.calendar import CALENDAR_END, CALENDAR_START
from salesmart.plans import (access, analyses, buying, checks, companies, extras, loading, outlook, records, refresh,
                             reports, samples, signals, steps)
from salesmart.plans.star import Star
from salesmart.session import work_folder
from salesmart.sources.raw import read_physical


def on_exports(analysis: Callable[..., DataFrame], kept: str | None = None) -> Callable[..., DataFrame]:
    """The job that runs ``analysis`` on the star over a folder of raw exports.

    With ``kept`` the analysis also gets a folder for the tables that it keeps.
    It lies below the session's shared checkpoint folder, one for each input
    folder, so a rerun replaces the same tables.
    """
    def job(spark: SparkSession, folder: str, start: str = CALENDAR_START, end: str = CALENDAR_END,
            **options) -> DataFrame:
        star = Star.from_raw(spark, folder, start, end)
        if kept is None:
            return analysis(star, **options)
        return analysis(star, work_folder(spark, f"{kept}-{loading.source_tag(folder)}"), **options)

    job.__name__ = job.__qualname__ = analysis.__name__
    job.__doc__ = analysis.__doc__
    return job


monthly_growth = on_exports(analyses.monthly_growth)
agent_ranking = on_exports(analyses.agent_ranking)
top_products = on_exports(analyses.top_products)
rfm_customers = on_exports(analyses.rfm_customers)
rfm_segments = on_exports(analyses.rfm_segments)
ytd_comparison = on_exports(analyses.ytd_comparison)
cohort_retention = on_exports(analyses.cohort_retention)
cohort_retention_full = on_exports(analyses.cohort_retention_full)
sales_summary = on_exports(analyses.sales_summary)

core_measures_by_month = on_exports(reports.core_measures_by_month)
time_measures_by_month = on_exports(reports.time_measures_by_month)
revenue_to_date_daily = on_exports(reports.revenue_to_date_daily)
agent_year_attainment = on_exports(reports.agent_year_attainment)
cancellation_rate_by_agent = on_exports(reports.cancellation_rate_by_agent)
units_by_category_month = on_exports(reports.units_by_category_month)
margin_by_category_year = on_exports(reports.margin_by_category_year)
sliced_measures = on_exports(reports.sliced_measures)
exec_kpis = on_exports(reports.exec_kpis)
exec_monthly_trend = on_exports(reports.exec_monthly_trend)
exec_by_category = on_exports(reports.exec_by_category)
exec_by_zone = on_exports(reports.exec_by_zone)
exec_by_year = on_exports(reports.exec_by_year)
agent_matrix = on_exports(reports.agent_matrix)
agent_vs_target = on_exports(reports.agent_vs_target)
attainment_gauge = on_exports(reports.attainment_gauge)
product_hierarchy = on_exports(reports.product_hierarchy)
price_vs_margin = on_exports(reports.price_vs_margin)
top_ten_products = on_exports(reports.top_ten_products)
customer_kpis = on_exports(reports.customer_kpis)
customers_by_segment = on_exports(reports.customers_by_segment)
customers_by_region = on_exports(reports.customers_by_region)
customer_detail = on_exports(reports.customer_detail)
trend_ytd = on_exports(reports.trend_ytd)
trend_mom = on_exports(reports.trend_mom)
trend_kpis = on_exports(reports.trend_kpis)

agent_monthly_attainment = on_exports(extras.agent_monthly_attainment)
category_monthly_share = on_exports(extras.category_monthly_share)
top_products_by_zone = on_exports(extras.top_products_by_zone)
month_close_restatement = on_exports(extras.month_close_restatement)
approx_unique_customers_by_month = on_exports(extras.approx_unique_customers_by_month)
approx_value_quartile_cuts = on_exports(extras.approx_value_quartile_cuts)
rfm_monthly_snapshots = on_exports(extras.rfm_monthly_snapshots)
rfm_segment_migration = on_exports(extras.rfm_segment_migration)
formatted_exec_kpis = on_exports(extras.formatted_exec_kpis)
measure_evaluation = on_exports(extras.measure_evaluation)
payment_mix = on_exports(extras.payment_mix)
load_latency_by_month = on_exports(extras.load_latency_by_month)
weekday_revenue = on_exports(extras.weekday_revenue)

role_filter = on_exports(access.role_filter)
user_role_filter = on_exports(access.user_role_filter)
role_revenue_reconciliation = on_exports(access.role_revenue_reconciliation)
role_monthly_growth = on_exports(access.role_monthly_growth)

primary_key_check = on_exports(checks.primary_key_check)
foreign_key_check = on_exports(checks.foreign_key_check)
table_counts = on_exports(checks.table_counts)
discount_tier_audit = on_exports(checks.discount_tier_audit)
line_pricing_audit = on_exports(checks.line_pricing_audit)
sale_zone_audit = on_exports(checks.sale_zone_audit)

segment_weights = on_exports(samples.segment_weights)
weighted_sale_sample = on_exports(samples.weighted_sale_sample)
weighted_label = on_exports(samples.weighted_label)
conditional_label = on_exports(samples.conditional_label)
uniform_jitter = on_exports(samples.uniform_jitter)

revenue_bridge = on_exports(outlook.revenue_bridge)
active_customer_base = on_exports(outlook.active_customer_base)
reorder_due = on_exports(outlook.reorder_due)
product_affinity = on_exports(outlook.product_affinity)
demand_forecast = on_exports(outlook.demand_forecast)

company_accounts = on_exports(companies.company_accounts)

last_price_paid = on_exports(buying.last_price_paid)
buying_spells = on_exports(buying.buying_spells)
time_to_next_purchase = on_exports(buying.time_to_next_purchase)
purchase_sequences = on_exports(buying.purchase_sequences)

price_elasticity = on_exports(signals.price_elasticity)
unusual_agent_months = on_exports(signals.unusual_agent_months)
month_close_estimate = on_exports(signals.month_close_estimate)

project_computed = on_exports(steps.project_computed)
filter_status = on_exports(steps.filter_status)
filter_range = on_exports(steps.filter_range)
filter_boolean = on_exports(steps.filter_boolean)
cte_reuse = on_exports(steps.cte_reuse)
scalar_subquery = on_exports(steps.scalar_subquery)
slicer_filter = on_exports(steps.slicer_filter)
join_dimension = on_exports(steps.join_dimension)
join_preaggregated = on_exports(steps.join_preaggregated)
join_own_aggregate = on_exports(steps.join_own_aggregate)
left_self_join = on_exports(steps.left_self_join)
star_filter_propagation = on_exports(steps.star_filter_propagation)
related_lookup = on_exports(steps.related_lookup)
group_by_expression = on_exports(steps.group_by_expression)
agg_sum = on_exports(steps.agg_sum)
agg_count = on_exports(steps.agg_count)
agg_count_distinct = on_exports(steps.agg_count_distinct)
agg_avg = on_exports(steps.agg_avg)
agg_min_max = on_exports(steps.agg_min_max)
agg_global = on_exports(steps.agg_global)
agg_two_level = on_exports(steps.agg_two_level)
agg_filtered = on_exports(steps.agg_filtered)
agg_subtotals = on_exports(steps.agg_subtotals)
window_lag = on_exports(steps.window_lag)
window_rank = on_exports(steps.window_rank)
window_rank_partitioned = on_exports(steps.window_rank_partitioned)
window_dense_rank = on_exports(steps.window_dense_rank)
window_ntile = on_exports(steps.window_ntile)
window_share = on_exports(steps.window_share)
window_over_aggregate = on_exports(steps.window_over_aggregate)
window_running_sum = on_exports(steps.window_running_sum)
sort_multi_key = on_exports(steps.sort_multi_key)
top_k_per_group = on_exports(steps.top_k_per_group)
top_n_by_measure = on_exports(steps.top_n_by_measure)
date_month_key = on_exports(steps.date_month_key)
date_parts = on_exports(steps.date_parts)
date_week_parts = on_exports(steps.date_week_parts)
date_names = on_exports(steps.date_names)
string_labels = on_exports(steps.string_labels)
date_from_parts = on_exports(steps.date_from_parts)
date_parse_shift = on_exports(steps.date_parse_shift)
date_diff_days = on_exports(steps.date_diff_days)
date_diff_months = on_exports(steps.date_diff_months)
math_round = on_exports(steps.math_round)
math_safe_ratio = on_exports(steps.math_safe_ratio)
case_when = on_exports(steps.case_when)
format_measures = on_exports(steps.format_measures)


star_load = on_exports(loading.load, kept="star_load")
csv_export = on_exports(loading.export_csv, kept="csv_export")
report_datasets_by_role = on_exports(refresh.refresh_by_role, kept="report_datasets")
clean_sales = on_exports(records.clean_sales, kept="clean_sales")
sale_history = on_exports(records.sale_history, kept="sale_history")
buyers_any_period = on_exports(buying.buyers_any_period, kept="buyers")


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Declared-type, null and text-length counts for every raw column."""
    return checks.conform_schema({t: read_physical(spark, folder, t) for t in checks.CONFORM_TABLES})


def star_publish(spark: SparkSession, folder: str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Replace the five star tables in the ``salesmart_star`` namespace; counts read back."""
    location = work_folder(spark, "catalog/salesmart_star.db")
    return loading.publish_star(Star.from_raw(spark, folder, start, end), "salesmart_star", location)


def sales_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every pending daily export batch to the merged fact; returns the merged fact."""
    root = work_folder(spark, f"sales_merge-{loading.source_tag(folder)}")
    source = Star.from_raw(spark, folder).raw["sale_facts"]
    return loading.merge_batches(spark, source, root)
