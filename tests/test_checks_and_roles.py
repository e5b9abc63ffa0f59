"""Integrity checks, audits, role filters and further analyses against their SQL statements."""

from __future__ import annotations

import pytest

from salesmart import jobs
from tests.helpers import duck_rows

WITH_SQL = [
    "agent_monthly_attainment", "category_monthly_share", "top_products_by_zone",
    "month_close_restatement", "role_filter", "role_revenue_reconciliation", "user_role_filter",
    "role_monthly_growth", "primary_key_check", "foreign_key_check", "table_counts",
    "discount_tier_audit", "line_pricing_audit", "sale_zone_audit", "conform_schema",
    "rfm_monthly_snapshots", "rfm_segment_migration",
]


@pytest.mark.parametrize("name", ["month_close_restatement", "foreign_key_check", "agent_vs_target",
                                  "role_monthly_growth", "load_latency_by_month"])
def test_reads_the_sales_once(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    found = [leaves.apply(i).output().mkString(",") for i in range(leaves.size())]
    assert sum("loaded_at" in columns for columns in found) == 1


def test_unique_customer_estimates_within_five_percent(spark, sf001):
    exact_sql = """
        WITH cur AS (SELECT * FROM sale_facts
                     QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1)
        SELECT strftime(sale_date, '%Y-%m') AS ym, count(DISTINCT customer_id) AS n FROM cur
        WHERE lower(rtrim(status)) = 'completada' AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
        GROUP BY 1"""
    _, exact = duck_rows(sf001, exact_sql)
    exact = dict(exact)
    got = {r.year_month: r.unique_customers_estimate
           for r in jobs.approx_unique_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_value_quartile_cuts_within_one_percent(spark, sf001):
    values_sql = """
        WITH cur AS (SELECT * FROM sale_facts
                     QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1)
        SELECT sum(s.amount) AS v FROM cur s JOIN (SELECT DISTINCT customer_id FROM customer_accounts) c
          ON s.customer_id = c.customer_id
        WHERE lower(rtrim(s.status)) = 'completada' GROUP BY s.customer_id ORDER BY v DESC NULLS LAST"""
    _, rows = duck_rows(sf001, values_sql)
    values = [float(r[0]) for r in rows if r[0] is not None]
    n = len(values)
    got = {r.cut: float(r.value_estimate) for r in jobs.approx_value_quartile_cuts(spark, sf001).collect()}
    for cut in (1, 2, 3):
        target = -(-cut * n // 4)
        window = values[max(0, target - 1 - n // 100): target + n // 100]
        assert got[cut] in window, (cut, got[cut])


def test_formatted_cards_follow_exec_kpis(spark, sf001):
    raw = jobs.exec_kpis(spark, sf001).first()
    text = jobs.formatted_exec_kpis(spark, sf001).first()
    assert text.revenue == "$ " + f"{round(raw.revenue):,}".replace(",", ".")
    assert text.transactions == f"{raw.transactions:,}".replace(",", ".")
    assert text.unique_customers == f"{raw.unique_customers:,}".replace(",", ".")
    assert text.margin_ratio.endswith(" %") and "," in text.margin_ratio
