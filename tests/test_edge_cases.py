"""Hand-computed cases on small made-up tables: blank rules, ties, calendars, roles, integrity."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.functions.dates import elapsed_months
from salesmart.operators.calendar import calendar
from salesmart.operators.pricing import price_lines, tier_discount
from salesmart.operators.quality import not_representable
from salesmart.plans import analyses, extras
from salesmart.plans.measures import evaluate
from salesmart.plans.star import Star
from tests.builders import agent, customer, member, product, sale, write_tables


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_empty_month_shifts_row_lookback_but_not_calendar_measures(spark):
    folder = write_tables(spark, [sale("S1", "2023-01-10", 100), sale("S2", "2023-02-10", 999, "Anulada"),
                                  sale("S3", "2023-03-10", 150)])
    growth = rows_by(jobs.monthly_growth(spark, folder), "year_month")
    assert list(growth) == ["2023-01", "2023-03"]
    assert growth["2023-03"].mom_pct == 50.0
    tm = rows_by(jobs.time_measures_by_month(spark, folder), "year_month")
    assert tm["2023-02"].revenue is None
    assert tm["2023-02"].mom_change == Decimal("-100.00") and tm["2023-02"].mom_ratio == -1.0
    assert tm["2023-03"].revenue_prev_month is None
    assert tm["2023-03"].mom_change == Decimal("150.00") and tm["2023-03"].mom_ratio is None


def _two_years(spark):
    return write_tables(spark, [
        sale("S1", "2023-01-10", 100), sale("S2", "2023-02-10", 100),
        sale("S3", "2024-01-10", 110), sale("S4", "2024-02-10", 140), sale("S5", "2024-03-10", 50)])


def test_missing_prior_month(spark):
    folder = _two_years(spark)
    ytd = rows_by(jobs.ytd_comparison(spark, folder), "month")
    assert ytd[2].month_growth_pct == 40.0 and ytd[2].ytd_growth_pct == 25.0
    assert ytd[3].revenue_prior is None and ytd[3].ytd_prior is None and ytd[3].ytd_growth_pct is None
    tm = rows_by(jobs.time_measures_by_month(spark, folder), "year_month")
    assert tm["2024-03"].revenue_ytd_last_year == Decimal("200.00")
    assert tm["2024-03"].ytd_growth == 0.5


def test_year_slicer_keeps_prior_year_for_time_measures(spark):
    star = Star.from_raw(spark, _two_years(spark))
    r = evaluate(star, ["revenue", "revenue_last_year", "yoy_ratio"], filters={"year": 2024}).first()
    assert r.revenue == Decimal("300.00") and r.revenue_last_year == Decimal("200.00") and r.yoy_ratio == 0.5


def test_leap_day_month_maps_to_whole_month(spark):
    folder = write_tables(spark, [sale("S1", "2024-02-29", 10)])
    star = Star.from_raw(spark, folder, end="2025-12-31")
    r = rows_by(evaluate(star, ["revenue_last_year"], by=["year_month"]), "year_month")
    assert r["2025-02"].revenue_last_year == Decimal("10.00")


def test_single_day_after_a_leap_year_maps_to_the_same_day(spark):
    folder = write_tables(spark, [sale("S1", "2024-02-28", 15), sale("S2", "2024-02-29", 10)])
    star = Star.from_raw(spark, folder, end="2025-12-31")
    by_day = rows_by(evaluate(star, ["revenue_last_year"], by=["date"]), "date")
    assert by_day[dt.date(2025, 2, 28)].revenue_last_year == Decimal("15.00")
    by_month = rows_by(evaluate(star, ["revenue_last_year"], by=["year_month"]), "year_month")
    assert by_month["2025-02"].revenue_last_year == Decimal("25.00")


def test_snapshots_from_a_short_month_hold_whole_months(spark):
    folder = write_tables(spark, [sale("S1", "2023-02-10", 10), sale("S2", "2023-03-31", 10)])
    found = extras.rfm_monthly_snapshots(Star.from_raw(spark, folder), "2023-02", "2023-03")
    assert {r.snapshot_month: r.frequency for r in found.collect()} == {"2023-02": 1, "2023-03": 2}


def test_month_without_completed_sales_has_no_restatement(spark):
    folder = write_tables(spark, [sale("S1", "2023-02-10", 10, "Anulada")])
    row = jobs.month_close_restatement(spark, folder).first()
    assert row.revenue_now is None and row.difference == 0


def test_rounded_values_do_not_conform(spark):
    rows = spark.createDataFrame([(1.005, 1.7), (1.25, 2.0), (None, 70000.0)], "amount double, quantity double")
    declared = {"amount": "decimal(14,2)", "quantity": "smallint"}
    lost = [F.count_if(not_representable(F.col(c), rows.schema[c].dataType, t)) for c, t in declared.items()]
    assert tuple(rows.agg(*lost).first()) == (1, 2)


def test_value_quartile_cuts_lie_at_their_positions(spark):
    customers = [customer(f"C{i:02d}") for i in range(80)]
    folder = write_tables(spark, [sale(f"S{i}", "2023-05-02", 80 - i, customer=f"C{i:02d}") for i in range(80)], customers)
    assert [int(r.value_estimate) for r in jobs.approx_value_quartile_cuts(spark, folder).collect()] == [61, 41, 21]


def test_rank_ties_keep_all_at_the_cut(spark):
    amounts = [100, 90, 80, 80, 80, 50]
    products = [product(f"P{i}") for i in range(6)]
    sales = [sale(f"S{i}", "2023-05-02", a, product=f"P{i}") for i, a in enumerate(amounts)]
    folder = write_tables(spark, sales, products=products)
    top = jobs.top_products(spark, folder).collect()
    assert [r.category_rank for r in top] == [1, 2, 3, 3, 3]
    assert top[0].share_pct == 20.83


def test_rounded_revenue_ties_in_sql_rank_but_not_in_measure_rank(spark):
    agents = [agent("A1", name="Uno"), agent("A2", name="Dos")]
    sales = [sale("S1", "2023-05-02", "100.40", agent="A1"), sale("S2", "2023-05-02", "100.10", agent="A2")]
    folder = write_tables(spark, sales, agents=agents)
    assert sorted(r.overall_rank for r in jobs.agent_ranking(spark, folder).collect()) == [1, 1]
    matrix = [r for r in jobs.agent_matrix(spark, folder).collect() if r.level == "agent"]
    assert {r.agent_name: r.agent_rank for r in matrix} == {"Uno": 1, "Dos": 2}


def test_two_averages_of_monthly_revenue(spark):
    agents = [agent("A1", name="Uno", target="100.00"), agent("A2", name="Dos", target="100.00")]
    sales = [sale("S1", "2023-01-10", 120, agent="A1"), sale("S2", "2023-03-10", 180, agent="A1"),
             sale("S3", "2023-01-10", 120, agent="A2"), sale("S4", "2023-03-10", 180, agent="A2")]
    folder = write_tables(spark, sales, agents=agents)
    ranking = rows_by(jobs.agent_ranking(spark, folder), "agent")
    assert ranking["Uno"].attainment_pct == 150.0
    star = Star.from_raw(spark, folder, end="2023-03-31")
    per_agent = rows_by(evaluate(star, ["avg_monthly_revenue", "target_attainment"], by=["agent_name"]), "agent_name")
    assert per_agent["Uno"].avg_monthly_revenue == 100.0 and per_agent["Uno"].target_attainment == 1.0
    total = evaluate(star, ["target_attainment"]).first()
    assert total.target_attainment == 2.0


def test_zero_target_gives_null_attainment(spark):
    folder = write_tables(spark, [sale("S1", "2023-01-10", 120)], agents=[agent("A1", target="0.00")])
    r = jobs.agent_ranking(spark, folder).first()
    assert r.attainment_pct is None
    assert jobs.agent_year_attainment(spark, folder).where("year = 2023").first().target_attainment is None


def test_quartile_ties_break_on_key(spark):
    customers = [customer(f"C{i:02d}") for i in range(10)]
    sales = [sale(f"S{i}", "2023-06-01", 50, customer=f"C{i:02d}") for i in range(10)]
    folder = write_tables(spark, sales, customers=customers)
    r = jobs.rfm_customers(spark, folder).orderBy("customer_id").collect()
    assert [x.f for x in r] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    assert [x.m for x in r] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_rfm_rules_cover_all_triples(spark):
    triples = spark.range(64).select((F.col("id") % 4 + 1).alias("r"), (F.floor(F.col("id") / 4) % 4 + 1).alias("f"),
                                     (F.floor(F.col("id") / 16) + 1).alias("m"))
    counts = {r.s: r["count"] for r in triples.select(analyses.rfm_segment().alias("s")).groupBy("s").count().collect()}
    assert counts == {"Champions": 1, "Leales de Alto Valor": 15, "Nuevos Prometedores": 4,
                      "En Riesgo": 16, "Perdidos": 8, "Potenciales": 20}


def test_elapsed_months(spark):
    pairs = [("2023-01-15", "2023-02-14", 0), ("2023-01-15", "2023-02-15", 1),
             ("2023-01-31", "2023-02-28", 0), ("2023-01-31", "2023-03-01", 1)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r.m for r in df.select(elapsed_months(F.to_date("a"), F.to_date("b")).alias("m")).collect()]
    assert got == [p[2] for p in pairs]


def test_cohort_starts_at_first_completed_purchase(spark):
    folder = write_tables(spark, [sale("S1", "2023-01-10", 10, "Anulada"), sale("S2", "2023-02-10", 10)])
    cells = jobs.cohort_retention_full(spark, folder).collect()
    assert [(c.cohort, c.month_offset, c.retention_pct) for c in cells] == [("2023-02", 0, 100.0)]


def test_cancellation_rate_blank_without_cancellations(spark):
    with_cancel = write_tables(spark, [sale(f"S{i}", "2023-05-02", 10) for i in range(3)]
                               + [sale("S9", "2023-05-02", 10, "Anulada")])
    assert jobs.customer_kpis(spark, with_cancel).first().cancellation_rate == 0.25
    none = write_tables(spark, [sale(f"S{i}", "2023-05-02", 10) for i in range(3)])
    assert jobs.customer_kpis(spark, none).first().cancellation_rate is None


def test_discount_tiers_and_rounding_order(spark):
    q = spark.createDataFrame([(x,) for x in (4, 5, 9, 10, 19, 20)], "quantity int")
    got = [str(r.d) for r in q.select(tier_discount(F.col("quantity")).alias("d")).collect()]
    assert got == ["0.00", "0.05", "0.05", "0.10", "0.10", "0.15"]
    lines = spark.createDataFrame([("P1", 3, 1.00004)], "product_id string, quantity int, factor double")
    products = spark.createDataFrame([product("P1", price="100.00")],
                                     "product_id string, product_name string, category string, subcategory string, "
                                     "list_price decimal(12,2), unit_cost decimal(12,2)")
    r = price_lines(lines, products).first()
    assert r.unit_price == Decimal("100.00") and r.amount == Decimal("300.01")


def test_calendar_edges(spark):
    cal = rows_by(calendar(spark, "2023-01-01", "2024-12-31"), "date")
    import datetime as dt
    first = cal[dt.date(2023, 1, 1)]
    assert (first.iso_week, first.weekday, first.is_weekend, first.year) == (52, 6, 1, 2023)
    late = cal[dt.date(2024, 12, 30)]
    assert (late.iso_week, late.year, late.weekday_name) == (1, 2024, "Lunes")
    assert len(cal) == 731


def test_roles_follow_the_sale_zone_not_the_customer(spark):
    folder = write_tables(spark, [sale("S1", "2023-05-02", 10, zone="Noroeste ", customer="C1")],
                          customers=[customer("C1", region="Metropolitana")],
                          members=[member(1, " Ana@Example.test ", "norte "), member(2, "ana@example.test", "NORTE"),
                                   member(3, "bob@example.test", "Ventas")])
    seen = {r.role_name: r.visible_rows for r in jobs.role_filter(spark, folder).collect()}
    assert seen == {"Metropolitana": 0, "Centro": 0, "Norte": 1, "Sur y Oeste": 0, "Gerencia General": 1}
    users = rows_by(jobs.user_role_filter(spark, folder), "user_login")
    assert users["ana@example.test"].roles == ["Norte"] and users["ana@example.test"].visible_rows == 1
    assert users["bob@example.test"].roles == [] and users["bob@example.test"].revenue is None


def test_integrity_reports(spark):
    folder = write_tables(spark, [sale("S1", "2023-05-02", 10), sale("S1", "2023-05-02", 10, loaded="2023-05-03T10:00:00"),
                                  sale(None, "2023-05-02", 10), sale("S2", "2023-05-02", 10, product="P404"),
                                  sale("S3", "2023-05-02", 10, product=None), sale("S4", "2025-01-03", 10)])
    keys = {(r.table_name, r.key_value): r for r in jobs.primary_key_check(spark, folder).collect()}
    assert keys[("sale_facts", "S1")].occurrences == 2 and keys[("sale_facts", "S1")].distinct_rows == 2
    assert ("sale_facts", None) in keys
    orphans = {(r.relationship, r.key_value) for r in jobs.foreign_key_check(spark, folder).collect()}
    assert orphans == {("product", "P404"), ("calendar", "2025-01-03")}


def test_latest_version_wins_and_copies_count_once(spark):
    folder = write_tables(spark, [
        sale("S1", "2023-05-02", 10, loaded="2023-05-02T10:00:00"),
        sale("S1", "2023-05-02", 10, "Anulada", loaded="2023-06-10T10:00:00"),
        sale("S2", "2023-05-02", 20, loaded="2023-05-02T10:00:00"),
        sale("S2", "2023-05-02", 20, loaded="2023-05-02T10:00:00"),
    ])
    fact = rows_by(jobs.star_load(spark, folder), "sale_id")
    assert len(fact) == 2 and fact["S1"].is_cancelled and fact["S2"].is_completed
    assert jobs.sales_summary(spark, folder).first().revenue == 20


def test_snapshots_repeat_totals_not_sales(spark):
    folder = write_tables(spark, [sale("S1", "2024-01-02", 10), sale("S2", "2024-03-05", 20), sale("S3", "2024-03-06", 5)])
    activity, _ = extras._snapshot_activity(Star.from_raw(spark, folder), ["2024-01", "2024-02", "2024-03", "2024-04"])
    # Each row is made once and kept: nothing is repeated for the snapshots and added up again.
    assert "Generate" not in activity._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.snapshot_month, r.frequency, int(r._value)) for r in activity.collect()) == [
        ("2024-01", 1, 10), ("2024-02", 1, 10), ("2024-03", 3, 35), ("2024-04", 3, 35)]
