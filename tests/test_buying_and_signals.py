"""Companies, prices paid before, spells, returns, sequences, buyers of any period, elasticity and estimates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart import jobs, reference_sql
from salesmart.plans import buying, companies, signals
from salesmart.plans.star import Star
from tests.builders import customer, sale, write_tables
from tests.helpers import assert_same

WITH_SQL = ["company_accounts", "last_price_paid", "buying_spells", "time_to_next_purchase", "purchase_sequences",
            "price_elasticity", "unusual_agent_months"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", WITH_SQL)
def test_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference_sql(name))


def test_names_with_a_character_left_out_are_not_broadcast(spark):
    names = spark.createDataFrame([("C1", "x", "almacenes"), ("C2", "x", "almacemes"), ("C3", "x", "almacenesa")],
                                  "node string, town string, name string")
    links = companies.one_character_apart(names, ["town"])
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert {frozenset(r) for r in links.collect()} == {frozenset(("C1", "C2")), frozenset(("C1", "C3"))}


def test_names_one_character_apart_are_one_company(spark):
    names = {"C1": "Panadería Sol", "C2": "PANADERIA  SOL", "C3": "Panaderia Soll", "C4": "Panaderia Sool x", "C5": "anaderia sol",
             "C6": "Sol", "C7": "Sal", "C8": "SOL.", "C9": "Panaderia Luz", "D1": "!!!", "D2": "...", "D3": "abcdefgh", "D4": "abcdefg"}
    rows = [(*customer(c)[:1], name, *customer(c)[2:]) for c, name in names.items()]
    rows.append((*customer("E1")[:1], "Panaderia Sol", "Pyme", None, *customer("E1")[4:]))
    sales = [sale("S1", "2024-01-02", 10, customer="C3"), sale("S2", "2024-01-02", 5, customer="C1"),
             sale("S3", "2024-01-02", 7, customer="C2", status="Anulada")]
    found = {r.customer_id: r for r in jobs.company_accounts(spark, write_tables(spark, sales, customers=rows)).collect()}
    companies = {c: r.company_id for c, r in found.items()}
    assert companies == {**{c: "C1" for c in ("C1", "C2", "C3", "C5")}, "C4": "C4", "C6": "C6", "C7": "C7", "C8": "C6", "C9": "C9",
                         "D1": "D1", "D2": "D2", "D3": "D3", "D4": "D4", "E1": "E1"}
    assert {float(found[c].company_revenue) for c in ("C1", "C5")} == {15.0} and found["C1"].accounts == 4


def test_the_price_before_is_that_of_an_earlier_day(spark):
    folder = write_tables(spark, [
        sale("S1", "2024-01-02", 10), sale("S2", "2024-01-02", 12), sale("S3", "2024-01-05", None), sale("S4", "2024-01-09", 6)])
    found = {r.sale_id: (r.previous_sale_id, r.price_change) for r in jobs.last_price_paid(spark, folder).collect()}
    assert found == {"S1": (None, None), "S2": (None, None), "S3": ("S2", None), "S4": ("S2", -0.5)}


def test_buyers_of_any_period_are_near_the_exact_count(spark, sf001):
    found = jobs.buyers_any_period(spark, sf001)
    sales = buying.completed(Star.from_raw(spark, sf001)).select("customer_id", F.date_format("sale_date", "yyyy-MM").alias("month"))
    months = sales.distinct().where("customer_id IS NOT NULL")
    exact = found.join(months, F.col("month").between(F.col("first_month"), F.col("last_month")), "left").groupBy(
        "first_month", "last_month", "unique_customers_estimate").agg(F.count_distinct("customer_id").alias("n"))
    assert exact.count() == 300
    assert exact.where("abs(unique_customers_estimate - n) > 0.05 * n").count() == 0


def test_only_the_months_asked_for_are_summarised_again(spark, tmp_path):
    def kept(*days, **months):
        star = Star.from_raw(spark, write_tables(spark, [sale(f"S{d}", d, 1, customer=f"C{d}") for d in days]))
        table = buying.keep_monthly_buyers(star, str(tmp_path), **months)
        return dict(table.select("year_month", F.hll_sketch_estimate("buyers")).where("buyers IS NOT NULL").collect())

    assert kept("2024-01-02", "2024-01-03", "2024-02-01") == {"2024-01": 2, "2024-02": 1}
    assert kept("2024-02-01", "2024-02-02", "2024-02-03", first="2024-02", last="2024-02") == {"2024-01": 2, "2024-02": 3}


def test_month_close_estimates_are_near_the_final_revenue(spark, sf001):
    found = jobs.month_close_estimate(spark, sf001).toPandas().astype({c: float for c in (
        "known_revenue", "estimated_revenue", "final_revenue")})
    off = {c: (found[c] - found.final_revenue).abs().sum() / found.final_revenue.sum() for c in ("known_revenue", "estimated_revenue")}
    assert len(found) == 12 and off["estimated_revenue"] < 0.012 and off["estimated_revenue"] < off["known_revenue"] / 1.5


def test_month_close_estimates_ignore_what_comes_later(spark):
    past = [sale("S1", "2023-11-05", 100, status="Pendiente"), sale("S1", "2023-11-05", 100, loaded="2023-12-05T00:00:00"),
            sale("S2", "2023-11-06", 100), sale("S3", "2024-01-05", 50), sale("S4", "2024-01-06", 30, status="Pendiente")]
    later = [sale("S3", "2024-01-05", 50, status="Anulada", loaded="2024-02-01T00:00:00"), sale("S5", "2024-01-31", 9, loaded="2024-02-03T00:00:00")]
    january = []
    for rows in (past, past + later + later):
        star = Star.from_raw(spark, write_tables(spark, rows))
        january.append(signals.month_close_estimate(star).where("year_month = '2024-01'").first())
    assert january[0].estimated_revenue == january[1].estimated_revenue == 80.0
    assert [float(r.final_revenue) for r in january] == [50.0, 9.0] and float(january[1].known_revenue) == 50


def test_no_sales_at_all(spark):
    folder = write_tables(spark, [])
    for name in ("last_price_paid", "buying_spells", "time_to_next_purchase", "purchase_sequences", "price_elasticity", "unusual_agent_months"):
        assert getattr(jobs, name)(spark, folder).count() == 0
    assert jobs.company_accounts(spark, folder).count() == 1
    assert {r.unique_customers_estimate for r in jobs.buyers_any_period(spark, folder).collect()} == {0.0}
    assert {r.estimated_revenue for r in jobs.month_close_estimate(spark, folder).collect()} == {0.0}


@pytest.mark.parametrize("name", ["exec_by_year", "join_own_aggregate", "measure_evaluation", "sliced_measures", "last_price_paid"])
def test_the_sales_are_read_once(spark, sf0001, name):
    assert not [f for f in getattr(jobs, name)(spark, sf0001).inputFiles() if "sale_facts" in f]
