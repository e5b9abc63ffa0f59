"""Cleaned sales, sale history, revenue bridge, customer base, reorders, affinity and demand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart import jobs, reference_sql
from salesmart.plans import outlook, records
from salesmart.plans.star import Star
from tests.builders import product, sale, write_tables
from tests.helpers import assert_same

WITH_SQL = ["clean_sales", "sale_history", "revenue_bridge", "active_customer_base", "reorder_due", "product_affinity"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", WITH_SQL)
def test_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference_sql(name))


def test_each_sale_is_clean_or_quarantined(spark, tmp_path):
    folder = write_tables(spark, [
        sale("S1", "2024-01-02", 10, status="COMPLETADA  ", zone="sur"), sale("S2", "2025-01-02", 10, product="P9"),
        sale("S3", "2024-01-02", 10, status="Perdida", customer=None)])
    star = Star.from_raw(spark, folder)
    assert records.clean_sales(star, str(tmp_path)).count() == 3
    clean = records.read_clean(star, str(tmp_path)).collect()
    assert [(r.sale_id, r.status, r.zone) for r in clean] == [("S1", "Completada", "Sur")]
    aside = records.read_clean(star, str(tmp_path), records.QUARANTINE).collect()
    assert {r.sale_id: r.reasons for r in aside} == {"S2": ["calendar", "product"], "S3": ["status"]}


def test_customers_are_not_broadcast_to_their_sales(spark):
    star = Star.from_raw(spark, write_tables(spark, [sale("S1", "2024-01-02", 10)]))
    plan = records.checked_sales(star)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [customer_id" in plan and "BroadcastHashJoin [customer_id" not in plan


def test_a_second_cleaning_without_quarantined_sales_empties_that_table(spark, tmp_path):
    for product_id, aside in (("P9", 1), ("P1", 0)):
        star = Star.from_raw(spark, write_tables(spark, [sale("S1", "2024-01-02", 10, product=product_id)]))
        records.clean_sales(star, str(tmp_path))
        assert records.read_clean(star, str(tmp_path), records.QUARANTINE).count() == aside


def test_history_as_of_any_moment(spark, tmp_path):
    first = sale("S1", "2024-01-02", 10, status="Pendiente", loaded="2024-01-02T10:00:00")
    folder = write_tables(spark, [
        sale("S1", "2024-01-02", 12, loaded="2024-01-05T10:00:00"), first, first,
        sale("S2", "2024-01-03", 5, loaded="2024-01-03T10:00:00")])
    history = records.sale_history(Star.from_raw(spark, folder), str(tmp_path))
    assert history.count() == 3
    known = {m: sorted((r.sale_id, r.version) for r in records.as_of(history, m).collect())
             for m in ("2024-01-01", "2024-01-02 10:00:00", "2024-01-04", "2024-01-05 10:00:00")}
    assert list(known.values()) == [[], [("S1", 1)], [("S1", 1), ("S2", 1)], [("S1", 2), ("S2", 1)]]
    assert history.where("version = 2").first().changed == ["amount", "status", "unit_price"]


def test_bridge_effects_add_up(spark, sf001):
    bridge = jobs.revenue_bridge(spark, sf001)
    gap = F.col("volume_effect") + F.col("price_effect") + F.col("assortment_effect") - (F.col("revenue_2024") - F.col("revenue_2023"))
    assert bridge.where(F.abs(gap) > 0.01).count() == 0


def test_customer_who_returns_joins_again(spark):
    folder = write_tables(spark, [sale("S1", "2023-01-31", 10), sale("S2", "2023-05-01", 5), sale("S3", "2025-02-01", None, customer=None)])
    rows = jobs.active_customer_base(spark, folder).collect()
    assert len(rows) == 26
    assert [(r.active, r.joined, r.lapsed) for r in rows[:8]] == [
        (1, 1, 0), (1, 0, 0), (1, 0, 0), (0, 0, 1), (1, 1, 0), (1, 0, 0), (1, 0, 0), (0, 0, 1)]
    assert float(rows[11].revenue_12m) == 15 and float(rows[12].revenue_12m) == 5 and float(rows[-1].revenue_12m) == 0


def test_forecast_is_near_the_actual_quarter(spark, sf001):
    found = jobs.demand_forecast(spark, sf001).toPandas()
    assert len(found) == 240 * 3 and (found.forecast_units >= 0).all()
    monthly = found.groupby("year_month")[["forecast_units", "actual_units"]].sum()
    assert ((monthly.forecast_units / monthly.actual_units - 1).abs() <= 0.2).all()
    assert (found.forecast_units - found.actual_units).abs().sum() <= 0.6 * found.actual_units.sum()


def test_forecast_ignores_the_sales_to_come(spark):
    past = [sale("S1", "2023-10-05", 10, quantity=4), sale("S2", "2024-09-05", 10, quantity=2)]
    products = [product("P1"), product("P2")]

    def forecast(sales):
        star = Star.from_raw(spark, write_tables(spark, sales, products=products))
        return {(r.product_id, r.year_month): (r.forecast_units, r.actual_units) for r in outlook.demand_forecast(star).collect()}

    before, after = forecast(past), forecast(past + [sale("S3", "2024-10-01", 10, quantity=9, product="P2")])
    assert {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in after.items()}
    assert before["P1", "2024-10"] == (4.0, 0) and before["P1", "2024-11"] == (3.0, 0)
    assert after["P2", "2024-10"] == (0.0, 9)


def test_no_sales_at_all(spark):
    folder = write_tables(spark, [])
    for name in ("revenue_bridge", "active_customer_base", "reorder_due", "product_affinity"):
        assert getattr(jobs, name)(spark, folder).count() == 0
    assert {r.forecast_units for r in jobs.demand_forecast(spark, folder).collect()} == {0.0}


@pytest.mark.parametrize("name", ["rfm_customers", "scalar_subquery", "payment_mix", "reorder_due"])
def test_sales_are_not_read_again_for_the_result(spark, sf0001, name):
    assert not [f for f in getattr(jobs, name)(spark, sf0001).inputFiles() if "sale_facts" in f]
