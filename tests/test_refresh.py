"""Report refresh per role: every dataset written for every role, consistent with the role filter."""

from __future__ import annotations

import os

from salesmart import jobs
from salesmart.operators.roles import ROLES, for_roles
from salesmart.plans import refresh
from salesmart.plans.measures import evaluate
from salesmart.plans.star import Star, summed_sales
from salesmart.session import work_folder, written
from tests.builders import agent, sale, write_tables
from tests.helpers import normalised


def test_refresh_writes_every_dataset_for_every_role(spark, sf0001):
    root = work_folder(spark, "refresh-test", fresh=True)
    star = Star.from_raw(spark, sf0001)
    summary = refresh.refresh_by_role(star, root)
    pairs = {(r.role_name, r.dataset) for r in summary.collect()}
    assert {d for _, d in pairs} == set(refresh.DATASETS)
    kpis = spark.read.parquet(os.path.join(root, "exec_kpis"))
    by_role = {r.role_name: r.revenue for r in kpis.collect()}
    assert set(by_role) == set(ROLES)
    seen = {r.role_name: r.revenue for r in jobs.role_filter(spark, sf0001).collect()}
    assert by_role == seen
    # Computed for all roles at once, each dataset is what the role alone would see.
    kept = star.with_sales(written(for_roles(star.sales, ["Norte"]), "north"))
    for name, build in refresh.DATASETS.items():
        alone = build(kept)
        found = spark.read.parquet(os.path.join(root, name)).where("role_name = 'Norte'").select(*alone.columns)
        assert normalised(found.collect()) == normalised(alone.collect()), name


def test_measures_read_summed_sales_that_have_their_columns(spark):
    star = Star.from_raw(spark, write_tables(spark, [
        sale("S1", "2024-01-02", 10), sale("S2", "2024-01-02", 20, quantity=3), sale("S3", "2024-01-02", 5, status="Anulada")],
        agents=[agent("A1")]))
    none = star.sales.where("sale_id IS NULL")
    summed = star.with_sales(none, summed=(summed_sales(star.sales, "sale_date", "agent_id"),))
    measures = ["revenue", "transactions", "units_sold", "cancellation_rate"]
    found = evaluate(summed, measures, by=["agent_name", "year"]).collect()
    assert found == evaluate(star, measures, by=["agent_name", "year"]).collect() and found[0].transactions == 2
    assert evaluate(summed, ["revenue"], by=["category"]).count() == 0  # these sums have no products
