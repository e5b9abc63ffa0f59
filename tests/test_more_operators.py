"""Date-range JDBC splits, seasonal date weights, sale assembly, literal dimensions, extra queries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import jobs, reference_sql
from salesmart.operators.calendar import calendar
from salesmart.operators.pricing import assemble_sales
from salesmart.operators.sampling import date_weights
from salesmart.schema import SALES_AGENTS
from salesmart.sources.jdbc import column_types, date_splits
from salesmart.sources.literal import dimension
from tests.helpers import assert_same


@pytest.mark.parametrize("name", ["payment_mix", "load_latency_by_month", "weekday_revenue"])
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", ["payment_mix", "load_latency_by_month", "weekday_revenue"])
def test_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, reference_sql(name))


@pytest.mark.parametrize("parts", [1, 2, 3, 7])
def test_date_splits_cover_each_row_once(spark, parts):
    # Made-up hire dates, including dates outside the split range, edges and a null.
    days = [dt.date(2019, 12, 31), dt.date(2020, 1, 1), dt.date(2021, 6, 30), dt.date(2021, 7, 1),
            dt.date(2022, 12, 31), dt.date(2024, 3, 3), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, hire_date date")
    preds = date_splits("hire_date", dt.date(2020, 1, 1), dt.date(2022, 12, 31), parts)
    assert len(preds) == parts + 1
    seen = []
    for p in preds:
        seen.extend(r.id for r in df.where(p).collect())
    assert sorted(seen) == list(range(len(days)))


def test_column_types_keep_decimals_and_dates():
    text = column_types(SALES_AGENTS)
    assert "monthly_target DECIMAL(12,2)" in text and "hire_date DATE" in text


def test_date_weights_sum_to_one_and_skip_weekends(spark):
    w = date_weights(calendar(spark, "2023-01-01", "2024-12-31"), [1.0] * 11 + [2.0], by_year={2024: 1.15})
    assert abs(w.agg(F.sum("weight")).first()[0] - 1.0) < 1e-9
    assert w.where("is_weekend = 1 AND weight > 0").count() == 0
    jan23 = w.where("date = DATE '2023-01-02'").first().weight
    jan24 = w.where("date = DATE '2024-01-02'").first().weight
    dec23 = w.where("date = DATE '2023-12-04'").first().weight
    assert abs(jan24 / jan23 - 1.15) < 1e-9 and abs(dec23 / jan23 - 2.0) < 1e-9


def test_assemble_sales_formats_ids_and_takes_agent_zone(spark):
    # Made-up priced lines.
    lines = spark.createDataFrame(
        [(7, dt.date(2023, 5, 2), "C1", "P1", "A1", 2, Decimal("10.00"), Decimal("0.00"), Decimal("20.00"),
          "Efectivo", "Completada"),
         (10 ** 13, dt.date(2023, 5, 3), "C1", "P1", "A9", 1, Decimal("5.00"), Decimal("0.00"), Decimal("5.00"),
          "Cheque", "Anulada")],
        "line_id long, sale_date date, customer_id string, product_id string, agent_id string, quantity int, "
        "unit_price decimal(12,2), discount decimal(5,2), amount decimal(14,2), payment_type string, status string")
    agents = spark.createDataFrame([("A1", "Centro")], "agent_id string, zone string")
    rows = {r.sale_id: r for r in assemble_sales(lines, agents).collect()}
    assert rows["VT000000000007"].zone == "Centro"
    assert rows["VT10000000000000"].zone is None


def test_literal_dimension_rejects_repeated_keys(spark):
    schema = T.StructType([T.StructField("zone", T.StringType()), T.StructField("role", T.StringType())])
    assert dimension(spark, [("Sur", "Sur y Oeste"), ("Oeste", "Sur y Oeste")], schema).count() == 2
    with pytest.raises(ValueError):
        dimension(spark, [("Sur", "a"), ("Sur", "b")], schema)


@pytest.mark.parametrize("n", [1, 2, 3, 5, 9, 20])
def test_top_ranked_matches_global_rank(spark, n):
    from pyspark.sql import Window

    from salesmart.operators.ranking import top_ranked

    # Values with ties at several cuts, nulls, and fewer rows than the largest n.
    values = [50, 40, 40, 40, 30, None, 20, 20, None, 10]
    df = spark.createDataFrame([(f"K{i}", v) for i, v in enumerate(values)], "key string, v int").repartition(4)
    got = sorted(tuple(r) for r in top_ranked(df, n, "v").collect())
    full = df.withColumn("rank", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    want = sorted(tuple(r) for r in full.where(F.col("rank") <= n).collect())
    assert got == want
    assert top_ranked(df.where("v > 100"), n, "v").count() == 0
