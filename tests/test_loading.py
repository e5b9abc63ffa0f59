"""Loading, publishing, CSV export and the batch merge: results, reruns and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import loading
from salesmart.plans.star import Star
from salesmart.schema import PRODUCT_CATALOG
from salesmart.session import cut_lineage
from salesmart.sources.csv import BOM, read_csv, write_csv
from tests.builders import sale, write_tables


def test_load_twice_gives_same_fact(spark, odd):
    first = cut_lineage(jobs.star_load(spark, odd))  # the second load replaces its files
    second = jobs.star_load(spark, odd)
    assert loading.same_rows(first, second)
    assert first.select("sale_id").distinct().count() == first.count()


@pytest.mark.parametrize("analysis", ["monthly_growth", "top_products", "rfm_segments", "cohort_retention"])
def test_analyses_over_published_star(spark, odd, analysis):
    from salesmart.plans import analyses

    root = tempfile.mkdtemp(prefix="star-", dir=os.environ.get("TMPDIR", "/tmp"))
    loading.load(Star.from_raw(spark, odd), root)
    kept = getattr(analyses, analysis)(loading.published_star(spark, root, odd))
    fresh = getattr(analyses, analysis)(Star.from_raw(spark, odd))
    assert kept.columns == fresh.columns
    assert loading.same_rows(kept, fresh)


def test_merge_rewrites_only_touched_months(spark):
    from salesmart.schema import SALE_FACTS
    from tests.builders import sale

    rows = [
        # Export day 2024-03-20: one sale in each of January, February and March.
        sale("S1", "2024-01-10", 100, loaded="2024-03-20T10:00:00"),
        sale("S2", "2024-02-10", 200, loaded="2024-03-20T10:00:00"),
        sale("S3", "2024-03-10", 300, loaded="2024-03-20T10:00:00"),
        # Export day 2024-03-21: S3 cancelled, S2's date corrected into March,
        # a new April sale exported twice (the later export wins).
        sale("S3", "2024-03-10", 300, status="Cancelada", loaded="2024-03-21T10:00:00"),
        sale("S2", "2024-03-11", 200, loaded="2024-03-21T11:00:00"),
        sale("S4", "2024-04-01", 40, loaded="2024-03-21T09:00:00"),
        sale("S4", "2024-04-01", 50, loaded="2024-03-21T12:00:00"),
        # Export day 2024-03-19, applied last: an older version of S1 that must lose.
        sale("S1", "2024-01-10", 90, loaded="2024-03-19T10:00:00"),
    ]
    source = spark.createDataFrame(rows, SALE_FACTS)
    root = tempfile.mkdtemp(prefix="merge-months-", dir=os.environ.get("TMPDIR", "/tmp"))

    def files(*months):
        found = loading.KeptSales(spark, root).sales().inputFiles()
        return {f for f in found if f.split("kept_month=")[1][:7] in months}

    loading.merge_batches(spark, source, root, only=["2024-03-20"])
    first = {m: files(m) for m in ("2024-01", "2024-02", "2024-03")}
    assert all(first.values())
    loading.merge_batches(spark, source, root, only=["2024-03-21"])
    # January is untouched; S2 stays where it was first kept, though its date is in March now.
    assert files("2024-01") == first["2024-01"] and files("2024-04")
    assert not files("2024-02") & first["2024-02"] and not files("2024-03") & first["2024-03"]
    second = files("2024-01", "2024-02", "2024-03", "2024-04")
    result = loading.merge_batches(spark, source, root)
    assert files("2024-01", "2024-02", "2024-03", "2024-04") == second

    got = sorted((r.sale_id, r.sale_date.isoformat(), float(r.amount), r.status) for r in result.collect())
    assert got == [("S1", "2024-01-10", 100.0, "Completada"), ("S2", "2024-03-11", 200.0, "Completada"),
                   ("S3", "2024-03-10", 300.0, "Cancelada"), ("S4", "2024-04-01", 50.0, "Completada")]


def test_a_stopped_merge_is_finished_by_the_next(spark, tmp_path):
    from salesmart.schema import SALE_FACTS
    from salesmart.streaming.ingest import DAILY
    from tests.builders import sale

    def batch(*rows):
        return spark.createDataFrame(rows, SALE_FACTS)

    kept = loading.KeptSales(spark, str(tmp_path), [DAILY])
    kept.apply(batch(sale("S1", "2024-01-10", 100), sale("S2", "2024-01-11", 50)), ["first"])
    finish, kept._finish = kept._finish, lambda batches: None  # stops before the rows are in place
    kept.apply(batch(sale("S1", "2024-01-10", 100, status="Anulada", loaded="2024-02-01T00:00:00")), ["second"])
    assert kept.batches() == {"first": True, "second": False}
    kept._finish = finish
    kept.apply(batch(sale("S3", "2024-01-12", 7)), ["third"])
    assert kept.batches() == {"first": True, "second": True, "third": True}
    assert {r.sale_id: r.status for r in kept.sales().collect()} == {"S1": "Anulada", "S2": "Completada", "S3": "Completada"}
    assert {(r.sale_date.day, float(r.revenue), r.transactions) for r in kept.rollup(DAILY).collect()} == {(11, 50.0, 1), (12, 7.0, 1)}


def test_csv_dialect_round_trip(spark):
    # Made-up product rows with quotes, commas, accents, spaces, a line break and nulls.
    rows = [("PR9001", 'Panel 27" 4K, edición', "Informática", "Pantallas", 100.5, None),
            ("PR9002", "  Cañón\nportátil ", "Equipos", "Proyección", 2800.0, 1300.25),
            ("PR9003", "", "Insumos", "Rollos", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string, "
                                     "subcategory string, list_price double, unit_cost double")
    df = df.select(*[F.col(c).cast(f.dataType).alias(c) for c, f in zip(df.columns, PRODUCT_CATALOG.fields)])
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "products")
    write_csv(df, path)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    raw = b"".join(open(os.path.join(path, p), "rb").read() for p in parts)
    assert raw.startswith(BOM.encode("utf-8")) and b"\r\n" in raw and b'""' in raw
    back = read_csv(spark, path, PRODUCT_CATALOG)
    assert back.columns == df.columns
    assert loading.same_rows(df, back)


def test_csv_export_keeps_no_second_copy_of_the_rows(spark, monkeypatch):
    def kept(*_, **__):
        raise AssertionError("the rows are kept a second time")

    folder = write_tables(spark, [sale("S1", "2024-01-02", 10), sale("S2", "2024-01-03", None, customer=None)], agents=[])
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", kept)
    found = {r.table_name: (r.rows_written, r.round_trip_equal) for r in jobs.csv_export(spark, folder).collect()}
    assert found == {"sales": (2, True), "customers": (1, True), "products": (1, True), "agents": (0, True)}


@pytest.mark.parametrize(("other", "same"), [
    ([("b", None), ("a", None), ("a", None)], True), ([("a", None), ("b", None), ("b", None)], False),
    ([("a", None), (None, "a"), ("b", None)], False), ([("a", ""), ("a", None), ("b", None)], False),
    ([("a", None), ("b", None)], False)])
def test_same_rows(spark, other, same):
    rows = [("a", None), ("a", None), ("b", None)]
    assert loading.same_rows(*[spark.createDataFrame(r, "x string, y string") for r in (rows, other)]) is same


def test_merge_takes_the_rest_of_a_day_seen_in_part(spark):
    from salesmart.schema import SALE_FACTS
    from tests.builders import sale

    day = [sale(f"S{i}", "2024-03-10", 10 + i, loaded=f"2024-03-20T{10 + i}:00:00") for i in range(6)]
    root = tempfile.mkdtemp(prefix="merge-part-", dir=os.environ.get("TMPDIR", "/tmp"))
    half, whole = (spark.createDataFrame(rows, SALE_FACTS) for rows in (day[:3], day))
    assert loading.merge_batches(spark, half, root).count() == 3
    assert loading.merge_batches(spark, whole, root).count() == 6
    assert loading.merge_batches(spark, half, root).count() == 6


def test_stream_with_a_new_checkpoint_applies_its_batches(spark):
    from salesmart.schema import SALE_FACTS
    from salesmart.streaming.ingest import start_ingest
    from tests.builders import sale

    base = tempfile.mkdtemp(prefix="stream-", dir=os.environ.get("TMPDIR", "/tmp"))
    for n in (1, 2):
        source = os.path.join(base, f"exports{n}")
        spark.createDataFrame([sale(f"S{n}", "2024-03-10", 10)], SALE_FACTS).coalesce(1).write.parquet(source)
        query, sink = start_ingest(spark, source, os.path.join(base, "tables"), os.path.join(base, f"checkpoint{n}"))
        query.awaitTermination()
        assert sink.sales().count() == n


def test_csv_with_swapped_headers_fails(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "swapped.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("product_id,category,product_name,subcategory,list_price,unit_cost\r\n")
        fh.write("PR1,a,b,c,2.00,1.00\r\n")
    with pytest.raises(Exception):
        read_csv(spark, path, PRODUCT_CATALOG).collect()


def test_csv_malformed_row_fails(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bad.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("product_id,product_name,category,subcategory,list_price,unit_cost\r\n")
        fh.write("PR1,a,b,c,not-a-number,1.00\r\n")
    with pytest.raises(Exception):
        read_csv(spark, path, PRODUCT_CATALOG).collect()


def test_published_star_needs_a_load(spark, odd):
    root = tempfile.mkdtemp(prefix="star-empty-", dir=os.environ.get("TMPDIR", "/tmp"))
    with pytest.raises(ValueError, match="no star has been loaded"):
        loading.published_star(spark, root, odd)
