"""Load the raw exports into the published star, and keep it current.

``load`` reads the exports with their declared types, keeps each sale's
current version, writes fact, calendar and dimensions as tables under one
folder and checks what it wrote; a rerun (also after a stop) leaves the same
tables. ``merge_batches`` applies export batches of
sale versions to the published fact, newest ``loaded_at`` winning.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.versions import latest_per_key
from salesmart.plans import checks
from salesmart.plans.star import Star
from salesmart.schema import SALES_COLUMNS
from salesmart.sources.catalog import publish
from salesmart.sources.csv import read_csv, write_csv
from salesmart.sources.kept import SALE_COLUMNS, KeptSales


def source_tag(folder: str) -> str:
    """A short stable tag of an input folder, naming the state kept for it."""
    return hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]


def star_tables(star: Star) -> dict[str, DataFrame]:
    """The five published tables: sales fact, calendar and three dimensions."""
    return {
        "sales": star.sales.select(*SALES_COLUMNS),
        "calendar": star.calendar,
        "customers": star.customers,
        "products": star.products,
        "agents": star.agents,
    }


def load(star: Star, root: str) -> DataFrame:
    """Publish the star and its load reports under ``root``; return the published fact.

    The fact is written partitioned by sale month so that month slicers
    prune files. Key violations, orphans and row counts of the fact just
    written lie next to the tables. A rerun replaces all of them, so a
    result of an earlier run must have been read by then.
    """
    sales = star.sales.select(*SALES_COLUMNS).withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
    sales.write.mode("overwrite").partitionBy("sale_month").parquet(os.path.join(root, "sales"))
    published = star.with_sales(star.spark.read.parquet(os.path.join(root, "sales")).select(*SALES_COLUMNS))
    datasets = {
        "calendar": star.calendar,
        "customers": star.customers,
        "products": star.products,
        "agents": star.agents,
        "key_violations": checks.primary_key_check(published),
        "orphans": checks.foreign_key_check(published),
        "row_counts": checks.table_counts(published),
    }
    for name, df in datasets.items():
        df.write.mode("overwrite").parquet(os.path.join(root, name))
    return published.sales


def published_star(spark: SparkSession, root: str, folder: str) -> Star:
    """The star as last written by ``load`` under ``root``, over the raw exports in ``folder``.

    Load once, then run many analyses: they read the kept current fact
    (one file set per sale month, so date filters skip row groups) instead
    of picking current versions from the raw exports again. The calendar spans
    the days that it had then.
    """
    try:
        sales, customers, days = (spark.read.parquet(os.path.join(root, name)) for name in ("sales", "customers", "calendar"))
    except AnalysisException as missing:
        raise ValueError(f"no star has been loaded under {root}") from missing
    start, end = days.agg(F.min("date").cast("string"), F.max("date").cast("string")).first()
    return Star.from_kept(spark, folder, sales.select(*SALES_COLUMNS), customers, start, end)


def publish_star(star: Star, database: str, location: str) -> DataFrame:
    """Replace the five star tables in ``database``; read back rows and columns per table."""
    spark = star.spark
    names = publish(spark, star_tables(star), database, location)
    counts = []
    for qualified, name in zip(names, star_tables(star)):
        t = spark.table(qualified)
        counts.append(t.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count",
                              F.lit(len(t.columns)).cast("int").alias("column_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_csv(star: Star, root: str) -> DataFrame:
    """Write each published table as a CSV folder; report rows and an exact round trip.

    The rows are summed up while they are written, so they are neither kept nor computed again to be compared.
    """
    spark = star.spark
    results = []
    for name, df in star_tables(star).items():
        if name == "calendar":
            continue
        path, source = os.path.join(root, name), Observation()
        write_csv(df.observe(source, *row_sums(df)), path)
        back = read_csv(spark, path, df.schema).agg(*row_sums(df)).first().asDict()
        results.append((name, back["rows"], back == source.get))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, round_trip_equal boolean")


def row_sums(df: DataFrame) -> list[Column]:
    """Aggregates that are equal for two frames with the same multiset of rows, in any order.

    They count the rows and add up two 64-bit hashes of each. Frames that
    differ in any value or in how often a row comes have other sums, save for a
    chance of about 1 in 2^128. A column's number is hashed before its value,
    so a null differs from every value and can't be taken for its neighbour's.
    """
    values = [part for i, name in enumerate(df.columns) for part in (F.lit(i), F.col(name))]
    return [F.count(F.lit(1)).alias("rows"),
            *[F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (0, 1)]]


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same multiset of rows (nulls compare equal), without a shuffle of the rows."""
    return a.agg(*row_sums(a)).first() == b.agg(*row_sums(b)).first()


def batch_day(loaded_at: F.Column) -> F.Column:
    """An export batch is the UTC calendar day of ``loaded_at`` (the session time zone is UTC)."""
    return F.date_format(loaded_at, "yyyy-MM-dd")


def merge_batches(spark: SparkSession, source: DataFrame, root: str,
                  max_batches: int | None = None, only: list[str] | None = None) -> DataFrame:
    """Upsert pending export batches into the merged fact under ``root``.

    Each batch is listed with its row count and latest load time. A batch seen before is skipped; one that has grown since, because
    its day was still being exported, is applied again. Neither loses nor
    double counts a sale, also after a stop. Taking the newest
    version per sale is associative, commutative and idempotent, so
    applying several pending batches at once gives the same table as
    applying them one by one in day order. ``max_batches`` bounds the
    batches at once (the earliest first); ``only`` restricts to some days.

    The merged fact is kept by month, and only the months that the batches
    touch are rewritten.
    """
    kept = KeptSales(spark, root)
    applied = kept.resume()
    days = source.groupBy(batch_day(F.col("loaded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").cast("string").alias("latest"))
    # One row per export day: bounded by the number of days in the data.
    tags = {r["day"]: f"{r['day']} rows={r['rows']} latest={r['latest']}" for r in days.collect()}
    pending = sorted(d for d, tag in tags.items() if tag not in applied)
    if only is not None:
        pending = [d for d in pending if d in set(only)]
    if max_batches is not None:
        pending = pending[:max_batches]
    if pending:
        picked = spark.createDataFrame([(d,) for d in pending], "day string")
        batch = source.join(F.broadcast(picked), batch_day(source["loaded_at"]) == picked["day"], "left_semi")
        kept.apply(latest_per_key(batch.select(*SALE_COLUMNS)), [tags[d] for d in pending])
    return kept.sales()
