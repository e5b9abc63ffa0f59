"""Integrity checks of the raw exports: declared types, keys and references.

Parquet tables enforce neither primary keys nor non-null columns, so these
checks stand in for the relational schema's constraints. Each returns a
DataFrame of violations (or counts) instead of raising, so a load can
report everything it found in one run.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from salesmart.schema import PRIMARY_KEYS, RAW_TABLES, TEXT_LIMITS


def not_representable(value: Column, delivered: DataType, declared: DataType) -> Column:
    """Whether a non-null value is lost or changed (rounded) by its declared type."""
    kept = value.try_cast(declared)
    lost = kept.isNull()
    if isinstance(delivered, NumericType):
        lost = lost | (kept.try_cast(delivered) != value)
    return value.isNotNull() & lost


def conform(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, nulls, values that the declared type can't hold, over-long text.

    One pass over the table; the per-column counts are then unpivoted.
    """
    declared = RAW_TABLES[table]
    limits = TEXT_LIMITS.get(table, {})
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in declared.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__nulls"))
        aggs.append(F.count_if(not_representable(c, df.schema[field.name].dataType, field.dataType)).alias(f"{field.name}__cast"))
        limit = limits.get(field.name)
        over = F.count_if(F.char_length(c.cast("string")) > limit) if limit else F.lit(0)
        aggs.append(over.alias(f"{field.name}__over"))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(f"{field.name}__nulls").cast("bigint").alias("null_values"),
            F.col(f"{field.name}__cast").cast("bigint").alias("cast_failures"),
            F.lit(limits.get(field.name)).cast("int").alias("max_length"),
            F.col(f"{field.name}__over").cast("bigint").alias("over_length"),
        )
        for field in declared.fields
    ])
    return counts.select(F.col("_rows").cast("bigint").alias("rows"), F.explode(rows).alias("c")).select(
        F.lit(table).alias("table_name"), "c.column_name", "rows",
        "c.null_values", "c.cast_failures", "c.max_length", "c.over_length",
    )


def key_violations(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """Null or repeated key values with their row count and distinct-row count.

    Rows are first counted by key alone. Whole rows are compared only for
    the keys found, and equal ones collapse before they are shuffled.
    """
    key = key or PRIMARY_KEYS[table]
    found = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences")).where(
        F.col("key_value").isNull() | (F.col("occurrences") > 1))
    rows = df.join(found, F.col(key).cast("string").eqNullSafe(F.col("key_value")))
    different = rows.groupBy("key_value", "occurrences", *df.columns).agg(F.lit(1)).groupBy("key_value", "occurrences").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return different.select(F.lit(table).alias("table_name"), "key_value", "occurrences", "distinct_rows")


def orphans(sales: DataFrame, dims: Mapping[str, tuple[DataFrame, str, str]],
            calendar: tuple[str, str] | None = None) -> DataFrame:
    """Non-null references of current sales without a dimension row, with sale counts.

    ``dims`` maps a relationship name to (dimension, fact column, dimension
    key). One pass over the sales counts them per relationship and referenced
    value, so the anti-join sees one row per distinct value.
    """
    def reference(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("relationship"), value.cast("string").alias("key_value"))

    references = [reference(name, F.col(fk)) for name, (_, fk, _) in dims.items()]
    if calendar:
        start, end = (F.to_date(F.lit(d)) for d in calendar)
        references.append(reference("calendar", F.when(~F.col("sale_date").between(start, end),
                                                       F.date_format("sale_date", "yyyy-MM-dd"))))
    counts = sales.select(F.inline(F.array(*references))).where("key_value IS NOT NULL") \
        .groupBy("relationship", "key_value").agg(F.count(F.lit(1)).cast("bigint").alias("sales"))
    known = reduce(DataFrame.unionByName, [
        dim.select(F.lit(name).alias("relationship"), F.col(key).cast("string").alias("key_value"))
        for name, (dim, _, key) in dims.items()])
    return counts.join(known, ["relationship", "key_value"], "left_anti")


def row_counts(spark: SparkSession, counts: Mapping[str, tuple[DataFrame | None, DataFrame | None]]) -> DataFrame:
    """One row per table: raw and published row counts (null where a side is absent).

    Each count is a distributed aggregate; the per-table one-row results are
    stacked with ``unionByName``.
    """
    frames = []
    for name, (raw, published) in counts.items():
        r = raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows")) if raw is not None else \
            spark.range(1).select(F.lit(None).cast("bigint").alias("raw_rows"))
        p = published.agg(F.count(F.lit(1)).cast("bigint").alias("published_rows")) if published is not None else \
            spark.range(1).select(F.lit(None).cast("bigint").alias("published_rows"))
        frames.append(r.crossJoin(p).select(F.lit(name).alias("table_name"), "raw_rows", "published_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
