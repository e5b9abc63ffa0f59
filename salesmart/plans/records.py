"""Tables of single sales kept for others: the cleaned sales and the sale history."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import CANCELLED, COMPLETED, PENDING, loose
from salesmart.plans.star import Star
from salesmart.plans.steps import join_customers
from salesmart.schema import SALE_FACTS

# The one spelling of every label that reports use.
LABELS = {
    "status": [COMPLETED, CANCELLED, PENDING],
    "zone": ["Metropolitana", "Centro", "Noroeste", "Noreste", "Sur", "Oeste"],
    "payment_type": ["Transferencia bancaria", "Tarjeta de débito", "Tarjeta de crédito", "Cheque diferido", "Efectivo"],
}
SALE_COLUMNS = [f.name for f in SALE_FACTS.fields]
CLEAN, QUARANTINE = "clean", "quarantine"


def spelled(name: str) -> Column:
    """The column's label in its one spelling; a value that is no label stays as it is."""
    return F.coalesce(*[F.when(loose(name) == label.lower(), label) for label in LABELS[name]], F.col(name))


def checked_sales(star: Star) -> DataFrame:
    """Every current sale with its labels in one spelling and the reasons to set it aside.

    Reasons are the names, sorted, of what is unknown: a label, a customer,
    product or agent without a dimension row, or a date outside the calendar.
    Nulls are no reason.
    """
    sales = star.sales.select(*SALE_COLUMNS).withColumns({name: spelled(name) for name in LABELS})
    sales = join_customers(sales, star.customers.select("customer_id", F.lit(True).alias("_customer")), "left") \
        .join(star.products.select("product_id", F.lit(True).alias("_product")), "product_id", "left") \
        .join(star.agents.select("agent_id", F.lit(True).alias("_agent")), "agent_id", "left")
    unknown = {name: ~F.col(name).isin(labels) for name, labels in LABELS.items()}
    unknown |= {name: F.col(f"{name}_id").isNotNull() & F.col(f"_{name}").isNull() for name in ("customer", "product", "agent")}
    unknown["calendar"] = ~F.col("sale_date").between(*[F.to_date(F.lit(d)) for d in (star.calendar_start, star.calendar_end)])
    reasons = F.array_compact(F.array(*[F.when(unknown[name], name) for name in sorted(unknown)]))
    return sales.select(*SALE_COLUMNS, reasons.alias("reasons"))


def clean_sales(star: Star, root: str) -> DataFrame:
    """Write the sales without reasons to a clean table and the others to a quarantine table; return both.

    Both are written in one pass below ``root``, as two partitions of one
    table, so a sale is always in exactly one of them; see ``read_clean``.
    """
    verdict = F.when(F.size("reasons") == 0, CLEAN).otherwise(QUARANTINE)
    checked_sales(star).withColumn("verdict", verdict).write.mode("overwrite").partitionBy("verdict").parquet(
        os.path.join(root, "checked_sales"))
    return _checked(star, root).drop("verdict")


def _checked(star: Star, root: str) -> DataFrame:
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALE_FACTS.fields)
    return star.spark.read.schema(f"{kinds}, reasons array<string>, verdict string").parquet(os.path.join(root, "checked_sales"))


def read_clean(star: Star, root: str, table: str = CLEAN) -> DataFrame:
    """The clean or the quarantine table as last written below ``root``."""
    return _checked(star, root).where(F.col("verdict") == table).drop("verdict")


def versions_of_sales(star: Star) -> DataFrame:
    """Every version of each sale with its number, period of validity and the columns that changed.

    Repeated deliveries of a version count once. A sale has few versions, so
    no window is large.
    """
    others = [c for c in SALE_COLUMNS if c not in ("sale_id", "loaded_at")]
    # Dealt by sale first, so that removing repeats and the window need no further shuffle.
    versions = star.raw["sale_facts"].select(*SALE_COLUMNS).repartition("sale_id").dropDuplicates(["sale_id", "loaded_at"])
    in_order = Window.partitionBy("sale_id").orderBy("loaded_at")
    versions = versions.select(
        "*", F.row_number().over(in_order).alias("version"), F.lead("loaded_at").over(in_order).alias("valid_to"),
        F.lag(F.struct(*others)).over(in_order).alias("_before"))
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), c) for c in sorted(others)]
    return versions.select(
        "sale_id", *others, "version", F.col("loaded_at").alias("valid_from"), "valid_to",
        F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed)))
        .alias("changed"))


def sale_history(star: Star, root: str) -> DataFrame:
    """Write the history of all sales as a table below ``root`` and return it."""
    path, history = os.path.join(root, "sale_history"), versions_of_sales(star)
    history.write.mode("overwrite").parquet(path)
    return star.spark.read.schema(history.schema).parquet(path)


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The sales as known at ``moment`` (UTC), each once."""
    at = F.to_timestamp(F.lit(moment))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
