"""Load checks over the whole star: schema conformance, keys, references, counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from salesmart.operators import pricing, quality
from salesmart.plans.star import Star
from salesmart.schema import PRIMARY_KEYS

CONFORM_TABLES = ("sale_facts", "customer_accounts", "product_catalog", "sales_agents")


def conform_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Declared-type, null and text-length counts for every column of the raw tables."""
    out = None
    for name in CONFORM_TABLES:
        part = quality.conform(tables[name], name)
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", "column_name")


def primary_key_check(star: Star) -> DataFrame:
    """Null or repeated primary keys in each raw table."""
    out = None
    for name, key in PRIMARY_KEYS.items():
        part = quality.key_violations(star.raw[name], name, key)
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", "key_value")


def foreign_key_check(star: Star) -> DataFrame:
    """Current sales referencing a customer, product, agent or date with no dimension row."""
    return quality.orphans(star.sales, {
        "customer": (star.raw["customer_accounts"], "customer_id", "customer_id"),
        "product": (star.products, "product_id", "product_id"),
        "agent": (star.agents, "agent_id", "agent_id"),
    }, calendar=(star.calendar_start, star.calendar_end)).orderBy("relationship", "key_value")


def table_counts(star: Star) -> DataFrame:
    """Raw and published rows per table."""
    members = star.members.select("user_login", "role_name").distinct()
    return quality.row_counts(star.spark, {
        "sale_facts": (star.raw["sale_facts"], star.sales),
        "customer_accounts": (star.raw["customer_accounts"], star.customers),
        "product_catalog": (star.raw["product_catalog"], star.products),
        "sales_agents": (star.raw["sales_agents"], star.agents),
        "role_members": (star.raw["role_members"], members),
        "calendar": (None, star.calendar),
    })


def discount_tier_audit(star: Star) -> DataFrame:
    return pricing.discount_tier_audit(star.sales).orderBy("sale_id")


def line_pricing_audit(star: Star) -> DataFrame:
    return pricing.line_pricing_audit(star.sales, star.products).orderBy("sale_id", "check")


def sale_zone_audit(star: Star) -> DataFrame:
    return pricing.sale_zone_audit(star.sales, star.agents).orderBy("sale_id")
