"""Declared schemas of the raw exports and of the published star.

Nothing is inferred: every read names its schema here. Text limits are the
column lengths of the star's relational schema; keys are widened and carry
no limit.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALE_FACTS = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("quantity", T.ShortType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount", T.DecimalType(5, 2)),
    T.StructField("amount", T.DecimalType(14, 2)),
    T.StructField("payment_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CUSTOMER_ACCOUNTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("signup_date", T.DateType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("list_price", T.DecimalType(12, 2)),
    T.StructField("unit_cost", T.DecimalType(12, 2)),
])

SALES_AGENTS = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("agent_name", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("monthly_target", T.DecimalType(12, 2)),
    T.StructField("hire_date", T.DateType()),
])

ROLE_MEMBERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("role_name", T.StringType()),
    T.StructField("granted_at", T.TimestampType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "sale_facts": SALE_FACTS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "product_catalog": PRODUCT_CATALOG,
    "sales_agents": SALES_AGENTS,
    "role_members": ROLE_MEMBERS,
}

# Primary key of each raw table.
PRIMARY_KEYS: dict[str, str] = {
    "sale_facts": "sale_id",
    "customer_accounts": "customer_id",
    "product_catalog": "product_id",
    "sales_agents": "agent_id",
    "role_members": "member_id",
}

# Declared maximum text lengths (characters) of the star's relational schema.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "customer_accounts": {"customer_name": 150, "segment": 15, "city": 50, "region": 20},
    "product_catalog": {"product_name": 100, "category": 30, "subcategory": 30},
    "sales_agents": {"agent_name": 100, "zone": 30, "manager": 100},
    "sale_facts": {"zone": 30, "payment_type": 25, "status": 12},
}

# Columns of the published sales fact: the raw columns plus two status flags.
SALES_COLUMNS = [f.name for f in SALE_FACTS.fields] + ["is_completed", "is_cancelled"]
