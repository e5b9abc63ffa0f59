"""What each report role and each user sees.

All role results are computed in one pass over the fact: sales are first
reduced per folded zone (a handful of rows), then joined to the small role
policy. The unrestricted role's figures are the grand totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.labels import loose
from salesmart.functions.numbers import MONEY
from salesmart.operators.roles import ROLE_ZONES, UNRESTRICTED, canonical_role, policy, with_roles
from salesmart.plans import analyses
from salesmart.plans.star import Star


def _zone_totals(star: Star) -> DataFrame:
    ok = F.col("is_completed")
    return star.sales.groupBy(loose("zone").alias("zone_key")).agg(
        F.count(F.lit(1)).alias("visible_rows"),
        F.sum(F.when(ok, F.col("amount"))).alias("revenue"),
        F.sum(F.when(ok, F.lit(1))).alias("transactions"),
    )


def _sum_parts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum("visible_rows"), F.lit(0)).cast("bigint").alias("visible_rows"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("transactions").cast("bigint").alias("transactions"),
    )


def role_filter(star: Star) -> DataFrame:
    """Rows, revenue and transactions visible to each report role."""
    zones = _zone_totals(star)
    p = policy(star.spark)
    roles = star.spark.createDataFrame([(r,) for r in ROLE_ZONES], "role_name string")
    filtered = roles.join(p, "role_name", "left").join(zones, "zone_key", "left")
    filtered = _sum_parts(filtered, "role_name")
    everyone = _sum_parts(zones.withColumn("role_name", F.lit(UNRESTRICTED)), "role_name")
    return filtered.unionByName(everyone).orderBy("role_name")


def user_role_filter(star: Star) -> DataFrame:
    """Each user's defined roles and the sales visible under their union."""
    m = star.members.select(
        F.lower(F.trim("user_login")).alias("user_login"),
        canonical_role(F.col("role_name")).alias("role_name"),
    )
    users = m.select("user_login").distinct()
    grants = m.where(F.col("role_name").isNotNull()).distinct()
    roles = grants.groupBy("user_login").agg(F.array_sort(F.collect_set("role_name")).alias("roles"))
    zones = _zone_totals(star)
    p = policy(star.spark)
    limited = grants.join(p, "role_name").select("user_login", "zone_key").distinct()
    everyone = grants.where(F.col("role_name") == UNRESTRICTED).select("user_login").distinct()
    limited = limited.join(everyone, "user_login", "left_anti")
    part_limited = _sum_parts(limited.join(zones, "zone_key"), "user_login")
    part_all = everyone.crossJoin(F.broadcast(_sum_parts(zones)))
    seen = part_limited.unionByName(part_all)
    out = users.join(roles, "user_login", "left").join(seen, "user_login", "left")
    return out.select(
        "user_login",
        F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
        F.coalesce("visible_rows", F.lit(0)).cast("bigint").alias("visible_rows"),
        "revenue", "transactions",
    ).orderBy("user_login")


def role_revenue_reconciliation(star: Star) -> DataFrame:
    """Filtered roles plus unassigned zones must add up to the unrestricted revenue."""
    zones = _zone_totals(star)
    keys = sorted({z.rstrip().lower() for zs in ROLE_ZONES.values() for z in zs})
    assigned = F.col("zone_key").isin(keys)
    t = zones.agg(
        F.sum(F.when(assigned, F.col("revenue"))).cast(MONEY).alias("filtered_revenue"),
        F.sum(F.when(~assigned | F.col("zone_key").isNull(), F.col("revenue"))).cast(MONEY)
        .alias("unassigned_revenue"),
        F.sum("revenue").cast(MONEY).alias("unrestricted_revenue"),
    )
    balanced = (F.coalesce("filtered_revenue", F.lit(0)) + F.coalesce("unassigned_revenue", F.lit(0))
                == F.coalesce("unrestricted_revenue", F.lit(0)))
    return t.withColumn("balanced", balanced)


def role_monthly_growth(star: Star) -> DataFrame:
    """The monthly growth analysis as seen by each role, in one pass."""
    roled = star.with_sales(with_roles(star.sales))
    out = analyses.monthly_growth(roled, partition_by=("role_name",))
    return out.orderBy("role_name", "year_month")
