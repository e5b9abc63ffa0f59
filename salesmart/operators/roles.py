"""Row-level access: report roles see the sales of their zones.

The predicate is on the zone stored on the sale, matched ignoring case and
trailing spaces. It filters the fact only; dimensions stay whole, so other
zones' agents and targets remain visible. This filters data for reports;
it does not stop someone who can read the files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import loose

# Report roles and the sale zones each one sees.
ROLE_ZONES: dict[str, tuple[str, ...]] = {
    "Metropolitana": ("Metropolitana",),
    "Centro": ("Centro",),
    "Norte": ("Noroeste", "Noreste"),
    "Sur y Oeste": ("Sur", "Oeste"),
}
# The role that sees every sale, null zones included.
UNRESTRICTED = "Gerencia General"
ROLES = (*ROLE_ZONES, UNRESTRICTED)


def policy(spark: SparkSession, role_zones: Mapping[str, Iterable[str]] = ROLE_ZONES) -> DataFrame:
    """(role_name, zone_key) for the filtered roles; zone_key is folded for matching."""
    rows = [(role, zone.rstrip().lower()) for role, zones in role_zones.items() for zone in zones]
    return spark.createDataFrame(rows, "role_name string, zone_key string")


def canonical_role(name_col) -> F.Column:
    """The defined role a grant names, ignoring case and surrounding spaces; null if undefined."""
    key = F.lower(F.trim(name_col))
    expr = None
    for role in ROLES:
        test = key == role.lower()
        expr = F.when(test, role) if expr is None else expr.when(test, role)
    return expr


def for_roles(sales: DataFrame, roles: Iterable[str],
              role_zones: Mapping[str, Iterable[str]] = ROLE_ZONES) -> DataFrame:
    """Sales visible to any of ``roles``; an unknown role raises."""
    roles = list(roles)
    for r in roles:
        if r != UNRESTRICTED and r not in role_zones:
            raise ValueError(f"undefined role {r!r}")
    if UNRESTRICTED in roles:
        return sales
    keys = sorted({z.rstrip().lower() for r in roles for z in role_zones[r]})
    return sales.where(loose("zone").isin(keys))


def with_roles(sales: DataFrame, role_zones: Mapping[str, Iterable[str]] = ROLE_ZONES) -> DataFrame:
    """Each sale once per role that sees it (at most one filtered role plus the unrestricted one).

    Lets one pass compute a result for every role: group by ``role_name``.
    """
    zone = loose("zone")
    seeing = [F.when(zone.isin([z.rstrip().lower() for z in zones]), F.lit(role)) for role, zones in role_zones.items()]
    roles = F.array_compact(F.array(F.lit(UNRESTRICTED), *seeing))
    return sales.withColumn("role_name", F.explode(roles))
