"""Publish the star's tables into a catalog namespace.

The namespace is created when missing, with its location in the shared
folder; each table is replaced whole, so nothing from an earlier
publication remains.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, location: str) -> list[str]:
    """Create ``database`` if missing and replace each table; returns qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = []
    for name, df in tables.items():
        qualified = f"`{database}`.`{name}`"
        df.write.mode("overwrite").format("parquet").saveAsTable(qualified)
        names.append(qualified)
    return names
