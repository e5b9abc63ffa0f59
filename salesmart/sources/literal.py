"""Dimensions from rows a caller supplies, typed and checked like the exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def dimension(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType, key: str | None = None) -> DataFrame:
    """A typed dimension from literal rows; a repeated or null key raises.

    Meant for small hand-maintained tables (zones, role policies, targets);
    the uniqueness check is a distributed aggregation.
    """
    df = spark.createDataFrame(list(rows), schema)
    key = key or schema.fields[0].name
    bad = df.groupBy(key).count().where(f"count > 1 OR `{key}` IS NULL").limit(1).collect()
    if bad:
        raise ValueError(f"key {key!r} is null or repeated: {bad[0][key]!r}")
    return df
