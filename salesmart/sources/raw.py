"""Read the raw exports with their declared schemas.

Each raw table is one Parquet dataset ``<folder>/<table>.parquet``. The
declared schema is passed to the reader, so a file whose physical types
disagree fails at read time instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.schema import RAW_TABLES


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table, typed as declared."""
    return spark.read.schema(RAW_TABLES[table]).parquet(table_path(folder, table))


def read_physical(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table with the types stored in its files, for schema checks."""
    return spark.read.parquet(table_path(folder, table))
