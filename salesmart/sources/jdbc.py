"""Relational database import and export through Spark's JDBC source.

Reads are split into date ranges read in parallel: the ranges are
half-open and the first and last are unbounded, with null dates in their
own split, so no row is lost or read twice at an edge whatever the split
count. Writes replace a table and declare column types, so decimals keep
precision and scale and dates stay dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def date_splits(column: str, first: dt.date, last: dt.date, parts: int) -> list[str]:
    """WHERE predicates covering every row exactly once, nulls included.

    ``parts`` half-open ranges cut evenly over [first, last]; the first range
    has no lower bound and the last no upper bound, so dates outside
    [first, last] are still read once.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    span = (last - first).days + 1
    cuts = [first + dt.timedelta(days=span * i // parts) for i in range(1, parts)]
    bounds = [None, *cuts, None]
    preds = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        conds = []
        if lo is not None:
            conds.append(f"{column} >= DATE '{lo.isoformat()}'")
        if hi is not None:
            conds.append(f"{column} < DATE '{hi.isoformat()}'")
        preds.append(" AND ".join(conds) if conds else f"{column} IS NOT NULL")
    return preds + [f"{column} IS NULL"]


def column_types(schema: T.StructType) -> str:
    """``createTableColumnTypes`` text for a schema: decimals, dates and text as declared."""
    def sql(t: T.DataType) -> str:
        if isinstance(t, T.DecimalType):
            return f"DECIMAL({t.precision},{t.scale})"
        if isinstance(t, T.StringType):
            return "VARCHAR(1024)"
        return {T.DateType: "DATE", T.TimestampType: "TIMESTAMP", T.ShortType: "SMALLINT",
                T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.BooleanType: "BOOLEAN",
                T.DoubleType: "DOUBLE"}[type(t)]
    return ", ".join(f"{f.name} {sql(f.dataType)}" for f in schema.fields)


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType, split_column: str,
              first: dt.date, last: dt.date, parts: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``parts`` parallel date ranges and cast to the declared schema."""
    preds = date_splits(split_column, first, last, parts)
    df = spark.read.jdbc(url, table, predicates=preds, properties=properties or {})
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace ``table`` with ``df``, declaring its column types."""
    (df.write.mode("overwrite").option("createTableColumnTypes", column_types(df.schema))
     .jdbc(url, table, properties=properties or {}))
