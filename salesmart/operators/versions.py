"""Current versions of sale lines.

A sale line is exported again whenever it changes (a pending sale settles,
a completed one is cancelled or repriced); the version with the greatest
``loaded_at`` is the current one. Rows equal in ``sale_id`` and
``loaded_at`` are identical repeats and count once.

The pick is one shuffle on ``sale_id`` followed by a per-key top-1 (Spark
plans ``row_number() = 1`` as a window group limit, which also trims each
map-side partition before the shuffle). ``sale_id`` is near-unique, so no
key is hot here even when one customer holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.labels import is_cancelled, is_completed


def latest_per_key(df: DataFrame, key: str = "sale_id", order: str = "loaded_at",
                   before: Column | None = None) -> DataFrame:
    """The row with the greatest ``order`` per ``key``.

    ``before`` optionally restricts the candidate versions first (for
    example, versions loaded before a month close).
    """
    if before is not None:
        df = df.where(before)
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def current_sales(raw_sales: DataFrame) -> DataFrame:
    """Current version of every sale line with its status flags."""
    return latest_per_key(raw_sales).withColumns({
        "is_completed": is_completed("status"),
        "is_cancelled": is_cancelled("status"),
    })
