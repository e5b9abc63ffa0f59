"""Top-n by rank over inputs that grow with the data.

A global ``rank() <= n`` would send every row to one task. Here the n-th
value is found first with an ordered limit (each task keeps its n best
rows, one task merges at most n rows per task) and read as a scalar
subquery; only rows at or above that value reach the final rank window.
Ties at the cut stay, as with ``rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(df: DataFrame, n: int, value: str, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose rank by ``value`` (descending, nulls last) is at most ``n``."""
    best = df.select(F.col(value).alias("_v")).orderBy(F.col("_v").desc_nulls_last()).limit(n)
    # One row over at most n rows: the n-th value, how many rows and how many known values.
    edge = best.select(F.struct(F.min("_v").alias("cut"), F.count(F.lit(1)).alias("rows"),
                                F.count("_v").alias("known")).alias("edge")).scalar()
    # A null among the best n ties with every null, and all ranks stay within n.
    keep = (edge["known"] < edge["rows"]) | (F.col(value) >= edge["cut"])
    w = Window.orderBy(F.col(value).desc_nulls_last())
    return df.where(keep).withColumn(rank_col, F.rank().over(w))
