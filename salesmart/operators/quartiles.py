"""NTILE over very many rows without a single-task window.

``ntile(n) over (order by k)`` needs every row's global position. A window
without ``partitionBy`` sends all rows to one task, which does not hold for
a customer table that grows with the data. Here the rows are range
partitioned on the ordering keys, sorted inside each partition, and given
their index within the partition. The per-partition counts (one row per
partition and group, so bounded by the partition count plus the number of
groups) give each partition's starting offset; offset plus local index is
the global position, and the NTILE size rule turns positions into tiles.

The range partitioning samples its input, so the partitioned rows are
written once to the shared folder; counts and positions are then
read from the same rows, also after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import written

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def tile_of(position: Column, total: Column, n: int) -> Column:
    """NTILE bucket of a 1-based position among ``total`` rows.

    The first ``total % n`` buckets hold one row more than the rest.
    """
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def positions(df: DataFrame, order: Sequence[Column], name: str = "_position",
              partition_by: Sequence[str] = (), total_name: str | None = None,
              partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` within its group.

    ``order`` must make rows unique within a group (add a key as the last
    tie-break); then the result does not depend on partitioning.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_by] + list(order)
    ranged = (
        df.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS))
    )
    ranged = written(ranged, "positions")
    counts = ranged.groupBy("_pid", *partition_by).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_local").alias("_first")
    )
    by_pid = Window.partitionBy(*partition_by).orderBy("_pid")
    counts = counts.withColumns({
        "_offset": F.coalesce(
            F.sum("_rows").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
        "_total": F.sum("_rows").over(Window.partitionBy(*partition_by)),
    })
    out = ranged.join(F.broadcast(counts.drop("_rows")), ["_pid", *partition_by])
    out = out.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("long"))
    if total_name:
        out = out.withColumnRenamed("_total", total_name)
    return out.drop("_pid", "_local", "_first", "_offset", "_total")


def ntile(df: DataFrame, n: int, order: Sequence[Column], name: str,
          partition_by: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``name`` = NTILE(n) over ``order`` (within ``partition_by`` groups)."""
    pos = positions(df, order, "_pos", partition_by, total_name="_n", partitions=partitions)
    return pos.withColumn(name, tile_of(F.col("_pos"), F.col("_n"), n)).drop("_pos", "_n")
