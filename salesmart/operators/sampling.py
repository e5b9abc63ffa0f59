"""Repeatable weights, draws and labels for building sample sales tables.

Every random number is a pure function of a seed, a purpose and the row's
key: the first 8 hex digits of an MD5 digest divided by 2^32. Results
therefore do not depend on partitioning, task order or retries, and the
same numbers can be recomputed in plain SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import cut_lineage

_SCALE = float(2 ** 32)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A number in [0, 1) fixed by (seed, purpose, keys)."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                                 for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / _SCALE


def jitter(value: Column, key: Column | str, low: float, high: float, seed: int,
           purpose: str = "jitter") -> Column:
    """``value`` times a repeatable factor in [low, high)."""
    return value * (F.lit(low) + uniform(seed, purpose, key) * F.lit(high - low))


def day_offset(key: Column | str, days: int, seed: int, purpose: str = "days") -> Column:
    """A repeatable whole number of days in 0..days, both ends included."""
    return F.floor(uniform(seed, purpose, key) * (days + 1)).cast("int")


def mapped_weight(df: DataFrame, column: str, factors: Mapping[str, float], name: str = "weight") -> DataFrame:
    """Weight from a lookup of ``column`` (other or null values weigh 0), scaled to sum to 1.

    The total is a one-row aggregate joined back, not a window over all rows.
    """
    factor = F.lit(0.0)
    for label, f in reversed(list(factors.items())):
        factor = F.when(F.col(column) == label, F.lit(float(f))).otherwise(factor)
    w = df.withColumn("_factor", factor)
    total = w.agg(F.sum("_factor").alias("_total"))
    return w.crossJoin(F.broadcast(total)).withColumn(name, F.col("_factor") / F.col("_total")) \
        .drop("_factor", "_total")


def assign_label(df: DataFrame, key: str, shares: Mapping[str, float], seed: int, name: str,
                 purpose: str | None = None) -> DataFrame:
    """Give each row a label drawn from fixed ``shares`` (scaled to sum to 1); null if there are none."""
    if not shares:
        return df.withColumn(name, F.lit(None).cast("string"))
    total = float(sum(shares.values()))
    u = uniform(seed, purpose or name, key)
    expr = None
    cum = 0.0
    items = list(shares.items())
    for label, share in items[:-1]:
        cum += share / total
        expr = F.when(u < cum, label) if expr is None else expr.when(u < cum, label)
    last = items[-1][0]
    return df.withColumn(name, F.lit(last) if expr is None else expr.otherwise(last))


def assign_label_by_group(df: DataFrame, key: str, group: str,
                          distributions: Mapping[str, Mapping[str, float]], seed: int, name: str,
                          purpose: str | None = None) -> DataFrame:
    """Give each row a label drawn from the distribution of its ``group`` value.

    The distributions become a small table of (group, label, low, high)
    cut points, broadcast and joined on the group with ``low <= u < high``.
    Rows whose group has no distribution get a null label.
    """
    rows = []
    for g, shares in distributions.items():
        total = float(sum(shares.values()))
        low = 0.0
        items = list(shares.items())
        for i, (label, share) in enumerate(items):
            high = 1.0 if i == len(items) - 1 else low + share / total
            rows.append((g, label, low, high))
            low = high
    spark = df.sparkSession
    cuts = spark.createDataFrame(rows, f"_g string, {name} string, _low double, _high double")
    d = df.withColumn("_u", uniform(seed, purpose or name, key))
    j = d.join(F.broadcast(cuts), (d[group] == cuts["_g"]) & (d["_u"] >= cuts["_low"]) & (d["_u"] < cuts["_high"]),
               "left")
    return j.drop("_g", "_low", "_high", "_u")


def cumulative_intervals(df: DataFrame, key: str, weight: str, partitions: int | None = None) -> DataFrame:
    """Per row with positive weight: [_low, _high) of its share of the total weight, in key order.

    Prefix sums are computed per range partition and shifted by the totals
    of earlier partitions (one row per partition), so no task holds all rows.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = df.where(F.col(weight) > 0)
    ranged = cut_lineage(d.repartitionByRange(partitions, key).sortWithinPartitions(key)
                         .withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_cum", F.sum(weight).over(local))
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_part"))
    by_pid = Window.orderBy("_pid")
    totals = totals.withColumns({
        "_offset": F.coalesce(F.sum("_part").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "_grand": F.sum("_part").over(Window.partitionBy()),
    })
    out = ranged.join(F.broadcast(totals.drop("_part")), "_pid")
    high = (F.col("_offset") + F.col("_cum")) / F.col("_grand")
    low = (F.col("_offset") + F.col("_cum") - F.col(weight)) / F.col("_grand")
    return out.withColumns({"_low": low, "_high": high}).drop("_pid", "_cum", "_offset", "_grand")


def weighted_sample(df: DataFrame, key: str, weight: str, n: int, seed: int,
                    buckets: int | None = None, columns: Sequence[str] = ()) -> DataFrame:
    """Draw ``n`` rows with replacement in proportion to ``weight``, repeatably.

    Draw i takes u_i in [0, 1) and the row whose cumulative interval holds
    it. The unit interval is cut into ``buckets`` equal parts, by default as
    many as there are draws, so the work grows with rows plus draws; each row is
    listed under the buckets its interval touches (rows + buckets entries in
    all) and each draw under one bucket, so the lookup is an equi-join on
    the bucket plus an exact ``low <= u < high`` test.
    """
    spark = df.sparkSession
    buckets = buckets or max(4096, n)
    intervals = cumulative_intervals(df.select(key, weight, *columns), key, weight)
    first = F.floor(F.col("_low") * buckets).cast("bigint")
    last = F.least(F.floor(F.col("_high") * buckets).cast("bigint"), F.lit(buckets - 1).cast("bigint"))
    listed = intervals.withColumn("_bucket", F.explode(F.sequence(first, last)))
    draws = spark.range(n).withColumnRenamed("id", "draw_id") \
        .withColumn("_u", uniform(seed, "draw", "draw_id"))
    draws = draws.withColumn("_bucket", F.floor(F.col("_u") * buckets).cast("bigint"))
    hit = draws.join(listed, "_bucket").where((F.col("_u") >= F.col("_low")) & (F.col("_u") < F.col("_high")))
    return hit.select("draw_id", key, *columns)


def date_weights(cal: DataFrame, by_month: Sequence[float],
                 by_year: Mapping[int, float] | None = None, weekend: float = 0.0) -> DataFrame:
    """Day weight = month factor x year factor x weekend factor, scaled to sum to 1.

    ``cal`` needs ``date``; ``by_month`` has twelve factors, January first; years missing from ``by_year`` weigh 1.
    """
    month = F.element_at(F.array(*[F.lit(float(x)) for x in by_month]), F.month("date"))
    year = F.lit(1.0)
    for y, f in (by_year or {}).items():
        year = F.when(F.year("date") == y, F.lit(float(f))).otherwise(year)
    day = F.when(F.weekday("date") >= 5, F.lit(float(weekend))).otherwise(F.lit(1.0))
    w = cal.withColumn("_raw", month * year * day)
    total = w.agg(F.sum("_raw").alias("_total"))
    return w.crossJoin(F.broadcast(total)).withColumn("weight", F.col("_raw") / F.col("_total")) \
        .drop("_raw", "_total")
