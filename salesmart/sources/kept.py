"""Current sales kept as a table in month partitions, and totals that follow them.

A batch of sale versions changes only the partitions that its newer versions
belong to: their rows are prepared in a folder of their own and then put in
place by Spark's dynamic partition overwrite. A sale stays in the partition of
the month that it was first seen with, whatever becomes of its date, so no
partition is ever left to be emptied.

A small table lists the batches, once when their rows are prepared and once
more when they are in place. After a stop in between, the next call puts the
prepared rows in place first; a batch that is listed as done is skipped.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import is_completed
from salesmart.functions.numbers import MONEY
from salesmart.schema import SALE_FACTS
from salesmart.session import cut_lineage

SALE_COLUMNS = [f.name for f in SALE_FACTS.fields]
MONTH = "kept_month"
KEPT = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALE_FACTS.fields) + f", {MONTH} string"


@dataclass(frozen=True)
class Rollup:
    """Completed revenue and transactions of current sales per key columns."""

    name: str
    keys: Mapping[str, str]  # output column -> SQL expression over a sale row
    where: str | None = None  # condition on the keys

    def totals(self, sales: DataFrame) -> DataFrame:
        """The totals within each month partition, also where nothing is completed."""
        done = is_completed("status")
        return sales.groupBy(MONTH, *[F.expr(c).alias(k) for k, c in self.keys.items()]).agg(
            F.sum(F.when(done, F.col("amount"))).cast(MONEY).alias("revenue"), F.count_if(done).alias("transactions"))


def put_in_place(rows: DataFrame, path: str) -> None:
    """Replace the month partitions that ``rows`` hold; others stay as they are."""
    rows.write.partitionBy(MONTH).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


class KeptSales:
    """The current sales and their rollups below one folder, always used with the same rollups."""

    def __init__(self, spark: SparkSession, root: str, rollups: Sequence[Rollup] = ()):
        self.spark, self.root, self.rollups = spark, root, list(rollups)

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(name))
        except AnalysisException:  # nothing was written yet
            return self.spark.createDataFrame([], schema)

    def batches(self) -> dict[str, bool]:
        """Every batch seen so far, and whether its rows are in place."""
        listed = self._read("batches", "batch string, done boolean").groupBy("batch").agg(F.max("done"))
        return dict(map(tuple, listed.collect()))  # a few words for each batch

    def _list(self, batches: Sequence[str], done: bool) -> None:
        self.spark.createDataFrame([(b, done) for b in batches], "batch string, done boolean").coalesce(1).write.mode(
            "append").parquet(self._path("batches"))

    def _finish(self, batches: Sequence[str]) -> None:
        prepared = self._read("prepared", KEPT)
        put_in_place(prepared, self._path("sales"))
        for rollup in self.rollups:
            put_in_place(rollup.totals(prepared), self._path(rollup.name))
        self._list(batches, True)

    def resume(self) -> set[str]:
        """Finish what a stopped run left prepared; returns the batches in place."""
        seen = self.batches()
        if left := [b for b, done in seen.items() if not done]:
            self._finish(left)
        return set(seen)

    def apply(self, incoming: DataFrame, batches: Sequence[str]) -> None:
        """Take over the versions of ``incoming``, one for each sale, that are newer than the kept ones."""
        if set(batches) <= self.resume():
            return
        current = self._read("sales", KEPT)
        kept = current.select(F.col("sale_id").alias("_id"), F.col("loaded_at").alias("_loaded_at"), F.col(MONTH).alias("_month"))
        newer = F.col("_id").isNull() | (F.col("loaded_at") > F.col("_loaded_at"))
        month = F.coalesce("_month", F.date_format("sale_date", "yyyy-MM"), F.lit("none"))
        newest = cut_lineage(incoming.join(kept, F.col("sale_id") == F.col("_id"), "left").where(newer).select(
            *SALE_COLUMNS, month.alias(MONTH)))
        months = [r[0] for r in newest.select(MONTH).distinct().collect()]  # bounded by the calendar
        if not months:
            self._list(batches, True)
            return
        others = current.where(F.col(MONTH).isin(months)).join(newest.select("sale_id"), "sale_id", "left_anti")
        others.unionByName(newest).write.mode("overwrite").partitionBy(MONTH).parquet(self._path("prepared"))
        self._list(batches, False)
        self._finish(batches)

    def sales(self) -> DataFrame:
        """The current version of every sale."""
        return self._read("sales", KEPT).select(*SALE_COLUMNS)

    def rollup(self, rollup: Rollup) -> DataFrame:
        """A rollup's keys with completed sales; the revenue is null where none of them has an amount."""
        keys = self.sales().select(*[F.expr(c).alias(k) for k, c in rollup.keys.items()]).schema
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys.fields)
        totals = self._read(rollup.name, f"{kinds}, revenue {MONEY}, transactions bigint, {MONTH} string")
        if rollup.where is not None:
            totals = totals.where(rollup.where)
        return totals.groupBy(*rollup.keys).agg(
            F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("transactions").alias("transactions")).where("transactions > 0")
