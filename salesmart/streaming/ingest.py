"""Structured Streaming ingest of sale versions into the current sales and their totals.

Sale versions arrive as Parquet files in export order. Each micro-batch is
reduced to its newest version per sale and applied to the kept sales, which
rewrite only the months it touches, and the totals of those months with them;
so a sale later cancelled or repriced moves out of the totals.

A replayed micro-batch (after a failure between write and checkpoint) is found
in the list of batches and skipped, and the stream's checkpoint folder lets a
restarted query continue where it stopped: the final tables equal one
uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.versions import latest_per_key
from salesmart.schema import SALE_FACTS
from salesmart.sources.kept import SALE_COLUMNS, KeptSales, Rollup

DAILY = Rollup("daily_revenue", {"sale_date": "sale_date"})
AGENT_MONTH = Rollup("agent_month_revenue",
                     {"agent_id": "agent_id", "year_month": "date_format(sale_date, 'yyyy-MM')"},
                     where="agent_id IS NOT NULL")


def start_ingest(spark: SparkSession, source: str, root: str, checkpoint: str,
                 rollups: Sequence[Rollup] = (), files_per_batch: int = 1,
                 available_now: bool = True):
    """Start the streaming ingest of Parquet sale versions found under ``source``; returns the query and the kept sales.

    With ``available_now`` the query processes everything present and stops
    (a scheduled incremental run); otherwise it keeps running.
    """
    kept = KeptSales(spark, root, rollups)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The query's id comes from its checkpoint: another checkpoint counts its batches from 0 again.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        kept.apply(latest_per_key(batch.select(*SALE_COLUMNS)), [f"stream:{query}:{batch_id}"])

    stream = (spark.readStream.schema(SALE_FACTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), kept
