"""The daily calendar dimension.

One row per day, both ends included, generated on the executors from a
single ``sequence``; no table ships for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import MONTH_NAMES_ES, WEEKDAY_NAMES_ES, month_name, weekday_name

CALENDAR_START = "2023-01-01"
CALENDAR_END = "2024-12-31"


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
             month_names: list[str] = MONTH_NAMES_ES,
             weekday_names: list[str] = WEEKDAY_NAMES_ES) -> DataFrame:
    """Calendar rows with 12 columns.

    ``iso_week`` is the ISO week number, while ``year`` is the calendar year
    (2023-01-01 is week 52 of year 2023). ``weekday`` counts Monday as 0.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    weekday0 = F.weekday("date")
    return days.select(
        "date",
        F.year("date").cast("smallint").alias("year"),
        F.quarter("date").cast("tinyint").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("date")).alias("quarter_label"),
        F.month("date").cast("tinyint").alias("month"),
        month_name(F.month("date"), month_names).alias("month_name"),
        F.weekofyear("date").cast("tinyint").alias("iso_week"),
        F.dayofmonth("date").cast("tinyint").alias("day"),
        weekday0.cast("tinyint").alias("weekday"),
        weekday_name(weekday0, weekday_names).alias("weekday_name"),
        F.when(weekday0 >= 5, 1).otherwise(0).cast("tinyint").alias("is_weekend"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
    )
