"""The sales star: current sales fact, calendar and three dimensions.

Filters flow from dimensions to the fact only. The fact keeps sales whose
references are null or unknown; each job decides whether such a sale
drops (inner join) or falls into a null group (left join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.calendar import CALENDAR_END, CALENDAR_START, calendar
from salesmart.operators.versions import current_sales
from salesmart.sources.raw import read_raw


class RawTables(dict):
    """Raw exports of one folder, each opened on first use and then reused."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self.spark = spark
        self.folder = folder

    def __missing__(self, table: str) -> DataFrame:
        df = read_raw(self.spark, self.folder, table)
        self[table] = df
        return df


def summed_sales(sales: DataFrame, *by: str) -> DataFrame:
    """Amount, quantity and number (``sale_count``) of the sales with the same status flags and ``by``."""
    return sales.groupBy(*by, "is_completed", "is_cancelled").agg(
        F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("sale_count"))


class Star:
    """Five DataFrames and the raw tables they come from.

    ``sales`` is the current version of every sale line with the flags
    ``is_completed`` and ``is_cancelled``. ``customers`` has one row per
    ``customer_id``. All frames are lazy, and a raw export is opened only
    when a job uses it.

    ``apart`` may hold the values of one column of the sales, such as the
    roles that see them; measures are then evaluated for each of them at once.

    ``summed`` may hold the same sales added up by some of their columns
    (see ``summed_sales``); measures that need no other columns read those instead.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame],
                 calendar_start: str = CALENDAR_START, calendar_end: str = CALENDAR_END,
                 sales: DataFrame | None = None, apart: DataFrame | None = None,
                 summed: tuple[DataFrame, ...] = ()):
        self.spark = spark
        self.raw = raw
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._sales = sales
        self.apart = apart
        self.summed = summed
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(cls, spark: SparkSession, folder: str, start: str = CALENDAR_START,
                 end: str = CALENDAR_END) -> "Star":
        """The star over the raw exports in ``folder``."""
        return cls(spark, RawTables(spark, folder), start, end)

    @classmethod
    def from_kept(cls, spark: SparkSession, folder: str, sales: DataFrame, customers: DataFrame | None = None,
                  start: str = CALENDAR_START, end: str = CALENDAR_END) -> "Star":
        """The star over current sales kept elsewhere (for example, a published fact).

        ``sales`` must already hold one current version per sale with the
        status flags; the raw exports in ``folder`` still serve the sale
        history, the dimensions and the role members.
        """
        star = cls(spark, RawTables(spark, folder), start, end, sales)
        if customers is not None:
            star._derived["customers"] = customers
        return star

    def with_sales(self, sales: DataFrame, apart: DataFrame | None = None, summed: tuple[DataFrame, ...] = ()) -> "Star":
        """The same star over another set of sales (for example, one role's)."""
        other = Star(self.spark, self.raw, self.calendar_start, self.calendar_end, sales, apart, summed)
        other._derived = self._derived
        return other

    @property
    def apart_by(self) -> list[str]:
        """The column whose values measures keep apart, if there is one."""
        return [] if self.apart is None else self.apart.columns

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    @property
    def sales(self) -> DataFrame:
        if self._sales is None:
            self._sales = self._get("sales", lambda: current_sales(self.raw["sale_facts"]))
        return self._sales

    def sales_by(self, columns: set[str]) -> DataFrame:
        """The first of the summed sales that still has ``columns``, or else the sales."""
        return next((s for s in self.summed if columns <= set(s.columns)), self.sales)

    @property
    def customers(self) -> DataFrame:
        return self._get("customers", lambda: self.raw["customer_accounts"].dropDuplicates(["customer_id"]))

    @property
    def products(self) -> DataFrame:
        return self.raw["product_catalog"]

    @property
    def agents(self) -> DataFrame:
        return self.raw["sales_agents"]

    @property
    def calendar(self) -> DataFrame:
        return self._get("calendar", lambda: calendar(self.spark, self.calendar_start, self.calendar_end))

    @property
    def members(self) -> DataFrame:
        return self.raw["role_members"]
