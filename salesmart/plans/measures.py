"""The 25 report measures, evaluated under any grouping, slicers and role.

``evaluate(star, measures, by, filters)`` returns one row per cell (one
combination of the grouping attributes) with one column per measure. A
cell's *dates* are the calendar days left by its calendar groupings and
calendar slicers; its *rows* are the current sales in those dates whose
dimension attributes match the cell and the slicers.

Plan shape, whatever the grouping:

1. The fact is reduced to partial sums per the dimension keys the request
   needs (and the day, when the calendar is involved). Repeated keys,
   including a customer holding a large share of all rows, collapse before
   any join or shuffle of the full fact.
2. Dimensions are joined to that reduced table: products and agents are
   fixed-size and broadcast; customers grow with the data and are left to
   the planner. The calendar is bounded by its date range and broadcast.
3. Plain measures come from one ``groupBy``. Distinct counts and ratios
   are recomputed per cell, never added up.
4. Time measures (to-date, previous month, last year) join daily revenue
   to a *date bridge* built from the calendar alone: one row per (cell,
   measure, contributing day). It covers every grain and non-contiguous
   selections; its size depends only on the calendar, never on the fact.
5. Parts are combined with null-safe outer joins so that a cell with prior
   but no current sales survives; then derived measures and the agent
   rank are added, and cells whose measures are all blank are dropped.

Blank rules: sums and counts over no rows are blank (null); division by a
blank or zero is blank; a subtraction with one blank side counts it as 0.
Ratios are fractions, not percentages.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import MONEY, blank_sub, ratio
from salesmart.plans.star import Star
from salesmart.session import cut_lineage

CALENDAR_ATTRS = (
    "date", "year", "quarter", "quarter_label", "month", "month_name", "year_month",
    "iso_week", "day", "weekday", "weekday_name", "is_weekend",
)

# dimension -> (fact key, dimension key, attributes usable for grouping and slicing)
DIMENSIONS: dict[str, tuple[str, str, tuple[str, ...]]] = {
    "products": ("product_id", "product_id",
                 ("product_id", "product_name", "category", "subcategory", "list_price")),
    "agents": ("agent_id", "agent_id", ("agent_id", "agent_name", "zone", "manager")),
    "customers": ("customer_id", "customer_id",
                  ("customer_id", "customer_name", "segment", "city", "region")),
}

# Attributes stored on the sale itself; the sale's own zone is ``sale_zone``.
FACT_ATTRS = {"sale_zone": "zone", "payment_type": "payment_type", "status": "status"}

TIME = ("revenue_ytd", "revenue_mtd", "revenue_qtd", "revenue_prev_month", "revenue_last_year",
        "revenue_ytd_last_year")
DERIVED: dict[str, tuple[str, ...]] = {
    "avg_ticket": ("revenue", "transactions"),
    "mom_change": ("revenue", "revenue_prev_month"),
    "mom_ratio": ("revenue", "revenue_prev_month"),
    "yoy_change": ("revenue", "revenue_last_year"),
    "yoy_ratio": ("revenue", "revenue_last_year"),
    "ytd_growth": ("revenue_ytd", "revenue_ytd_last_year"),
    "gross_margin": ("revenue", "total_cost"),
    "margin_ratio": ("revenue", "total_cost"),
    "avg_monthly_revenue": ("revenue",),
    "monthly_target": (),
    "target_attainment": ("avg_monthly_revenue", "monthly_target"),
    "agent_rank": ("revenue",),
    "avg_customer_value": ("revenue", "unique_customers"),
}
MEASURES = (
    "revenue", "transactions", "avg_ticket", "unique_customers", "units_sold",
    "revenue_ytd", "revenue_mtd", "revenue_qtd", "revenue_prev_month", "revenue_last_year",
    "revenue_ytd_last_year", "mom_change", "mom_ratio", "yoy_change", "yoy_ratio", "ytd_growth",
    "total_cost", "gross_margin", "margin_ratio", "avg_monthly_revenue", "monthly_target",
    "target_attainment", "agent_rank", "avg_customer_value", "cancellation_rate",
)

OUTPUT_TYPES = {
    "revenue": MONEY, "transactions": "bigint", "avg_ticket": "double", "unique_customers": "bigint",
    "units_sold": "bigint", "revenue_ytd": MONEY, "revenue_mtd": MONEY, "revenue_qtd": MONEY,
    "revenue_prev_month": MONEY, "revenue_last_year": MONEY, "revenue_ytd_last_year": MONEY,
    "mom_change": MONEY, "mom_ratio": "double", "yoy_change": MONEY, "yoy_ratio": "double",
    "ytd_growth": "double", "total_cost": MONEY, "gross_margin": MONEY, "margin_ratio": "double",
    "avg_monthly_revenue": "double", "monthly_target": "double", "target_attainment": "double",
    "agent_rank": "int", "avg_customer_value": "double", "cancellation_rate": "double",
}


@dataclass(frozen=True)
class Between:
    """Inclusive range slicer: ``filters={"year_month": Between("2024-01", "2024-06")}``.

    A mapping with ``low`` and ``high`` does the same.
    """

    low: Any
    high: Any


def _condition(column: Column, value: Any) -> Column:
    if isinstance(value, Mapping):
        value = Between(**value)
    if isinstance(value, Between):
        return column.between(value.low, value.high)
    if isinstance(value, (list, tuple, set, frozenset)):
        return column.isin(list(value))
    return column == value


def _closure(measures: Iterable[str]) -> set[str]:
    need: set[str] = set()
    stack = list(measures)
    while stack:
        m = stack.pop()
        if m not in MEASURES:
            raise ValueError(f"unknown measure {m!r}")
        if m not in need:
            need.add(m)
            stack.extend(DERIVED.get(m, ()))
    return need


def _dimension_of(attr: str) -> str | None:
    for name, (_, _, attrs) in DIMENSIONS.items():
        if attr in attrs:
            return name
    return None


def _frame(star: Star, dim: str) -> DataFrame:
    return {"products": star.products, "agents": star.agents, "customers": star.customers}[dim]


class _Request:
    """The parsed request: which keys, dimensions and calendar parts are needed."""

    def __init__(self, star: Star, measures: Sequence[str], by: Sequence[str],
                 filters: Mapping[str, Any], known: Iterable[str]):
        self.star = star
        self.measures = list(measures)
        self.apart = star.apart_by
        self.by = [*self.apart, *by]
        self.filters = dict(filters)
        self.need = _closure(self.measures)
        for attr in [*by, *self.filters]:
            if attr not in CALENDAR_ATTRS and attr not in FACT_ATTRS and _dimension_of(attr) is None:
                raise ValueError(f"unknown attribute {attr!r}")
        self.cal_by = [a for a in self.by if a in CALENDAR_ATTRS]
        self.cal_filters = {a: v for a, v in self.filters.items() if a in CALENDAR_ATTRS}
        self.uses_calendar = bool(self.cal_by or self.cal_filters)
        self.time = [m for m in TIME if m in self.need]
        self.noncal_by = [a for a in self.by if a not in CALENDAR_ATTRS]
        dims = {_dimension_of(a) for a in [*self.by, *self.filters]} - {None}
        dims |= set(known)
        if "total_cost" in self.need:
            dims.add("products")
        self.dims = sorted(dims)
        self.known = set(known)

    # ---------------------------------------------------------------- rows

    def calendar_days(self) -> DataFrame:
        cal = self.star.calendar
        for attr, value in self.cal_filters.items():
            cal = cal.where(_condition(F.col(attr), value))
        return cal

    def reduced_fact(self) -> DataFrame:
        """Partial sums per needed key; the only pass over sale lines.

        Customers together with products, agents or days tell almost all sales
        apart. Such rows stay as they are, and the cells add them up once.
        """
        columns = {DIMENSIONS[dim][0] for dim in self.dims} | set(self.apart)
        columns |= {FACT_ATTRS[attr] for attr in [*self.by, *self.filters] if attr in FACT_ATTRS}
        columns |= {"customer_id"} if "unique_customers" in self.need else set()
        columns |= {"sale_date"} if self.uses_calendar or self.time else set()
        fact = self.star.sales_by(columns)
        number = F.col("sale_count") if "sale_count" in fact.columns else F.lit(1)
        for attr, value in self.filters.items():
            if attr in FACT_ATTRS:
                fact = fact.where(_condition(F.col(FACT_ATTRS[attr]), value))
        keys: list[Column] = []
        for dim in self.dims:
            keys.append(F.col(DIMENSIONS[dim][0]).alias(f"_fk_{dim}"))
        if "unique_customers" in self.need:
            keys.append(F.col("customer_id").alias("_cust"))
        if self.uses_calendar or self.time:
            keys.append(F.col("sale_date").alias("_day"))
        for attr in self.by:
            if attr in FACT_ATTRS:
                keys.append(F.col(FACT_ATTRS[attr]).alias(attr))
        keys.extend(F.col(attr) for attr in self.apart)
        ok = F.col("is_completed")
        values = {"_rev": F.when(ok, F.col("amount")), "_tx": F.when(ok, number), "_units": F.when(ok, F.col("quantity")),
                  "_cancel": F.when(F.col("is_cancelled"), number), "_rows": number}
        if "unique_customers" in self.need and (set(self.dims) - {"customers"} or self.uses_calendar or self.time):
            return fact.select(*keys, *[v.alias(name) for name, v in values.items()])
        return fact.groupBy(*keys).agg(*[F.sum(v).alias(name) for name, v in values.items()])

    def with_dimensions(self, rows: DataFrame) -> DataFrame:
        for dim in self.dims:
            _, key, attrs = DIMENSIONS[dim]
            wanted = [a for a in attrs if a in self.by or a in self.filters]
            cols = list(dict.fromkeys([key, *wanted] + (["unit_cost"] if dim == "products" else [])))
            d = _frame(self.star, dim)
            restricted = False
            for attr, value in self.filters.items():
                if attr in attrs:
                    d = d.where(_condition(F.col(attr), value))
                    restricted = True
            d = d.select(*[F.col(c).alias(f"_d_{c}" if c == key else c) for c in cols])
            if key in wanted:
                d = d.withColumn(key, F.col(f"_d_{key}"))
            how = "inner" if (restricted or dim in self.known) else "left"
            rows = rows.join(d, rows[f"_fk_{dim}"] == d[f"_d_{key}"], how).drop(f"_d_{key}")
        return rows

    # ---------------------------------------------------------------- parts

    def plain_measures(self, rows: DataFrame) -> DataFrame:
        if self.uses_calendar:
            cal = self.calendar_days().select(F.col("date").alias("_day"), *[c for c in self.cal_by])
            rows = rows.join(F.broadcast(cal), "_day")
        aggs = [
            F.sum("_rev").alias("revenue"),
            F.sum("_tx").alias("transactions"),
            F.sum("_units").alias("units_sold"),
            F.try_divide(F.sum("_cancel"), F.sum("_rows")).alias("cancellation_rate"),
        ]
        if "total_cost" in self.need:
            aggs.append(F.sum(F.col("unit_cost") * F.col("_units").cast("decimal(20,0)")).alias("total_cost"))
        if "unique_customers" in self.need:
            buyers = F.count_distinct(F.when(F.col("_tx").isNotNull(), F.struct(F.col("_cust"))))
            aggs.append(F.when(F.sum("_tx").isNotNull(), buyers).alias("unique_customers"))
        return rows.groupBy(*self.by).agg(*aggs)

    def calendar_cells(self) -> DataFrame:
        """Per calendar cell: first and last day and number of calendar months."""
        return self.calendar_days().groupBy(*self.cal_by).agg(
            F.min("date").alias("_first"), F.max("date").alias("_last"),
            F.count_distinct("year_month").alias("_months"),
        )

    def bridge(self) -> DataFrame:
        """(calendar cell, measure, contributing day) for every time measure."""
        start = F.to_date(F.lit(self.star.calendar_start))
        end = F.to_date(F.lit(self.star.calendar_end))
        cells = self.calendar_cells()
        keys = list(self.cal_by)

        def span(name: str, lo: Column, hi: Column) -> DataFrame:
            return cells.select(*keys, F.lit(name).alias("_m"),
                                F.explode(F.sequence(lo, hi)).alias("_day"))

        parts = []
        last = F.col("_last")
        first_month = F.trunc(F.col("_first"), "month")
        if "revenue_ytd" in self.need:
            parts.append(span("revenue_ytd", F.trunc(last, "year"), last))
        if "revenue_qtd" in self.need:
            parts.append(span("revenue_qtd", F.trunc(last, "quarter"), last))
        if "revenue_mtd" in self.need:
            parts.append(span("revenue_mtd", F.trunc(last, "month"), last))
        if "revenue_prev_month" in self.need:
            prev = F.add_months(first_month, -1)
            parts.append(span("revenue_prev_month", prev, F.last_day(prev)))
        if "revenue_last_year" in self.need:
            month = Window.partitionBy(*keys, F.trunc("date", "month"))
            days = self.calendar_days().withColumn(
                "_whole", F.count(F.lit(1)).over(month) == F.dayofmonth(F.last_day("date")))
            parts.append(days.select(*keys, F.lit("revenue_last_year").alias("_m"),
                                     F.explode(_shift_year(F.col("date"), F.col("_whole"))).alias("_day")).distinct())
        if "revenue_ytd_last_year" in self.need:
            shifted_last = F.element_at(_shift_year(last, F.col("_first") <= F.trunc(last, "month")), -1)
            parts.append(span("revenue_ytd_last_year", F.trunc(shifted_last, "year"), shifted_last))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.where(F.col("_day").between(start, end))

    def time_measures(self, rows: DataFrame) -> DataFrame:
        start = F.to_date(F.lit(self.star.calendar_start))
        end = F.to_date(F.lit(self.star.calendar_end))
        daily = rows.where(F.col("_day").between(start, end)) \
            .groupBy(*self.noncal_by, "_day").agg(F.sum("_rev").alias("_rev"))
        joined = daily.join(self.bridge(), "_day")
        return joined.groupBy(*self.by).agg(*[
            F.sum(F.when(F.col("_m") == m, F.col("_rev"))).alias(m) for m in self.time
        ])

    def agent_targets(self) -> DataFrame:
        """Mean over the cell's agent names of each name's mean monthly target."""
        agent_by = [a for a in self.noncal_by if _dimension_of(a) == "agents"]
        agents = self.star.agents
        for attr, value in self.filters.items():
            if _dimension_of(attr) == "agents":
                agents = agents.where(_condition(F.col(attr), value))
        per_name = agents.groupBy(*agent_by, "agent_name").agg(F.avg("monthly_target").alias("_t"))
        return per_name.groupBy(*agent_by).agg(F.avg("_t").cast("double").alias("monthly_target"))

    def agent_cells(self) -> DataFrame | None:
        """Cells that exist through the agent dimension alone (targets, ranks)."""
        if any(_dimension_of(a) != "agents" for a in self.noncal_by if a not in self.apart):
            return None
        agent_by = [a for a in self.by if _dimension_of(a) == "agents"]
        agents = self.star.agents
        for attr, value in self.filters.items():
            if _dimension_of(attr) == "agents":
                agents = agents.where(_condition(F.col(attr), value))
        cells = agents.select(*agent_by).distinct()
        if self.cal_by:
            # Both sides are bounded dimensions (48 agents, calendar cells).
            cells = cells.crossJoin(F.broadcast(self.calendar_cells().select(*self.cal_by)))
        if self.apart:
            cells = self.star.apart.crossJoin(F.broadcast(cells)) if cells.columns else self.star.apart
        return cells

    # ---------------------------------------------------------------- all

    def rows(self) -> DataFrame:
        """The reduced fact with the needed dimension attributes joined."""
        return self.with_dimensions(self.reduced_fact())

    def run(self, rows: DataFrame | None = None) -> DataFrame:
        """Evaluate; ``rows`` may be reduced rows shared with other requests of a finer grain."""
        if self.by == self.apart and set(self.measures) == {"monthly_target"}:
            target = self.agent_targets()  # one value, from the agents alone
            return self.finish(self.star.apart.crossJoin(F.broadcast(target)) if self.apart else target)
        if rows is None:
            # Two parts read these rows, so they are kept and the sales are read once.
            rows = cut_lineage(self.rows()) if self.time else self.rows()
        parts = [self.plain_measures(rows)]
        if self.time:
            parts.append(self.time_measures(rows))
        if {"monthly_target", "agent_rank"} & set(self.measures) or \
                "target_attainment" in self.need:
            extra = self.agent_cells()
            if extra is not None:
                parts.append(extra)
        out = parts[0]
        for p in parts[1:]:
            out = _full_join(out, p, self.by)
        if "avg_monthly_revenue" in self.need:
            months = self.calendar_cells().select(*self.cal_by, "_months")
            out = attach(out, months, self.cal_by)
        if "monthly_target" in self.need:
            targets = self.agent_targets()
            out = attach(out, targets, [a for a in self.noncal_by if _dimension_of(a) == "agents"])
        return self.finish(out)

    def finish(self, out: DataFrame) -> DataFrame:
        cols = {c for c in out.columns}

        def get(name: str) -> Column:
            return F.col(name) if name in cols else F.lit(None)

        derived = {
            "avg_ticket": ratio(get("revenue"), get("transactions")),
            "mom_change": blank_sub(get("revenue"), get("revenue_prev_month")),
            "yoy_change": blank_sub(get("revenue"), get("revenue_last_year")),
            "gross_margin": blank_sub(get("revenue"), get("total_cost")),
            "avg_customer_value": ratio(get("revenue"), get("unique_customers")),
            "avg_monthly_revenue": ratio(get("revenue"), get("_months")),
        }
        derived["mom_ratio"] = ratio(derived["mom_change"], get("revenue_prev_month"))
        derived["yoy_ratio"] = ratio(derived["yoy_change"], get("revenue_last_year"))
        derived["ytd_growth"] = ratio(blank_sub(get("revenue_ytd"), get("revenue_ytd_last_year")),
                                      get("revenue_ytd_last_year"))
        derived["margin_ratio"] = ratio(derived["gross_margin"], get("revenue"))
        derived["target_attainment"] = ratio(derived["avg_monthly_revenue"], get("monthly_target"))
        if "agent_rank" in self.measures:
            derived["agent_rank"] = self.rank_expr(get("revenue"))
        select = [F.col(a) for a in self.by]
        for m in self.measures:
            expr = derived[m] if m in derived else get(m)
            select.append(expr.cast(OUTPUT_TYPES[m]).alias(m))
        result = out.select(*select)
        nonblank = None
        for m in self.measures:
            test = F.col(m).isNotNull()
            nonblank = test if nonblank is None else (nonblank | test)
        return result.where(nonblank)

    def rank_expr(self, revenue: Column) -> Column:
        if "agent_name" not in self.by:
            return F.lit(None)
        others = [a for a in self.by if a != "agent_name"]
        named = F.col("agent_name").isNotNull()
        # Ranked among agent names only (one row per agent per partition).
        w = Window.partitionBy(*others, named).orderBy(F.coalesce(revenue, F.lit(0)).desc())
        return F.when(named, F.dense_rank().over(w))


def _shift_year(day: Column, whole_month: Column) -> Column:
    """Days one year before ``day``; the last day of a whole month maps to the rest of that month.

    So a whole month maps to the whole month (February 2025 covers 29
    February 2024), but a single 28 February only to the same day, and 29
    February maps to 28 February.
    """
    back = F.add_months(day, -12)
    return F.when(whole_month & (day == F.last_day(day)), F.sequence(back, F.last_day(back))).otherwise(F.array(back))


def _full_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(right) if right.columns else left
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    joined = left.join(r, cond, "full")
    return joined.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys],
                         *[c for c in left.columns if c not in keys],
                         *[c for c in right.columns if c not in keys])


def attach(left: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a small per-key table (null-safe on keys)."""
    if not keys:
        return left.crossJoin(F.broadcast(small))
    s = small.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                     *[c for c in small.columns if c not in keys])
    cond = [left[k].eqNullSafe(s[f"_s_{k}"]) for k in keys]
    return left.join(s, cond, "left").drop(*[f"_s_{k}" for k in keys])


def evaluate(star: Star, measures: Sequence[str], by: Sequence[str] = (),
             filters: Mapping[str, Any] | None = None, known: Iterable[str] = ()) -> DataFrame:
    """Evaluate ``measures`` per cell of ``by`` under slicers ``filters``.

    ``known`` names dimensions whose unknown or null references drop instead
    of forming a blank member. Apply a role first with
    ``salesmart.operators.roles.for_roles``, or keep several roles apart with
    ``with_roles``: each then has rows of its own, told apart by the first column.
    """
    return _Request(star, measures, by, filters or {}, known).run()


def evaluate_levels(star: Star, measures: Sequence[str], levels: Sequence[tuple[str, Sequence[str]]],
                    filters: Mapping[str, Any] | None = None, known: Iterable[str] = ()) -> DataFrame:
    """Subtotals: evaluate each (label, grouping) level and stack them.

    Every level is evaluated on its own, so distinct counts, ratios and ranks
    are correct at each level instead of being added up. The result has a
    ``level`` column and the union of all grouping columns (null where a
    level does not group by it).
    """
    all_by: list[str] = []
    for _, by in levels:
        all_by.extend(a for a in by if a not in all_by)
    known = list(known)
    # The fact is reduced once, at the finest grain, and kept; each level
    # aggregates those same rows, so current versions are derived a single time.
    finest = _Request(star, measures, all_by, filters or {}, known)
    shared = cut_lineage(finest.rows())
    frames = []
    for label, by in levels:
        df = _Request(star, measures, by, filters or {}, known).run(shared)
        frames.append(df.select(*star.apart_by, F.lit(label).alias("level"),
                                *[(F.col(a) if a in by else F.lit(None)).alias(a) for a in all_by],
                                *measures))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
