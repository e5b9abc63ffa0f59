"""Volume discounts and line pricing, and audits of sales that break them.

Pricing rule: a quantity of 20 or more earns 15% off the list price, 10 or
more 10%, 5 or more 5%, otherwise nothing. The unit price is the list price
less the discount times a factor within five percent; the amount is the
unrounded unit price times the quantity, and both are then rounded to cents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Volume tiers, highest first: (minimum quantity, discount fraction).
DISCOUNT_TIERS: tuple[tuple[int, str], ...] = ((20, "0.15"), (10, "0.10"), (5, "0.05"))


def tier_discount(quantity: Column, tiers: Sequence[tuple[int, str]] = DISCOUNT_TIERS) -> Column:
    """Discount fraction for a quantity; null quantity gives null."""
    expr = None
    for minimum, fraction in tiers:
        test = quantity >= minimum
        value = F.lit(fraction).cast("decimal(5,2)")
        expr = F.when(test, value) if expr is None else expr.when(test, value)
    return F.when(quantity.isNotNull(), expr.otherwise(F.lit("0.00").cast("decimal(5,2)")))


def price_lines(lines: DataFrame, products: DataFrame, factor: Column | str = "factor") -> DataFrame:
    """Price sale lines (product_id, quantity, factor): discount, unit price and amount.

    The amount uses the unrounded unit price; both round half up to cents.
    """
    f = F.col(factor) if isinstance(factor, str) else factor
    p = lines.join(products.select("product_id", "list_price"), "product_id")
    discount = tier_discount(F.col("quantity"))
    raw_unit = F.col("list_price").cast("decimal(20,6)") * (F.lit(1) - discount) * f.cast("decimal(12,8)")
    return p.withColumns({
        "discount": discount,
        "unit_price": F.round(raw_unit, 2).cast("decimal(12,2)"),
        "amount": F.round(raw_unit * F.col("quantity"), 2).cast("decimal(14,2)"),
    })


def discount_tier_audit(sales: DataFrame) -> DataFrame:
    """Current sales whose discount is not the tier for their quantity."""
    expected = tier_discount(F.col("quantity"))
    s = sales.where(F.col("quantity").isNotNull()).withColumn("expected_discount", expected)
    return s.where(~F.col("discount").eqNullSafe(F.col("expected_discount"))).select(
        "sale_id", "quantity", "discount", "expected_discount"
    )


def line_pricing_audit(sales: DataFrame, products: DataFrame, tolerance: str = "0.05") -> DataFrame:
    """Sales whose unit price or amount cannot come from the pricing rule.

    Unit price must lie within ``tolerance`` of list price less discount
    (bounds rounded to cents, plus one cent of slack); the amount must equal
    unit price x quantity within the rounding of the unrounded unit price.
    """
    s = sales.where(F.col("quantity").isNotNull() & F.col("amount").isNotNull())
    s = s.join(products.select("product_id", "list_price"), "product_id")
    base = F.col("list_price") * (F.lit(1) - F.col("discount"))
    tol = F.lit(tolerance).cast("decimal(4,2)")
    cent = F.lit("0.01").cast("decimal(3,2)")
    low = F.round(base * (F.lit(1) - tol), 2) - cent
    high = F.round(base * (F.lit(1) + tol), 2) + cent
    unit_bad = (F.col("unit_price") < low) | (F.col("unit_price") > high)
    q = F.col("quantity").cast("decimal(10,0)")
    slack = F.lit("0.005").cast("decimal(4,3)") * q + F.lit("0.005").cast("decimal(4,3)")
    amount_bad = F.abs(F.col("amount") - F.col("unit_price") * q) > slack
    checks = F.array(
        F.when(unit_bad, F.lit("unit_price")),
        F.when(amount_bad, F.lit("amount")),
    )
    cols = ["sale_id", "quantity", "list_price", "discount", "unit_price", "amount"]
    return s.select(*cols, F.explode(F.array_compact(checks)).alias("check")).select(
        "sale_id", "check", *cols[1:]
    )


def sale_zone_audit(sales: DataFrame, agents: DataFrame) -> DataFrame:
    """Sales of known agents whose stored zone is not the agent's zone (exact compare)."""
    a = agents.select("agent_id", F.col("zone").alias("agent_zone"))
    s = sales.join(a, "agent_id")
    return s.where(~F.col("zone").eqNullSafe(F.col("agent_zone"))).select(
        "sale_id", "agent_id", F.col("zone").alias("sale_zone"), "agent_zone"
    )


def assemble_sales(lines: DataFrame, agents: DataFrame, prefix: str = "VT", width: int = 12) -> DataFrame:
    """Sale rows from priced lines: a formatted id from ``line_id`` and the agent's zone.

    ``lines`` carries line_id, sale_date, customer_id, product_id, agent_id,
    quantity, unit_price, discount, amount, payment_type and status. The id
    widens past ``width`` digits instead of truncating.
    """
    a = agents.select("agent_id", "zone")
    out = lines.join(a, "agent_id", "left")
    return out.select(
        F.format_string(f"{prefix}%0{width}d", F.col("line_id").cast("long")).alias("sale_id"),
        "sale_date", "customer_id", "product_id", "agent_id", "zone",
        F.col("quantity").cast("smallint"), "unit_price", "discount", "amount", "payment_type", "status",
    )
