"""Money and ratio expressions with the report's rounding and blank rules.

Money stays decimal. Rounding is half up (Spark's ``round`` on decimals).
A blank (null) side of a subtraction counts as zero unless both are blank,
and any division by zero or by a blank is blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
# Sums are cast to this width before division, so the quotient keeps 14
# decimal places instead of the 6 Spark keeps at 38 digits of precision.
_WORK = "decimal(24,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_int(x: Column | str) -> Column:
    """Round half up to a whole number, as bigint."""
    return F.round(_col(x), 0).cast("bigint")


def pct_change(current: Column | str, prior: Column | str, places: int = 2) -> Column:
    """(current - prior) / prior x 100 on unrounded decimals, rounded half up.

    Null when the prior is null or zero.
    """
    c, p = _col(current).cast(_WORK), _col(prior).cast(_WORK)
    ratio = F.try_divide(c - p, F.when(p != 0, p))
    return F.round(ratio * 100, places).cast("double")


def pct_of(part: Column | str, whole: Column | str, places: int) -> Column:
    """part / whole x 100 on decimals, rounded half up; null when whole is 0 or null."""
    a, b = _col(part).cast(_WORK), _col(whole).cast(_WORK)
    return F.round(F.try_divide(a, F.when(b != 0, b)) * 100, places).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when either is null or den is 0."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d)


def blank_sub(a: Column | str, b: Column | str) -> Column:
    """a - b where one blank side counts as zero and two give blank."""
    x, y = _col(a), _col(b)
    return F.when(x.isNull() & y.isNull(), F.lit(None)).otherwise(
        F.coalesce(x, F.lit(0)) - F.coalesce(y, F.lit(0))
    )


def money(x: Column | str) -> Column:
    """Cast a sum to the report money type."""
    return _col(x).cast(MONEY)
