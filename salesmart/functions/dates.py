"""Date expressions: month keys, calendar parts, Spanish names and elapsed months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January first.
MONTH_NAMES_ES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# Spanish weekday names, Monday first.
WEEKDAY_NAMES_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(d: Column | str) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_name(month: Column | str, names: list[str] = MONTH_NAMES_ES) -> Column:
    """Name of a month number 1..12 from a list, January first."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(month).cast("int"))


def weekday_name(weekday0: Column | str, names: list[str] = WEEKDAY_NAMES_ES) -> Column:
    """Name of a weekday number with Monday = 0."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(weekday0).cast("int") + 1)


def elapsed_months(start: Column | str, end: Column | str) -> Column:
    """Whole months from ``start`` to ``end``.

    12 x year difference + month difference, less one when the end's day of
    month is before the start's: 31 January to 28 February is 0 months.
    """
    s, e = _col(start), _col(end)
    raw = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return (raw - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("int")


def in_range(d: Column | str, first: str, last: str) -> Column:
    """Inclusive date range test on ISO date strings."""
    return _col(d).between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))
