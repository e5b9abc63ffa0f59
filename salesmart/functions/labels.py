"""Status labels and lenient text matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale status labels as exported.
COMPLETED = "Completada"
CANCELLED = "Anulada"
PENDING = "Pendiente"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose(c: Column | str) -> Column:
    """Text with trailing spaces removed and case folded, for lenient matching."""
    return F.lower(F.rtrim(_col(c)))


def matches(c: Column | str, label: str) -> Column:
    """True when the text equals ``label`` ignoring case and trailing spaces.

    A null text gives false, never null, so the result can feed flags.
    """
    return F.coalesce(loose(c) == label.lower(), F.lit(False))


def is_completed(status: Column | str = "status") -> Column:
    return matches(status, COMPLETED)


def is_cancelled(status: Column | str = "status") -> Column:
    return matches(status, CANCELLED)
