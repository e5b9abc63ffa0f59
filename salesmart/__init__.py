"""salesmart: commercial analytics of a sales star schema on Apache Spark.

Loads and validates the raw exports of a distributor's sales star, keeps the
current version of each sale, and computes the analyses, report measures and
report datasets of the sales dashboard as Spark DataFrame plans.
"""

from __future__ import annotations

from importlib import resources

__all__ = ["reference_sql"]


def reference_sql(name: str) -> str:
    """Text of the SQL statement ``<name>.sql`` shipped beside a query's code.

    Each such statement states, in plain SQL over the raw tables, what the
    query of the same name returns; tests compare the Spark plan with it.
    """
    root = resources.files(__name__)
    for sub in ("plans", "operators", "streaming", "sources"):
        candidate = root / sub / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    raise KeyError(name)
