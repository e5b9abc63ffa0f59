"""Small raw tables built by tests, written as the raw Parquet exports a job reads.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from salesmart.schema import RAW_TABLES


def sale(sale_id, day, amount, status="Completada", customer="C1", product="P1", agent="A1",
         zone="Centro", quantity=1, loaded=None, discount="0.00", unit_price=None):
    d = dt.date.fromisoformat(day)
    loaded_at = dt.datetime.fromisoformat(loaded) if loaded else dt.datetime(d.year, d.month, d.day, 18, 0)
    amt = None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    unit = amt if unit_price is None else Decimal(str(unit_price))
    return (sale_id, d, customer, product, agent, zone, quantity, unit, Decimal(discount), amt,
            "Efectivo", status, loaded_at.replace(tzinfo=dt.timezone.utc))


def customer(cid, region="Centro", segment="Pyme"):
    return (cid, f"Cliente {cid}", segment, "Ciudad", region, dt.date(2020, 1, 1))


def product(pid, category="Insumos", price="100.00", cost="60.00", subcategory="Rollos", name=None):
    return (pid, name or f"Producto {pid}", category, subcategory, Decimal(price),
            None if cost is None else Decimal(cost))


def agent(aid, zone="Centro", target="100.00", name=None):
    return (aid, name or f"Agente {aid}", zone, "Gerente", None if target is None else Decimal(target),
            dt.date(2020, 1, 1))


def member(mid, login, role):
    return (mid, login, role, dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))


def write_tables(spark, sales, customers=None, products=None, agents=None, members=None) -> str:
    """Write the given rows as the five raw exports in a new folder; returns the folder."""
    folder = tempfile.mkdtemp(prefix="raw-")
    tables = {
        "sale_facts": sales,
        "customer_accounts": customers if customers is not None else [customer("C1")],
        "product_catalog": products if products is not None else [product("P1")],
        "sales_agents": agents if agents is not None else [agent("A1")],
        "role_members": members if members is not None else [member(1, "ana@example.test", "Centro")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_TABLES[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
