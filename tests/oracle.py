"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["gas_items", "stores", "price_list", "stock_balances", "stock_movements",
          "distributors", "sales_orders", "sales_order_lines", "delivery_lines",
          "invoice_lines", "cylinder_lots", "cylinder_returns", "purchase_orders",
          "customer_requests", "stock_transfers", "transport_tariffs", "customer", "orders",
          "lineitem", "events", "part", "supplier", "nation", "region"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def assert_same_rows(df, sql: str, data_dir: str, float_cols: tuple[str, ...] = ()) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows.

    Column names must match in order. Returns the row count.
    """
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    fidx = {cols.index(c) for c in float_cols}

    def key(row):
        return tuple(_norm(round(v, 6) if (i in fidx and isinstance(v, float)) else v)
                     for i, v in enumerate(row))

    a = Counter(key(r) for r in got)
    b = Counter(key(r) for r in expected)
    if a != b:
        extra = list((a - b).elements())[:5]
        missing = list((b - a).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in Spark: {extra}; "
            f"only in SQL: {missing}")
    return len(got)
