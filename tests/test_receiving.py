"""Goods receipts from gate passes, and what suppliers delivered."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gasledger.plans import purchasing as jobs
from gasledger.plans.common import reference_sql
from tests.oracle import assert_same_rows

DAY = dt.date(2025, 5, 1)
LINE = ("array<struct<po_item_id:long,indent_id:long,location_id:long,item_id:long,"
        "qty:decimal(18,3),rate:decimal(18,4)>>")


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up orders: two local ones and an import, with their requisitions and locators."""
    def line(i, qty, rate, indent):
        return (i, indent, 7, 100 + i, Decimal(qty), rate and Decimal(rate))

    orders = [(1, "01", 1, "L", "APPROVED", [line(11, 10, "2.5", 91), line(12, 5, None, 92)]),
              (1, "01", 2, "L", "APPROVED", [line(21, 8, "1", 91)]), (1, "01", 3, "I", "APPROVED", [line(31, 4, "9", 93)]),
              (1, "01", 4, "L", "CANCELED", [line(41, 4, "9", 94)])]
    return (spark.createDataFrame(orders, f"company_id long, branch_id string, po_id long, po_type string, po_status string, lines {LINE}"),
            spark.createDataFrame([(91, Decimal(18), "APPROVED"), (92, Decimal(5), "APPROVED"), (93, Decimal(4), "APPROVED")],
                                  "indent_id long, qty decimal(18,3), status string"),
            spark.createDataFrame([(1, 7, 111, Decimal(3)), (2, 7, 111, Decimal(4)), (3, 7, 121, None)],
                                  "locator_id long, location_id long, item_id long, qty decimal(28,3)"))


def passes(spark, *rows):
    return spark.createDataFrame([(p, i, line, q if q is None else Decimal(q), DAY + dt.timedelta(d)) for p, i, line, q, d in rows],
                                 "pass_id long, pass_line_id long, po_item_id long, arrived_qty decimal(18,3), arrived_on date")


def test_partial_repeated_and_excess_receipts(spark, tables, tmp_path):
    orders, indents, locators = tables
    first = passes(spark, (1, 1, 11, 6, 0), (1, 2, 21, 8, 0), (2, 3, 11, 6, 1), (2, 4, 31, 4, 1), (3, 5, 41, 1, 1),
                   (3, 6, 99, 1, 1), (3, 7, 12, None, 1))
    out = {k: v.collect() for k, v in jobs.run_goods_receipt(first, orders, indents, locators, str(tmp_path)).items()}
    lines = {r["pass_line_id"]: r for r in out["receipt_lines"]}
    # The second delivery of line 11 exceeds what is open by 2; the import is inspected only.
    assert {i: (r["accepted_qty"], r["value"], r["locator_id"]) for i, r in lines.items()} == {
        1: (6, 15, 2), 2: (8, 8, 3), 3: (4, 10, 2)}
    assert {r["pass_line_id"]: r["refused_qty"] for r in out["inspection_lines"]} == {1: 0, 2: 0, 3: 2, 4: 0}
    assert len(out["inspections"]) == 4 and {r["status"] for r in out["receipts"]} == {"CLOSED"}
    assert {r["inspection_id"] for r in out["inspections"]} >= {r["receipt_id"] for r in out["receipts"]}
    assert {r["locator_id"]: r["qty"] for r in out["locators"]} == {2: 14, 3: 8}
    assert [r["indent_id"] for r in out["closed_indents"]] == [91] and [r["po_id"] for r in out["closed_orders"]] == [2]
    assert {r["pass_line_id"]: r["reason"] for r in out["not_inspected"]} == {
        5: "no such order line", 6: "no such order line", 7: "nothing arrived"}

    more = first.unionByName(passes(spark, (4, 8, 12, 9, 5), (4, 9, 11, 1, 5)))
    again = jobs.run_goods_receipt(more, orders, indents, locators, str(tmp_path), version=2)
    assert [(r["pass_line_id"], r["accepted_qty"]) for r in again["receipt_lines"].collect()] == [(8, 5)]
    assert [r["po_id"] for r in again["closed_orders"].collect()] == [1]
    ids = again["receipts"].select("receipt_id").collect()
    assert ids[0][0] > max(r["receipt_id"] for r in out["receipts"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_supplier_performance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = jobs.supplier_performance(spark, data_dir)
    assert assert_same_rows(df, reference_sql("supplier_performance"), data_dir) > 0
    assert df.filter(F.col("delivered_qty") + F.col("missing_qty") != F.col("due_qty")).count() == 0
