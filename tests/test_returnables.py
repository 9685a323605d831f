"""Returnable-cylinder jobs: reference SQL where it exists, a plain loop for
return posting, and small hand-built cases with odd rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import duckdb
import pytest

from gasledger.operators import returnables as ops


def loop_posting(lots, lines):
    """Receipt-by-receipt, line-by-line posting, written as plainly as possible."""
    def key_of(r):
        return (r["company_id"], r["branch_id"], r["customer_id"], r["item_id"])

    open_by_key = defaultdict(list)
    for lot in sorted(lots, key=lambda r: r["reference_id"]):
        rcv = lot["received_qty"] or D(0)
        if lot["status"] == "APPROVED" and lot["qty"] > rcv:
            cap = max(D(0), lot["qty"] - rcv - (lot["adjusted_qty"] or D(0)))
            open_by_key[key_of(lot)].append(
                {"ref": lot["reference_id"], "left": cap, "adj": lot["adjusted_qty"] or D(0)})
    receipts = defaultdict(list)
    for line in lines:
        if line["loan_rec_status"] == "HOD_APP":
            receipts[line["loan_rec_id"]].append(dict(line, customer_id=line["vendor_id"]))
    out, refused = [], set()
    for rec_id in sorted(receipts):
        rec_lines = sorted(receipts[rec_id], key=lambda r: r["return_line_id"])
        if any(key_of(ln) in open_by_key
               and ln["received_qty"] > sum(x["left"] for x in open_by_key[key_of(ln)])
               for ln in rec_lines):
            refused.add(rec_id)
            continue
        for ln in rec_lines:
            want = ln["received_qty"]
            for lot in open_by_key.get(key_of(ln), []):
                take = min(lot["left"], want)
                if take > 0:
                    lot["left"] -= take
                    lot["adj"] += take
                    want -= take
                    out.append((rec_id, ln["return_line_id"], lot["ref"], ln["customer_id"],
                                ln["item_id"], take, lot))
    return [(*row, lot["adj"]) for *row, lot in out], refused


def _rows(data_dir, table):
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


LOTS = ("reference_id bigint, company_id bigint, branch_id string, customer_id bigint, "
        "item_id bigint, qty decimal(18,3), received_qty decimal(18,3), "
        "adjusted_qty decimal(18,3), status string, created_at timestamp_ntz")
RETURNS = ("return_line_id bigint, loan_rec_id bigint, company_id bigint, branch_id string, "
           "vendor_id bigint, location_id bigint, item_id bigint, received_qty decimal(18,3), "
           "our_fault_qty decimal(18,3), customer_fault_qty decimal(18,3), "
           "leakage_qty decimal(18,3), loan_rec_status string")


def test_refusal_frees_capacity_for_later_receipts(spark):
    t = dt.datetime(2024, 1, 1)
    lots = spark.createDataFrame([
        (1, 1, "01", 7, 95, D(5), None, None, "APPROVED", t),
        (2, 1, "01", 7, 95, D(5), D(1), D(1), "APPROVED", t),   # capacity 3
        (3, 1, "01", 7, 95, D(4), D(4), None, "APPROVED", t),   # fully received: not open
        (4, 1, "01", 7, 95, D(9), None, None, "CANCELED", t),
    ], LOTS)
    rets = spark.createDataFrame([
        (10, 100, 1, "01", 7, 3, 95, D(9), D(1), None, D(0), "HOD_APP"),  # 9 > 8: refused
        (11, 101, 1, "01", 7, 3, 95, D(6), None, None, None, "HOD_APP"),  # fills lot 1, 1 of lot 2
        (12, 102, 1, "01", 7, 3, 95, D(2), None, None, None, "HOD_APP"),
        (13, 102, 1, "01", 7, 3, 95, D(2), None, None, None, "HOD_APP"),  # singly <= 2: accepted
        (14, 103, 1, "01", 7, 3, 96, D(4), None, None, None, "HOD_APP"),  # no open lot: passes
        (15, 104, 1, "01", 7, 3, 95, D(1), None, None, None, "CREATED"),  # not posted
    ], RETURNS)
    out = ops.post_returns(rets, lots)
    alloc = sorted((r.return_line_id, r.reference_id, r.take, r.adjusted_after)
                   for r in out["allocations"].collect())
    assert alloc == [(11, 1, D("5.000"), D("5.000")), (11, 2, D("1.000"), D("4.000")),
                     (12, 2, D("2.000"), D("4.000"))]
    assert [r.loan_rec_id for r in out["refused"].collect()] == [100]
    rem = sorted((r.return_line_id, r.remainder) for r in out["remainders"].collect())
    assert rem == [(13, D("2.000")), (14, D("4.000"))]
    new_adj = {r.reference_id: r.adjusted_qty for r in out["lots"].collect()}
    assert new_adj == {1: D("5.000"), 2: D("4.000"), 3: None, 4: None}


def test_refusals_of_many_customers_in_small_batches(spark):
    lines = [(customer, 100 + receipt, item, None if (customer, receipt) == (3, 0) else D(2 + receipt))
             for customer in range(5) for receipt in range(4) for item in (95, 96)]
    lines.append((None, 100, 95, D(99)))
    returned = spark.createDataFrame(lines, "customer_id bigint, loan_rec_id bigint, item_id bigint, "
                                            "received_qty decimal(18,3)").selectExpr(
        "1L as company_id", "'01' as branch_id", "*")
    capacity = returned.select(*ops.LOT_KEY).distinct().selectExpr(
        "*", "cast(if(item_id = 95, 6, 50) as decimal(28,3)) as capacity")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        refused = ops.refused_receipts(returned, capacity)
        got = sorted(tuple(r) for r in refused.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    # Item 95 has room for 2 + 3 of the 2, 3, 4 and 5 returned. Customer 3 began with
    # a receipt without quantities, after which nothing is refused.
    assert got == sorted(row for _ in range(4) for row in [
        (102, 95, D(1)), (102, 96, D(45)), (103, 95, D(1)), (103, 96, D(45))])
    # One Python call per partition, not one per customer.
    plan = refused._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_lot_corrections_orderings(spark):
    t = dt.datetime(2024, 1, 1)
    lots = spark.createDataFrame([
        (1, 1, "01", 7, 95, D(5), D(2), None, "APPROVED", t),
        (2, 1, "01", 7, 95, D(5), D(4), None, "CLOSED", t),
        (3, 1, "01", 7, 95, D(3), None, None, "APPROVED", t),
        (4, 1, "01", 8, 95, D(2), D(2), None, "APPROVED", t),
        (5, 1, "01", 8, 95, D(6), D(3), None, "APPROVED", t),
        (6, 1, "01", 8, 95, D(2), None, None, "APPROVED", t),    # NULL received: not reduced
        (7, 1, "01", 8, 95, D(2), D(1), None, "CANCELED", t),
    ], LOTS)
    corr = spark.createDataFrame([(7, 95, D("4.4")), (8, 95, D("-2.5")), (9, 95, D("0.2"))],
                                 "customer_id bigint, item_id bigint, correction decimal(18,3)")
    got = sorted((r.reference_id, r.received_qty, r.is_updated)
                 for r in ops.correct_lot_receipts(corr, lots).collect())
    # +4: newest first -> lot 3 takes 3, lot 2 takes 1.  -3 (rounded half away):
    # smallest qty first -> lot 4 drops 2, lot 5 drops 1.
    assert got == [(2, D("5.000"), "Y"), (3, D("3.000"), "Y"), (4, D("0.000"), "Y"),
                   (5, D("2.000"), "Y")]


def test_custody_moves_between_types(spark):
    rows = [(1, "01", 7, 95, D(5), "DAMAGE", "APPROVED"), (1, "01", 7, 95, D(2), "SCRAP", "APPROVED"),
            (1, "01", 7, 95, D(1), "REPAIR", "APPROVED"),
            (1, "01", 7, 95, D(1), "REPAIR-FAILED", "APPROVED"),
            (1, "01", 7, 95, D(9), "SCRAP", "CANCELED"), (1, "01", 7, 95, D(3), "OTHER", "APPROVED")]
    transfers = spark.createDataFrame(rows, "company_id bigint, branch_id string, vendor_id bigint, "
                                            "item_id bigint, qty decimal(18,3), "
                                            "transfer_type string, transfer_status string")
    got = {r.custody: r.qty for r in ops.custody_balances(transfers).collect()}
    assert got == {"DAMAGE": D("2.000"), "SCRAP": D("3.000"), "REPAIR": D("0.000")}
