"""Passing returned cylinders on to another distributor; all rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gasledger.plans import transfers
from gasledger.plans.transfers import run_customer_transfers
from gasledger.sources.schemas import schema_of

TENANT = {"company_id": 1, "branch_id": "01"}
DOCUMENTS = ["sales_orders", "sales_order_lines", "delivery_lines", "gate_passes", "invoice_lines"]
RAW = ["sales_orders", "sales_order_lines", "delivery_lines", "invoice_lines", "stock_movements"]
AGREEMENT = "agreement_id long, company_id long, branch_id string, from_customer_id long, " \
            "to_customer_id long, location_id long"


def table(spark, name, *rows):
    """Rows of a raw table; columns that are not named are NULL."""
    fields = schema_of(name)
    return spark.createDataFrame([tuple(row.get(f.name) for f in fields) for row in rows], fields)


def returned(line, customer, qty=5, location=33, item=950, **more):
    return {**TENANT, "return_line_id": line, "loan_rec_id": line // 10, "vendor_id": customer,
            "location_id": location, "item_id": item, "received_qty": None if qty is None else Decimal(qty),
            "loan_rec_status": "APPROVED", "received_at": dt.datetime(2025, 5, line % 28 + 1), **more}


@pytest.fixture
def tables(spark):
    raw = {name: table(spark, name) for name in RAW}
    raw["sales_orders"] = table(spark, "sales_orders", {**TENANT, "sales_order_id": 70})
    raw["invoice_lines"] = table(spark, "invoice_lines", {**TENANT, "invoice_item_id": 8, "sales_invoice_id": 4,
                                                          "invoice_no": 500})
    stores = [{**TENANT, "location_id": i, "store_type": kind, "is_active": active}
              for i, kind, active in [(33, "TRANSFER", "Y"), (40, "FG", "Y"), (41, "FG", "N"), (50, "RM", "Y")]]
    items = [{"item_id": i, "segment1": kind, "is_active": "Y", "transfer_item_id": empty}
             for i, kind, empty in [(910, "91", 950), (911, "91", 950), (920, "92", 950), (950, "95", None),
                                    (951, "95", None)]]
    return SimpleNamespace(
        spark=spark, **raw, stores=table(spark, "stores", *stores), gas_items=table(spark, "gas_items", *items),
        distributors=table(spark, "distributors", *[{**TENANT, "customer_id": i, "customer_type": 2}
                                                    for i in (1, 2, 3, 4)]))


def agreed(spark, *rows):
    return spark.createDataFrame([(i, 1, "01", *row) for i, row in enumerate(rows)], AGREEMENT)


def test_documents_of_a_transfer(spark, tables, tmp_path):
    returns = table(spark, "cylinder_returns", returned(11, 1), returned(12, 1, 7), returned(21, 2),
                    returned(31, 4), returned(32, 1, location=50), returned(33, 1, loan_rec_status="CREATED"))
    out = run_customer_transfers(tables, returns, agreed(spark, (1, 2, 40), (1, 3, 40), (2, 4, 40)), str(tmp_path))
    # The newest agreement of customer 1 counts; 4 has none; 32 and 33 are no approved returns at a transfer store.
    chain = {r["return_line_id"]: r for r in out["chain"].collect()}
    assert {line: r["to_customer_id"] for line, r in chain.items()} == {11: 3, 12: 3, 21: 4}
    assert [chain[i]["sales_order_id"] for i in (11, 12, 21)] == [71, 71, 72]
    assert [chain[i]["invoice_no"] for i in (11, 12, 21)] == [501, 501, 502]
    assert [chain[i]["invoice_item_id"] for i in (11, 12, 21)] == [9, 10, 11]
    invoices = {r["invoice_item_id"]: r for r in out["invoice_lines"].collect()}
    assert [(r["item_id"], r["amount"], r["security_amount"]) for _, r in sorted(invoices.items())] == [
        (910, 0, 6500), (910, 0, 9100), (910, 0, 6500)]
    assert {name: out[name].count() for name in DOCUMENTS} == {
        "sales_orders": 2, "sales_order_lines": 3, "delivery_lines": 3, "gate_passes": 2, "invoice_lines": 3}
    stock = {(r[0], r[1]): r[2] for r in out["stock_movements"].groupBy("location_id", "item_id").agg(
        F.sum("qty")).collect()}
    assert stock == {(33, 950): -17, (40, 910): 17}
    assert out["stock_movements"].select("movement_id").distinct().count() == 6
    passes = {r["challan_id"]: r["qty"] for r in out["gate_passes"].collect()}
    delivered = out["delivery_lines"].groupBy("challan_id").agg(F.sum("qty").alias("qty"))
    assert passes == {r["challan_id"]: r["qty"] for r in delivered.collect()}


def test_each_return_is_passed_on_once(spark, tables, tmp_path, monkeypatch):
    returns = table(spark, "cylinder_returns", returned(11, 1), returned(21, 2))
    first = agreed(spark, (1, 3, 40))

    def interrupted(_, root, version, written):
        for name, rows in written.items():
            rows.write.parquet(f"{root}/v={version:012d}/{name}")
        raise OSError("stopped before the version was marked")

    with monkeypatch.context() as broken:
        broken.setattr(transfers, "publish_version", interrupted)
        with pytest.raises(OSError):
            run_customer_transfers(tables, returns, first, str(tmp_path))
    assert run_customer_transfers(tables, returns, first, str(tmp_path))["chain"].count() == 1
    again = run_customer_transfers(tables, returns, first, str(tmp_path))
    assert {again[name].count() for name in DOCUMENTS} == {1} and again["stock_movements"].count() == 2
    later = run_customer_transfers(tables, returns, agreed(spark, (1, 3, 40), (2, 3, 40)), str(tmp_path))
    for name, column in [("sales_orders", "sales_order_id"), ("invoice_lines", "invoice_no"),
                         ("gate_passes", "gate_pass_id"), ("delivery_lines", "challan_item_id")]:
        ids = sorted(r[0] for r in later[name].select(column).collect())
        assert len(ids) == 2 and ids[1] == ids[0] + 1


def test_refused_transfers_wait(spark, tables, tmp_path):
    returns = table(spark, "cylinder_returns", returned(11, 1), returned(21, 2), returned(31, 3),
                    returned(41, 4, item=951), returned(42, 4, qty=None), returned(43, 4, qty=0))
    out = run_customer_transfers(
        tables, returns, agreed(spark, (1, 99, 40), (2, 2, 40), (3, 1, 41), (4, 1, 40)), str(tmp_path))
    assert {r["return_line_id"]: r["reject_reason"] for r in out["refused"].collect()} == {
        11: "the new customer is unknown", 21: "both customers are the same",
        31: "not an active selling store of this tenant", 41: "no active package uses this cylinder",
        42: "no quantity", 43: "no quantity"}
    assert {out[name].count() for name in DOCUMENTS} == {0}
    mended = run_customer_transfers(tables, returns, agreed(spark, (1, 3, 40)), str(tmp_path))
    assert mended["chain"].count() == 1 and mended["refused"].count() == 0
