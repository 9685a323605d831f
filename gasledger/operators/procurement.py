"""Procurement operators: open purchase-order shipments.

Purchase orders arrive as a header table (po_id, tenant, vendor, po_type
'P' goods or 'S' services, po_status) and a shipment schedule
(po_item_shipment_id, po_id, item_id, ship_qty, received_qty, ship_date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.functions import nz


def open_shipments(pos: DataFrame, shipments: DataFrame, order_type: str) -> DataFrame:
    """Shipments of approved orders of ``order_type`` still short of their
    shipped quantity. A NULL received quantity drops the row, as the gate
    pass screen cannot show it."""
    heads = pos.filter((F.col("po_status") == "APPROVED") & (F.col("po_type") == order_type))
    return (shipments.filter(F.col("ship_qty") > F.col("received_qty"))
            .join(heads.select("po_id", "company_id", "branch_id", "vendor_id", "po_type"),
                  "po_id", "inner")
            .select("po_item_shipment_id", "po_id", "company_id", "branch_id", "vendor_id",
                    "po_type", "item_id", "ship_date", "ship_qty", "received_qty",
                    (F.col("ship_qty") - F.col("received_qty")).cast("decimal(18,3)")
                    .alias("balance_qty")))


def purchase_order_book(orders: DataFrame) -> DataFrame:
    """Value, scheduled and received quantities, next due shipment and new status per order.

    An approved order closes once its shipments have brought all that was
    scheduled. Lines and shipments are lists in the order's row, so nothing is
    shuffled.
    """
    def total(values: Column, kind: str) -> Column:
        return F.aggregate(values, F.lit(0).cast(kind), lambda a, x: (a + x).cast(kind))

    lines = F.coalesce("lines", F.array())
    shipments = F.coalesce("shipments", F.array())
    value = total(F.transform(lines, lambda x: nz(x["qty"]) * nz(x["rate"])), "decimal(36,7)")
    scheduled = total(F.transform(shipments, lambda x: nz(x["ship_qty"])), "decimal(28,3)")
    received = total(F.transform(shipments, lambda x: nz(x["received_qty"])), "decimal(28,3)")
    due = F.filter(shipments, lambda x: nz(x["ship_qty"]) > nz(x["received_qty"]))
    closes = ((F.col("po_status") == "APPROVED") & (F.size(shipments) > 0)
              & (F.col("scheduled_qty") <= F.col("received_qty")))
    return orders.select(
        "po_id", "company_id", "branch_id", "vendor_id",
        F.size(lines).cast("long").alias("line_count"),
        F.round(value, 4).cast("decimal(38,4)").alias("order_value"),
        scheduled.alias("scheduled_qty"), received.alias("received_qty"),
        F.array_min(F.transform(due, lambda x: x["ship_date"])).alias("next_ship_date"),
        "po_status", "shipments").withColumn(
        "new_status", F.when(closes, "CLOSED").otherwise(F.col("po_status"))).drop(
        "po_status", "shipments")
