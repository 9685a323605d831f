"""Cylinders that pass from one distributor to another.

The first distributor returns its empties to the transfer store. For each such
return the empties leave that store and as many full packages enter a store that
sells, and the second distributor gets an order, a delivery, a gate pass and an
invoice for them. Only the deposit is charged.

An agreement says who takes over the cylinders of whom: ``agreement_id``, the
tenant, ``from_customer_id``, ``to_customer_id`` and the selling store
``location_id``. If a distributor has several, the one with the highest id counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.operators.numbering import assign_numbers
from gasledger.sources import TENANT
from gasledger.sources.schemas import schema_of

#: Deposit for one package.
DEPOSIT = 1300
#: The lines of one run that have these in common share an order.
ORDER = [*TENANT, "to_customer_id", "location_id"]
#: Ids given to new documents, and the raw table that each continues.
ORDER_IDS = {"sales_order_id": "sales_orders", "challan_id": "delivery_lines",
             "sales_invoice_id": "invoice_lines"}
LINE_IDS = {"sales_order_item_id": "sales_order_lines", "challan_item_id": "delivery_lines",
            "invoice_item_id": "invoice_lines"}


def judged_returns(returns: DataFrame, agreements: DataFrame, stores: DataFrame, items: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """Approved returns at a transfer store whose customer has an agreement.

    ``reject_reason`` is NULL where the cylinders can be passed on. Returns of
    customers without an agreement are left out; they wait for one.
    """
    store = stores.select(*TENANT, "location_id", "store_type", "is_active")
    sells = F.broadcast(store.filter("store_type = 'FG' and is_active = 'Y'")
                        .select(*TENANT, "location_id", F.lit(True).alias("_sells")))
    takers = customers.select(F.col("customer_id").alias("to_customer_id"), "customer_type",
                              F.lit(True).alias("_known"))
    newest = (agreements.groupBy(*TENANT, "from_customer_id")
              .agg(F.max_by(F.struct("to_customer_id", "location_id"), "agreement_id").alias("a"))
              .select(*TENANT, "from_customer_id", "a.*")
              .join(sells, [*TENANT, "location_id"], "left").join(takers, "to_customer_id", "left"))
    packages = F.broadcast(items.filter("segment1 = '91' and is_active = 'Y'")
                           .groupBy(F.col("transfer_item_id").alias("empty_item_id"))
                           .agg(F.min("item_id").alias("item_id")))
    at_transfer = F.broadcast(store.filter("store_type = 'TRANSFER'")
                              .select(*TENANT, F.col("location_id").alias("from_location_id")))
    returned = returns.filter("loan_rec_status = 'APPROVED'").select(
        "return_line_id", "loan_rec_id", *TENANT, F.col("vendor_id").alias("from_customer_id"),
        F.col("location_id").alias("from_location_id"), F.col("item_id").alias("empty_item_id"),
        F.col("received_qty").alias("qty"), "received_at")
    reason = (F.when(F.col("_known").isNull(), "the new customer is unknown")
              .when(F.col("to_customer_id") == F.col("from_customer_id"), "both customers are the same")
              .when(F.col("_sells").isNull(), "not an active selling store of this tenant")
              .when(F.col("item_id").isNull(), "no active package uses this cylinder")
              .when(~F.coalesce(F.col("qty") > 0, F.lit(False)), "no quantity"))
    return (returned.join(at_transfer, [*TENANT, "from_location_id"], "left_semi")
            .join(newest, [*TENANT, "from_customer_id"]).join(packages, "empty_item_id", "left")
            .withColumn("reject_reason", reason).drop("_known", "_sells"))


def _as_table(rows: DataFrame, name: str) -> DataFrame:
    """The columns of a raw table; those that ``rows`` lacks are NULL."""
    return rows.select(*[(F.col(field.name) if field.name in rows.columns else F.lit(None))
                         .cast(field.dataType).alias(field.name) for field in schema_of(name)])


def numbered_chain(accepted: DataFrame, last: dict[str, int], invoices: DataFrame) -> DataFrame:
    """One row per return line with the ids of all documents made for it.

    ``last`` holds the highest id in use per id column; ``invoices`` has the
    tenants' ``invoice_no`` so far.
    """
    def after(ids, position: str) -> list[Column]:
        return [(F.lit(last[name]) + F.col(position)).alias(name) for name in ids]

    none = accepted.select(F.lit(0).alias("_order"), F.lit(0).alias("_line")).limit(0)
    # Nothing is sold before it came back, so the last return dates the documents.
    orders = accepted.groupBy(*ORDER).agg(F.max("received_at").alias("dated"))
    orders = assign_numbers(orders, none, "_order", order=ORDER)
    orders = assign_numbers(orders, invoices.select(*TENANT, "invoice_no"), "invoice_no",
                            order=["_order"], scope=TENANT)
    lines = assign_numbers(accepted, none, "_line", order=["return_line_id"])
    return lines.join(orders, ORDER).select(
        "return_line_id", "loan_rec_id", *TENANT, "from_customer_id", "to_customer_id", "customer_type",
        "from_location_id", "location_id", "empty_item_id", "item_id", "qty", "received_at", "dated",
        *after([*ORDER_IDS, "gate_pass_id"], "_order"), "invoice_no", *after(LINE_IDS, "_line"),
        (F.lit(last["movement_id"]) + 2 * F.col("_line") - 1).alias("movement_id"))


def chain_documents(chain: DataFrame, deposit: int = DEPOSIT) -> dict[str, DataFrame]:
    """The rows that a numbered chain adds to each raw table, and its gate passes.

    The invoices still have to be posted. ``stock_movements`` gets two rows for a
    return: the empties out of the transfer store, the packages into the selling one.
    """
    free, charged = F.lit(0), F.lit(deposit)
    wide = chain.select(
        "*", F.col("to_customer_id").alias("customer_id"), F.to_date("dated").alias("order_date"),
        F.lit("CLOSED").alias("order_status"), F.col("dated").alias("created_at"),
        F.col("qty").alias("delivered_qty"), free.alias("adjusted_qty"),
        *[free.alias(c) for c in ("rate", "amount", "vat_amount", "vat_amount_1", "vat_amount_2", "st_amount")],
        *[charged.alias(c) for c in ("rate1", "security_rate")],
        *[(F.col("qty") * charged).alias(c) for c in ("amount1", "security_amount")],
        F.col("dated").alias("challan_date"), F.lit("INVOICED").alias("delivery_status"),
        F.col("dated").alias("invoice_date"), F.lit("CREATED").alias("invoice_status"))
    out = F.struct(F.lit(0).alias("at"), F.col("from_location_id").alias("location_id"),
                   F.col("empty_item_id").alias("item_id"), (-F.col("qty")).alias("qty"))
    into = F.struct(F.lit(1).alias("at"), "location_id", "item_id", "qty")
    moves = chain.select(
        "movement_id", *TENANT, F.col("loan_rec_id").alias("doc_id"), F.col("received_at").alias("moved_at"),
        F.col("dated").alias("posted_at"), F.lit("ADJ").alias("doc_type"), free.alias("amount"),
        F.explode(F.array(out, into)).alias("m")).select("*", "m.*")
    return {
        "stock_movements": _as_table(moves.withColumn("movement_id", F.col("movement_id") + F.col("at")),
                                     "stock_movements"),
        "sales_orders": _as_table(wide, "sales_orders").distinct(),
        "sales_order_lines": _as_table(wide, "sales_order_lines"),
        "delivery_lines": _as_table(wide, "delivery_lines"),
        "gate_passes": chain.groupBy("gate_pass_id", "challan_id", *TENANT, "location_id", "dated").agg(
            F.sum("qty").alias("qty")),
        "invoice_lines": _as_table(wide, "invoice_lines"),
    }
