"""Named price, repricing, rollover, closure, credit and backlog jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import ageing, documents
from gasledger.operators import orders as ops
from gasledger.operators.numbering import assign_numbers
from gasledger.plans.common import Tables
from gasledger.plans.corrections import publish, publish_corrections, rewritten, whole
from gasledger.session import new_run_dir, stage
from gasledger.sinks import publish_version, read_published

# Parameters of the scheduled correction runs.
REPRICE_MONTH = _dt.date(2025, 5, 1)
UNDELIVERED_CUTOFF = _dt.date(2025, 1, 1)
ROLLOVER_PREV_MONTH = _dt.date(2025, 4, 1)
ROLLOVER_MONTH = _dt.date(2025, 5, 1)
AGEING_DAY = _dt.date(2025, 6, 30)


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rate, deposit, unit VATs and suspense rate per customer type and item."""
    return ops.current_prices(Tables(spark, data_dir).price_list)


def _publish_repricing(t: Tables, changes: DataFrame, reports: dict[str, DataFrame], out_root: str
                       ) -> dict[str, DataFrame]:
    """Reprice the lines of a change set in all three tables and publish what follows."""
    def affected(lines: DataFrame) -> DataFrame:
        return lines.join(changes.select("sales_order_item_id"), "sales_order_item_id", "left_semi")

    applied = ops.apply_line_changes(changes, affected(t.sales_order_lines), affected(t.delivery_lines),
                                     affected(t.invoice_lines))
    return publish_corrections(t, applied, {"changes": changes, **reports}, out_root)


def monthly_repricing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    prices = ops.current_prices(t.price_list)
    return ops.stale_order_lines(t.sales_orders, t.sales_order_lines, t.invoice_lines, prices,
                                 REPRICE_MONTH)


def run_monthly_repricing(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, DataFrame]:
    """Reprice the month's stale invoiced lines and publish the corrected documents
    with their invoice totals, vouchers and mart."""
    changes = stage(monthly_repricing_changes(spark, data_dir), "monthly_repricing")
    return _publish_repricing(Tables(spark, data_dir), changes, {}, out_root)


def monthly_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of the month whose invoiced price is stale, with new prices."""
    out = run_monthly_repricing(spark, data_dir, new_run_dir(spark, "monthly_repricing"))["changes"]
    return out.select("sales_order_item_id", "sales_order_id", "item_id", "old_rate",
                      "new_rate", "new_amount", "new_rate1", "new_vat_amount_1",
                      "new_vat_amount_2")


def run_undelivered_repricing(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, DataFrame]:
    """Log pre-images of every line of the selected orders once, reprice the
    undelivered lines in all three tables and publish everything together."""
    t = Tables(spark, data_dir)
    prices = ops.current_prices(t.price_list)
    selected, changes = ops.undelivered_lines(t.sales_orders, t.sales_order_lines,
                                              t.invoice_lines, prices, UNDELIVERED_CUTOFF)
    selected, changes = (stage(rows, "undelivered_repricing") for rows in (selected, changes))
    logs = {f"{name}_log": lines.join(selected, "sales_order_id", "left_semi")
            for name, lines in [("order_lines", t.sales_order_lines), ("delivery_lines", t.delivery_lines),
                                ("invoice_lines", t.invoice_lines)]}
    return _publish_repricing(t, changes, logs, out_root)


def undelivered_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undelivered lines of orders placed before the cutoff and invoiced after it."""
    out = run_undelivered_repricing(
        spark, data_dir, new_run_dir(spark, "undelivered_repricing"))["changes"]
    return out.select("sales_order_item_id", "sales_order_id", "new_rate", "new_amount",
                      "new_rate1", "new_vat_amount_1", "new_vat_amount_2")


def rollover_moves(t: Tables) -> DataFrame:
    """Last month's lines delivered this month, each with the ids of its new order and line."""
    prices = ops.current_prices(t.price_list)
    rolled = ops.month_end_rollover(t.sales_orders, t.sales_order_lines, t.delivery_lines,
                                    prices, ROLLOVER_PREV_MONTH, ROLLOVER_MONTH)
    moves = rolled.select("old_sales_order_item_id", "old_sales_order_id", "item_id", "moved_qty", "new_rate",
                          "old_delivered_after", "old_adjusted_after")
    for used, column in ((t.sales_orders, "sales_order_id"), (t.sales_order_lines, "sales_order_item_id")):
        moves = assign_numbers(moves, used.select(column), f"new_{column}",
                               order=["old_sales_order_item_id"], existing_id_col=column)
    return moves


def run_month_end_rollover(spark: SparkSession, data_dir: str, out_root: str
                           ) -> dict[str, DataFrame]:
    """Move the lines onto new orders and publish every changed document with its
    invoice totals, vouchers and mart."""
    t = Tables(spark, data_dir)
    moves = stage(rollover_moves(t), "month_end_rollover")

    def affected(table: DataFrame, column: str) -> DataFrame:
        return table.join(moves.select(F.col(f"old_{column}").alias(column)), column, "left_semi")

    orders = affected(t.sales_orders, "sales_order_id")
    lines, deliveries, invoices = (affected(table, "sales_order_item_id") for table in (
        t.sales_order_lines, t.delivery_lines, t.invoice_lines))
    made = ops.rollover_tables(moves, orders, lines, deliveries, invoices,
                               ops.current_prices(t.price_list), ROLLOVER_MONTH)
    new = {name: stage(made.pop(name), "month_end_rollover") for name in ("new_orders", "new_order_lines")}
    made["orders"] = made["orders"].unionByName(new["new_orders"], allowMissingColumns=True)
    made["order_lines"] = made["order_lines"].unionByName(new["new_order_lines"])
    return publish_corrections(t, made, {"moves": moves, **new}, out_root)


def month_end_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month's lines delivered this month, moved onto new numbered orders."""
    moves = run_month_end_rollover(spark, data_dir, new_run_dir(spark, "month_end_rollover"))["moves"]
    return moves.drop("new_sales_order_item_id")


def run_order_closure(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, DataFrame]:
    """Publish the orders with their new statuses, and the totals that decided them."""
    t = Tables(spark, data_dir)
    judged = stage(ops.close_sales_orders(t.sales_orders, t.sales_order_lines, t.delivery_lines),
                   "sales_order_closure")
    closed = judged.select("sales_order_id", "new_status")
    changed = (t.sales_orders.join(closed, "sales_order_id").filter("new_status != order_status")
               .withColumn("order_status", F.col("new_status")).select(*t.sales_orders.columns))
    orders, before = rewritten(t, "orders", changed)
    return publish(spark, out_root, {"orders": orders, "totals": whole(judged)}, {"orders": before})


def sales_order_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders touched by deliveries, closed when ordered equals delivered."""
    return run_order_closure(spark, data_dir, new_run_dir(spark, "sales_order_closure"))["totals"]


def available_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining credit per distributor row."""
    t = Tables(spark, data_dir)
    return ops.available_credit(t.distributors, t.delivery_lines, t.sales_orders,
                                t.sales_order_lines)


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open undelivered quantity and value per tenant and item."""
    t = Tables(spark, data_dir)
    return ops.order_backlog(t.sales_orders, t.sales_order_lines)


def store_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store name, type and date-bypass flag on every delivery line."""
    t = Tables(spark, data_dir)
    return ops.with_store_attributes(t.delivery_lines, t.stores).select(
        "challan_item_id", "company_id", "branch_id", "store_name", "store_type",
        "dc_date_bypass")


def document_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order, delivery and invoice documents disagree."""
    t = Tables(spark, data_dir)
    return documents.document_chain_audit(t.sales_order_lines, t.delivery_lines, t.invoice_lines)


def run_transport_cost(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, DataFrame]:
    """Publish the transport cost per delivery and the lines no tariff covers."""
    t = Tables(spark, data_dir)
    lines = documents.with_tariffs(t.delivery_lines, t.transport_tariffs)
    tables = {"costs": documents.transport_cost(lines),
              "uncovered_lines": lines.filter("tariff_rate is null").drop("tariff_rate")}
    publish_version(spark, out_root, 1, tables)
    return {name: read_published(spark, out_root, name) for name in tables}


def delivery_transport_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport cost payable per delivery, from the newest approved tariffs."""
    return run_transport_cost(
        spark, data_dir, new_run_dir(spark, "delivery_transport_cost"))["costs"]


def receivables_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer in debt owes, by the age of the newest invoices."""
    t = Tables(spark, data_dir)
    return ageing.receivables_ageing(t.distributors, t.invoice_lines, AGEING_DAY)
