"""Prices, sales-order corrections, closure and credit exposure.

The price list has no effective dates: the current price of a (customer type,
item) is the approved line of the highest approved header. Every repricing
operator first builds one change set keyed by order line and then applies it
to order, delivery and invoice lines with left joins, so each table is read
once per run however many lines change.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.functions import date_lit, nz

# Customer type whose price is the suspense rate on invoices.
SUSPENSE_CUSTOMER_TYPE = 10
OPEN_ORDER_STATUSES = ["CREATED", "SUBMITTED", "APPROVED"]
SETTLED_DELIVERY_STATUSES = ["INVOICED", "CANCELED", "CLOSED"]
PRICE_COLS = ["item_rate", "security_rate", "vat_amount_1", "vat_amount_2"]


def current_prices(price_list: DataFrame) -> DataFrame:
    """One current price per (customer_type, item_id) with the suspense rate.

    Current: header and line both 'APPROVED'; highest price_id, then highest
    price_line_id. susp_rate is the current item_rate of customer type 10.
    The price list is small master data, so the result is a broadcast side.
    """
    approved = price_list.filter((F.col("header_status") == "APPROVED")
                                 & (F.col("line_status") == "APPROVED"))
    current = (approved.groupBy("customer_type", "item_id")
               .agg(F.max_by(F.struct(*PRICE_COLS), F.struct("price_id", "price_line_id"))
                    .alias("p"))
               .select("customer_type", "item_id", "p.*"))
    suspense = current.filter(F.col("customer_type") == SUSPENSE_CUSTOMER_TYPE).select(
        "item_id", F.col("item_rate").alias("susp_rate"))
    return current.join(F.broadcast(suspense), "item_id", "left").select(
        "customer_type", "item_id", *PRICE_COLS, "susp_rate")


def _month_bounds(month: _dt.date) -> tuple[Column, Column]:
    start = month.replace(day=1)
    nxt = _dt.date(start.year + start.month // 12, start.month % 12 + 1, 1)
    return date_lit(start), date_lit(nxt)


def _priced_lines(orders: DataFrame, lines: DataFrame, prices: DataFrame) -> DataFrame:
    head = orders.select("sales_order_id", "customer_type", "order_date", "order_status",
                         "legacy_do_no", "company_id", "branch_id", "customer_id")
    # The line's own unit VATs give way to the price's.
    return (lines.drop("vat_amount_1", "vat_amount_2").join(head, "sales_order_id", "inner")
            .join(prices, ["customer_type", "item_id"], "inner"))


def _repriced(df: DataFrame) -> list[Column]:
    return [
        F.col("item_rate").alias("new_rate"),
        F.round(F.col("qty") * F.col("item_rate"), 4).cast("decimal(18,4)").alias("new_amount"),
        F.col("security_rate").alias("new_rate1"),
        F.col("vat_amount_1").alias("new_vat_amount_1"),
        F.col("vat_amount_2").alias("new_vat_amount_2"),
    ]


def stale_order_lines(orders: DataFrame, lines: DataFrame, invoice_lines: DataFrame,
                      prices: DataFrame, month: _dt.date) -> DataFrame:
    """Invoiced lines of the month's orders whose rate (or an invoice line's
    suspense rate) differs from the current price; NULL never differs.

    Leaves out cancelled orders and orders carrying a legacy number.
    """
    start, end = _month_bounds(month)
    cand = (_priced_lines(orders, lines, prices)
            .filter((F.col("order_date") >= start) & (F.col("order_date") < end)
                    & (F.col("order_status") != "CANCELED") & F.col("legacy_do_no").isNull()))
    inv = invoice_lines.select("sales_order_item_id", F.col("susp_rate").alias("inv_susp"))
    # Per invoiced candidate line: does any invoice line carry another suspense rate?
    flags = (cand.select("sales_order_item_id", "susp_rate")
             .join(inv, "sales_order_item_id", "inner")
             .groupBy("sales_order_item_id")
             .agg(F.max(F.coalesce(F.col("inv_susp") != F.col("susp_rate"), F.lit(False)))
                  .alias("susp_differs")))
    joined = cand.join(flags, "sales_order_item_id", "inner")
    stale = joined.filter(F.coalesce(F.col("rate") != F.col("item_rate"), F.lit(False))
                          | F.col("susp_differs"))
    return stale.select("sales_order_item_id", "sales_order_id", "item_id",
                        F.col("rate").alias("old_rate"), *_repriced(stale),
                        "susp_rate")


def undelivered_lines(orders: DataFrame, lines: DataFrame, invoice_lines: DataFrame,
                      prices: DataFrame, cutoff: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Orders placed before ``cutoff`` and invoiced on or after it, and the
    repricing of their lines with nothing delivered.

    Returns (selected order ids, change set).
    """
    c = date_lit(cutoff)
    late = (invoice_lines.filter(F.to_date("invoice_date") >= c)
            .select("sales_order_id").distinct())
    selected = (orders.filter(F.col("order_date") < c).select("sales_order_id")
                .join(late, "sales_order_id", "left_semi"))
    cand = (_priced_lines(orders.join(selected, "sales_order_id", "left_semi"), lines, prices)
            .filter(F.col("delivered_qty") == 0))
    return selected, cand.select("sales_order_item_id", "sales_order_id", *_repriced(cand),
                                 "susp_rate")


def apply_line_changes(changes: DataFrame, order_lines: DataFrame, delivery_lines: DataFrame,
                       invoice_lines: DataFrame) -> dict[str, DataFrame]:
    """Rewrite order, delivery and invoice lines from a change set keyed by
    sales_order_item_id: rate, amount = qty x rate and VAT = qty x unit VAT.
    The deposit rate changes on order lines only and the suspense rate on
    invoice lines only. Lines without a change pass through unchanged.
    """
    ch = changes.select("sales_order_item_id", "new_rate", "new_rate1", "new_vat_amount_1",
                        "new_vat_amount_2", F.col("susp_rate").alias("new_susp_rate"),
                        F.lit(True).alias("_hit"))
    hit = F.coalesce(F.col("_hit"), F.lit(False))

    def money(expr: Column) -> Column:
        return F.round(expr, 4).cast("decimal(18,4)")

    o = order_lines.join(ch, "sales_order_item_id", "left").select(
        *[F.when(hit, F.col("new_rate")).otherwise(F.col("rate")).alias(c) if c == "rate"
          else F.when(hit, money(F.col("qty") * F.col("new_rate"))).otherwise(F.col(c)).alias(c)
          if c == "amount"
          else F.when(hit, F.col("new_rate1")).otherwise(F.col(c)).alias(c) if c == "rate1"
          else F.when(hit, F.col("new_vat_amount_1")).otherwise(F.col(c)).alias(c)
          if c == "vat_amount_1"
          else F.when(hit, F.col("new_vat_amount_2")).otherwise(F.col(c)).alias(c)
          if c == "vat_amount_2"
          else F.col(c)
          for c in order_lines.columns])
    unit_vat = nz("new_vat_amount_1") + nz("new_vat_amount_2")
    d = delivery_lines.join(ch, "sales_order_item_id", "left").select(
        *[F.when(hit, F.col("new_rate")).otherwise(F.col(c)).alias(c) if c == "rate"
          else F.when(hit, money(F.col("qty") * F.col("new_rate"))).otherwise(F.col(c)).alias(c)
          if c == "amount"
          else F.when(hit, money(F.col("qty") * unit_vat)).otherwise(F.col(c)).alias(c)
          if c == "vat_amount"
          else F.col(c)
          for c in delivery_lines.columns])
    i = invoice_lines.join(ch, "sales_order_item_id", "left").select(
        *[F.when(hit, F.col("new_rate")).otherwise(F.col(c)).alias(c) if c == "rate"
          else F.when(hit, money(F.col("qty") * F.col("new_rate"))).otherwise(F.col(c)).alias(c)
          if c == "amount"
          else F.when(hit, money(F.col("qty") * unit_vat)).otherwise(F.col(c)).alias(c)
          if c == "st_amount"
          else F.when(hit, F.col("new_susp_rate")).otherwise(F.col(c)).alias(c)
          if c == "susp_rate"
          else F.col(c)
          for c in invoice_lines.columns])
    return {"order_lines": o, "delivery_lines": d, "invoice_lines": i}


def invoice_totals(invoice_lines: DataFrame) -> DataFrame:
    """Net (sum of amount), tax (sum of st_amount) and total per invoice.
    Deposits are excluded; the total is NULL when either sum is."""
    return invoice_lines.groupBy("sales_invoice_id").agg(
        F.sum("amount").cast("decimal(28,4)").alias("invoice_amount"),
        F.sum("st_amount").cast("decimal(28,4)").alias("sales_tax_amount"),
    ).withColumn("total_invoice_amount",
                 (F.col("invoice_amount") + F.col("sales_tax_amount")).cast("decimal(28,4)"))


def month_end_rollover(orders: DataFrame, lines: DataFrame, delivery_lines: DataFrame,
                       prices: DataFrame, prev_month: _dt.date, month: _dt.date) -> DataFrame:
    """Lines ordered last month with deliveries this month, moved onto new
    one-line orders dated the first of this month at current prices.

    moved_qty = this month's uncancelled deliveries of the line; the old line's
    delivered qty falls by it and adjusted = qty - the new delivered qty.
    """
    p_start, p_end = _month_bounds(prev_month)
    m_start, m_end = _month_bounds(month)
    head = orders.filter((F.col("order_date") >= p_start) & (F.col("order_date") < p_end)
                         & (F.col("order_status") != "CANCELED")).select(
        "sales_order_id", "customer_type", "company_id", "branch_id", "customer_id")
    moved = (delivery_lines
             .filter((F.col("delivery_status") != "CANCELED")
                     & (F.to_date("challan_date") >= m_start)
                     & (F.to_date("challan_date") < m_end))
             .groupBy("sales_order_item_id").agg(F.sum("qty").alias("moved_qty")))
    rolled = (lines.join(head, "sales_order_id", "inner")
              .join(moved, "sales_order_item_id", "inner")
              .filter(F.col("moved_qty") > 0)
              .join(F.broadcast(prices.select("customer_type", "item_id", "item_rate")),
                    ["customer_type", "item_id"], "left"))
    after = (F.col("delivered_qty") - F.col("moved_qty")).cast("decimal(18,3)")
    return rolled.select(
        F.col("sales_order_item_id").alias("old_sales_order_item_id"),
        F.col("sales_order_id").alias("old_sales_order_id"),
        "item_id", "company_id", "branch_id", "customer_id", "customer_type",
        F.col("moved_qty").cast("decimal(18,3)").alias("moved_qty"),
        F.col("item_rate").alias("new_rate"),
        after.alias("old_delivered_after"),
        (F.col("qty") - after).cast("decimal(18,3)").alias("old_adjusted_after"),
        m_start.alias("new_order_date"),
    )


def close_sales_orders(orders: DataFrame, lines: DataFrame, delivery_lines: DataFrame
                       ) -> DataFrame:
    """Orders touched by deliveries close when ordered and delivered totals are
    equal; over-delivery stays open. An order without lines keeps its status."""
    touched = delivery_lines.select("sales_order_id").distinct()
    sums = lines.groupBy("sales_order_id").agg(
        F.sum("qty").alias("total_qty"), F.sum("delivered_qty").alias("total_delivered"))
    cand = (orders.select("sales_order_id", "order_status")
            .join(touched, "sales_order_id", "left_semi")
            .join(sums, "sales_order_id", "left"))
    status = F.when(F.col("total_qty") == F.col("total_delivered"), F.lit("CLOSED")).otherwise(
        F.col("order_status"))
    return cand.select("sales_order_id",
                       F.col("total_qty").cast("decimal(28,3)").alias("total_qty"),
                       F.col("total_delivered").cast("decimal(28,3)").alias("total_delivered"),
                       status.alias("new_status"))


def open_qty() -> Column:
    return nz("qty") - nz("delivered_qty") - nz("adjusted_qty")


def available_credit(distributors: DataFrame, delivery_lines: DataFrame, orders: DataFrame,
                     lines: DataFrame) -> DataFrame:
    """opening balance + credit limit - uninvoiced deliveries - open orders.

    Uninvoiced deliveries are counted across all tenants; open orders only at
    the distributor's own tenant, and only lines with positive open qty.
    """
    uninv = (delivery_lines.filter(~F.col("delivery_status").isin(*SETTLED_DELIVERY_STATUSES))
             .groupBy("customer_id")
             .agg(F.sum(nz("amount") + nz("amount1") + nz("vat_amount")).alias("uninvoiced")))
    unit = nz("rate") + nz("vat_amount_1") + nz("vat_amount_2") + nz("rate1")
    open_lines = (lines.join(orders.filter(F.col("order_status").isin(*OPEN_ORDER_STATUSES))
                             .select("sales_order_id", "customer_id", "company_id", "branch_id"),
                             "sales_order_id", "inner")
                  .filter(open_qty() > 0)
                  .groupBy("customer_id", "company_id", "branch_id")
                  .agg(F.sum(open_qty() * unit).alias("open_orders")))
    d = (distributors.select("customer_id", "company_id", "branch_id", "opening_balance",
                             "credit_limit")
         .join(uninv, "customer_id", "left")
         .join(open_lines, ["customer_id", "company_id", "branch_id"], "left"))
    un = nz("uninvoiced").cast("decimal(28,4)")
    oo = nz("open_orders").cast("decimal(38,4)")
    avail = nz("opening_balance") + nz("credit_limit") - un - oo
    return d.select("customer_id", "company_id", "branch_id", un.alias("uninvoiced"),
                    oo.alias("open_orders"), avail.cast("decimal(38,4)").alias("available"))


def order_backlog(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Open undelivered qty, value and order count per tenant and item."""
    open_lines = (lines.join(orders.filter(F.col("order_status").isin(*OPEN_ORDER_STATUSES))
                             .select("sales_order_id", "company_id", "branch_id"),
                             "sales_order_id", "inner")
                  .withColumn("open_qty", open_qty())
                  .filter(F.col("open_qty") > 0))
    return open_lines.groupBy("company_id", "branch_id", "item_id").agg(
        F.sum("open_qty").cast("decimal(28,3)").alias("open_qty"),
        F.sum(F.col("open_qty") * nz("rate")).cast("decimal(38,4)").alias("open_value"),
        F.countDistinct("sales_order_id").alias("orders"))


def sync_customer_balances(accounts: DataFrame, ledger_balances: DataFrame
                           ) -> tuple[DataFrame, DataFrame]:
    """Set the opening balance of every branch row of a customer from the
    customer's ledger balance. Ledger balances for customers with no account
    row are returned as rejects instead of inventing rows."""
    bal = ledger_balances.select("customer_id", F.col("balance").alias("_ledger"),
                                 F.lit(True).alias("_hit"))
    updated = accounts.join(bal, "customer_id", "left").select(
        *[F.when(F.col("_hit"), F.col("_ledger")).otherwise(F.col(c)).cast(
            accounts.schema[c].dataType).alias(c) if c == "opening_balance" else F.col(c)
          for c in accounts.columns])
    rejects = ledger_balances.join(accounts.select("customer_id"), "customer_id", "left_anti")
    return updated, rejects.withColumn("reject_reason", F.lit("customer has no account row"))


def rollover_tables(moves: DataFrame, orders: DataFrame, lines: DataFrame,
                    delivery_lines: DataFrame, invoice_lines: DataFrame, prices: DataFrame,
                    month: _dt.date) -> dict[str, DataFrame]:
    """Every table a month-end rollover changes, from the numbered moves.

    ``moves`` carries one row per moved order line with its new order and line
    ids. The month's uncancelled delivery lines of a moved line, and the invoice
    lines of those deliveries, are relinked to the new order and line and repriced
    (invoice deposits are left as they are). Old lines shrink and old orders close.
    Rows without a moved line may be left out of the document tables.
    """
    m_start, m_end = _month_bounds(month)
    head = orders.select("sales_order_id", "company_id", "branch_id", "customer_id",
                         "customer_type", "created_by")
    new_orders = (moves.join(head.withColumnRenamed("sales_order_id", "old_sales_order_id"),
                             "old_sales_order_id", "inner")
                  .select(F.col("new_sales_order_id").alias("sales_order_id"), "company_id",
                          "branch_id", "customer_id", "customer_type",
                          m_start.alias("order_date"), F.lit("CLOSED").alias("order_status"),
                          F.lit(None).cast("string").alias("legacy_do_no"),
                          F.col("old_sales_order_id").alias("old_do_id"), "created_by"))
    priced = (moves.join(head.select(F.col("sales_order_id").alias("old_sales_order_id"),
                                     "customer_type"), "old_sales_order_id", "inner")
              .join(F.broadcast(prices), ["customer_type", "item_id"], "left"))
    new_lines = priced.select(
        F.col("new_sales_order_item_id").alias("sales_order_item_id"),
        F.col("new_sales_order_id").alias("sales_order_id"), "item_id",
        F.col("moved_qty").alias("qty"), F.col("moved_qty").alias("delivered_qty"),
        F.lit(0).cast("decimal(18,3)").alias("adjusted_qty"),
        F.col("item_rate").alias("rate"), F.col("security_rate").alias("rate1"),
        F.round(F.col("moved_qty") * F.col("item_rate"), 4).cast("decimal(18,4)").alias("amount"),
        "vat_amount_1", "vat_amount_2")
    shrink = moves.select(F.col("old_sales_order_item_id").alias("sales_order_item_id"),
                          "old_delivered_after", "old_adjusted_after", F.lit(True).alias("_hit"))
    old_lines = lines.join(shrink, "sales_order_item_id", "left").select(
        *[F.when(F.col("_hit"), F.col("old_delivered_after")).otherwise(F.col(c)).alias(c)
          if c == "delivered_qty"
          else F.when(F.col("_hit"), F.col("old_adjusted_after")).otherwise(F.col(c)).alias(c)
          if c == "adjusted_qty" else F.col(c)
          for c in lines.columns])
    closed = moves.select(F.col("old_sales_order_id").alias("sales_order_id")).distinct()
    old_orders = orders.join(closed.withColumn("_hit", F.lit(True)), "sales_order_id",
                             "left").select(
        *[F.when(F.col("_hit"), F.lit("CLOSED")).otherwise(F.col(c)).alias(c)
          if c == "order_status" else F.col(c) for c in orders.columns])

    link = priced.select(
        F.col("old_sales_order_item_id").alias("sales_order_item_id"),
        "new_sales_order_id", "new_sales_order_item_id", "item_rate", "vat_amount_1",
        "vat_amount_2", F.lit(True).alias("_hit"))
    in_month = ((F.col("delivery_status") != "CANCELED")
                & (F.to_date("challan_date") >= m_start) & (F.to_date("challan_date") < m_end))
    d = delivery_lines.join(link, "sales_order_item_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & in_month
    unit_vat = nz("vat_amount_1") + nz("vat_amount_2")

    def money(expr: Column) -> Column:
        return F.round(expr, 4).cast("decimal(18,4)")

    relinked_dl = d.select(
        *[F.when(hit, F.col("new_sales_order_id")).otherwise(F.col(c)).alias(c)
          if c == "sales_order_id"
          else F.when(hit, F.col("new_sales_order_item_id")).otherwise(F.col(c)).alias(c)
          if c == "sales_order_item_id"
          else F.when(hit, F.col("item_rate")).otherwise(F.col(c)).alias(c) if c == "rate"
          else F.when(hit, money(F.col("qty") * F.col("item_rate"))).otherwise(F.col(c)).alias(c)
          if c == "amount"
          else F.when(hit, money(F.col("qty") * unit_vat)).otherwise(F.col(c)).alias(c)
          if c == "vat_amount"
          else F.col(c) for c in delivery_lines.columns])
    moved_challans = (d.filter(hit).select("challan_id", "sales_order_item_id", "new_sales_order_id",
                                           "new_sales_order_item_id", "item_rate",
                                           "vat_amount_1", "vat_amount_2").distinct()
                      .withColumn("_hit", F.lit(True)))
    i = invoice_lines.join(moved_challans, ["challan_id", "sales_order_item_id"], "left")
    ihit = F.coalesce(F.col("_hit"), F.lit(False))
    relinked_il = i.select(
        *[F.when(ihit, F.col("new_sales_order_id")).otherwise(F.col(c)).alias(c)
          if c == "sales_order_id"
          else F.when(ihit, F.col("new_sales_order_item_id")).otherwise(F.col(c)).alias(c)
          if c == "sales_order_item_id"
          else F.when(ihit, F.col("item_rate")).otherwise(F.col(c)).alias(c) if c == "rate"
          else F.when(ihit, money(F.col("qty") * F.col("item_rate"))).otherwise(F.col(c)).alias(c)
          if c == "amount"
          else F.when(ihit, money(F.col("qty") * unit_vat)).otherwise(F.col(c)).alias(c)
          if c == "st_amount"
          else F.col(c) for c in invoice_lines.columns])
    return {"new_orders": new_orders, "new_order_lines": new_lines, "order_lines": old_lines,
            "orders": old_orders, "delivery_lines": relinked_dl, "invoice_lines": relinked_il}


def with_store_attributes(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Store name, type and date-bypass flag by location_id; the flag is 'N'
    when the store is missing or has none. Stores are small master data."""
    s = stores.select("location_id", F.col("location_name").alias("store_name"),
                      "store_type", F.col("dc_date_bypass").alias("_bypass"))
    return (rows.join(F.broadcast(s), "location_id", "left")
            .withColumn("dc_date_bypass", F.coalesce(F.col("_bypass"), F.lit("N")))
            .drop("_bypass"))


def revise_transport_tariffs(headers: DataFrame, lines: DataFrame, locations: DataFrame,
                             rate) -> dict[str, DataFrame]:
    """Clone the approved transport tariffs of the given locations as new
    'CREATED' versions whose lines all carry ``rate``.

    New header ids follow the highest header id, new tariff numbers the
    highest number of the same tenant, and new line ids the highest line id.
    Activating the new versions is a separate approval step.
    """
    from gasledger.operators.numbering import assign_numbers

    src = (headers.filter(F.col("status") == "APPROVED")
           .join(locations.select("location_id"), "location_id", "left_semi")
           .withColumnRenamed("trans_cost_id", "old_trans_cost_id"))
    ids = assign_numbers(src.drop("trans_cost_no"), headers.select("trans_cost_id"),
                         "trans_cost_id", order=["old_trans_cost_id"])
    new_heads = assign_numbers(ids, headers.select("company_id", "branch_id", "trans_cost_no"),
                               "trans_cost_no", order=["old_trans_cost_id"],
                               scope=["company_id", "branch_id"])
    new_heads = new_heads.withColumn("status", F.lit("CREATED"))
    link = new_heads.select("old_trans_cost_id", "trans_cost_id")
    cloned = (lines.join(link.withColumnRenamed("old_trans_cost_id", "_old"),
                         lines["trans_cost_id"] == F.col("_old"), "inner")
              .drop(lines["trans_cost_id"]).drop("_old")
              .withColumnRenamed("trans_item_id", "old_trans_item_id"))
    new_lines = assign_numbers(cloned, lines.select("trans_item_id"), "trans_item_id",
                               order=["old_trans_item_id"])
    new_lines = (new_lines.withColumn("rate", F.lit(rate).cast("decimal(18,4)"))
                 .withColumn("status", F.lit("CREATED")))
    return {"headers": new_heads, "lines": new_lines}
