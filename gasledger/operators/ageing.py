"""Ageing: how old the part of a balance is that came in last.

A balance (stock on hand, a customer's debt) is matched with the newest inflows,
each in full and the last one in part, until they add up to it. Ages count in
days, so inflows are summed per key and day first; a key then has at most one
row a day, however many movements it has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasledger.functions import date_lit, nz

TENANT_STOCK = ["company_id", "branch_id", "location_id", "item_id"]
QTY_SUM, MONEY_SUM = "decimal(28,3)", "decimal(28,4)"


def _counted(key: list[str], inflow: str, balance: str) -> Column:
    """The part of a day's inflow that the balance still holds."""
    newer = F.sum(inflow).over(Window.partitionBy(*key).orderBy(F.col("day").desc())
                               .rowsBetween(Window.unboundedPreceding, -1))
    return F.greatest(F.lit(0), F.least(F.col(inflow), F.col(balance) - F.coalesce(newer, F.lit(0))))


def _buckets(as_of: _dt.date, edges: list[int], prefix: str, kind: str) -> list[Column]:
    """Sums of ``counted`` by age: up to each edge, and over the last one."""
    age, out, low = F.datediff(date_lit(as_of), "day"), [], 0
    for edge in edges:
        inside = age.between(low, edge)
        out.append((inside, f"{prefix}_{low}_{edge}"))
        low = edge + 1
    out.append((age >= low, f"{prefix}_over_{edges[-1]}"))
    return [F.coalesce(F.sum(F.when(inside, F.col("counted"))), F.lit(0)).cast(kind).alias(name)
            for inside, name in out]


def stock_ageing(ledger: DataFrame, as_of: _dt.date) -> DataFrame:
    """Stock on hand per stock key by the age of the movements that brought it."""
    days = (ledger.select(*TENANT_STOCK, F.to_date("moved_at").alias("day"), nz("qty").alias("qty"))
            .filter(F.col("day") <= date_lit(as_of)).groupBy(*TENANT_STOCK, "day")
            .agg(F.sum("qty").alias("net"),
                 F.sum(F.greatest("qty", F.lit(0))).alias("came_in")))
    held = (days.withColumn("on_hand", F.sum("net").over(Window.partitionBy(*TENANT_STOCK)))
            .filter("on_hand > 0")
            .withColumn("counted", _counted(TENANT_STOCK, "came_in", "on_hand")))
    return held.groupBy(*TENANT_STOCK).agg(
        F.first("on_hand").cast(QTY_SUM).alias("on_hand"),
        *_buckets(as_of, [30, 90, 180], "qty", QTY_SUM),
        F.min(F.when(F.col("counted") > 0, F.col("day"))).alias("oldest_day"))


def receivables_ageing(distributors: DataFrame, invoice_lines: DataFrame, as_of: _dt.date
                       ) -> DataFrame:
    """Debt per customer with a negative ledger balance by the age of its newest invoices."""
    debtors = distributors.filter("opening_balance < 0").select(
        "customer_id", "company_id", "branch_id", (-F.col("opening_balance")).alias("total_due"))
    days = (invoice_lines.filter(F.col("invoice_status") == "POSTED")
            .select("customer_id", F.to_date("invoice_date").alias("day"),
                    (nz("amount") + nz("st_amount")).alias("value"))
            .filter((F.col("day") <= date_lit(as_of)) & (F.col("value") > 0))
            .groupBy("customer_id", "day").agg(F.sum("value").alias("invoiced")))
    aged = debtors.join(days, "customer_id", "left").withColumn(
        "counted", _counted(["customer_id"], "invoiced", "total_due"))
    matched = F.coalesce(F.sum(F.when(F.col("day").isNotNull(), F.col("counted"))), F.lit(0))
    return aged.groupBy("customer_id", "company_id", "branch_id").agg(
        F.first("total_due").cast(MONEY_SUM).alias("total_due"),
        *_buckets(as_of, [30, 60, 90], "due", MONEY_SUM),
        (F.first("total_due") - matched).cast(MONEY_SUM).alias("due_unmatched"))
