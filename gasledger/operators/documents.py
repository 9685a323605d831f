"""Checks and costs over chains of order, delivery and invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.functions import nz

QTY_SUM = "decimal(28,3)"


def document_chain_audit(order_lines: DataFrame, deliveries: DataFrame, invoices: DataFrame
                         ) -> DataFrame:
    """Order lines whose order, delivery and invoice documents disagree, with the reasons.

    Each side's lines are summed per order line first; the smallest and largest
    link and rate of a side tell whether any of its lines differs.
    """
    key = "sales_order_item_id"

    def side(lines: DataFrame, status: str, name: str) -> DataFrame:
        live = lines.filter((F.col(status) != "CANCELED") & F.col(key).isNotNull())
        return live.groupBy(key).agg(
            F.sum("qty").alias(f"{name}_qty"),
            *[f(c).alias(f"{name}_{f.__name__}_{c}") for f in (F.min, F.max)
              for c in ("sales_order_id", "item_id", "rate")])

    orders = order_lines.select(key, F.col("delivered_qty").alias("recorded_qty"),
                                "sales_order_id", "item_id", "rate", F.lit(True).alias("known"))
    rows = (orders.join(side(deliveries, "delivery_status", "delivered"), key, "full")
            .join(side(invoices, "invoice_status", "invoiced"), key, "full"))

    def differs(*columns: str):
        found = F.lit(False)
        for column in columns:
            for name in ("delivered", "invoiced"):
                for end in ("min", "max"):
                    found |= F.coalesce(F.col(f"{name}_{end}_{column}") != F.col(column), F.lit(False))
        return found

    delivered, invoiced = nz("delivered_qty"), nz("invoiced_qty")
    flags = {
        "no_order_line": F.col("known").isNull(),
        "delivery_differs": F.coalesce(F.col("recorded_qty") != delivered, F.lit(False)),
        "over_invoiced": invoiced > delivered,
        "wrong_link": differs("sales_order_id", "item_id"),
        "rate_differs": differs("rate"),
    }
    return rows.select(
        key, "recorded_qty", delivered.cast(QTY_SUM).alias("delivered_qty"),
        invoiced.cast(QTY_SUM).alias("invoiced_qty"),
        *[flag.alias(name) for name, flag in flags.items()]).filter(" or ".join(flags))


def with_tariffs(deliveries: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Delivery lines that count, with the ``tariff_rate`` of their newest approved tariff.

    The rate is NULL where no tariff covers the line.
    """
    key = ["location_id", "customer_id", "item_id"]
    current = (tariffs.filter("header_status = 'APPROVED' and line_status = 'APPROVED'")
               .groupBy(*key).agg(F.max_by("rate", F.struct("tariff_id", "tariff_line_id"))
                                  .alias("tariff_rate")))
    return deliveries.filter("delivery_status != 'CANCELED'").join(current, key, "left")


def transport_cost(lines: DataFrame) -> DataFrame:
    """Quantity, transport cost and number of uncovered lines per delivery."""
    cost = F.sum(F.col("qty") * F.col("tariff_rate"))
    return lines.groupBy("challan_id").agg(
        F.sum("qty").cast(QTY_SUM).alias("qty"),
        F.coalesce(F.round(cost, 4), F.lit(0)).cast("decimal(38,4)").alias("transport_cost"),
        F.count_if(F.col("tariff_rate").isNull()).alias("uncovered_lines"))
