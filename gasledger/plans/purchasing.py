"""Named purchasing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import procurement as ops
from gasledger.operators import receiving
from gasledger.plans.common import Tables
from gasledger.session import new_run_dir
from gasledger.sinks import publish_version, published_versions, read_published

# Last due date that counts for the suppliers' performance.
PERIOD_END = "2025-06-30"


def run_purchase_orders(spark: SparkSession, data_dir: str, out_root: str) -> dict[str, DataFrame]:
    """Publish the order book and the orders with their new statuses."""
    orders = Tables(spark, data_dir).purchase_orders
    book = ops.purchase_order_book(orders)
    status = book.select("po_id", "new_status")
    updated = orders.join(status, "po_id").withColumn("po_status", F.col("new_status")).select(
        *orders.columns)
    publish_version(spark, out_root, 1, {"book": book, "purchase_orders": updated})
    return {name: read_published(spark, out_root, name) for name in ("book", "purchase_orders")}


def purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase order book, closing orders that are fully received."""
    return run_purchase_orders(spark, data_dir, new_run_dir(spark, "purchase_orders"))["book"]


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities due, delivered, missing and in excess per supplier, and what is overdue."""
    return receiving.supplier_performance(Tables(spark, data_dir).purchase_orders, PERIOD_END)


def run_goods_receipt(passes: DataFrame, purchase_orders: DataFrame, indents: DataFrame, locators: DataFrame,
                      out_root: str, version: int = 1) -> dict[str, DataFrame]:
    """Receive gate passes and publish every document this creates or changes together.

    What the versions before inspected and received counts, so a pass is never
    received twice.
    """
    spark = passes.sparkSession
    before = [v for v in published_versions(spark, out_root) if v < version]
    earlier = {name: spark.read.parquet(*[f"{out_root.rstrip('/')}/v={v:012d}/{name}" for v in before])
               for name in ("inspection_lines", "receipt_lines") if before}
    made = receiving.receive(passes, purchase_orders, indents, locators, earlier)
    publish_version(spark, out_root, version, made)
    return {name: read_published(spark, out_root, name) for name in made}
