"""From gate passes to goods receipts: inspection, valuing, put-away and closing.

A gate pass line says how much of an order line arrived. All passes of a run are
received together. Order lines fill up in the order of arrival, so a repeated or
too large delivery is accepted only as far as the order is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.functions import nz
from gasledger.operators.allocation import running_sum
from gasledger.operators.numbering import assign_numbers
from gasledger.session import stage
from gasledger.sources import TENANT

QTY, VALUE = "decimal(28,3)", "decimal(38,4)"
#: Imports wait for their costs before they are valued.
IMPORT = "I"


def order_lines(purchase_orders: DataFrame) -> DataFrame:
    """The lines of all orders that can still be received, with what their order says."""
    return (purchase_orders.filter(F.col("po_status").isin("APPROVED", "CLOSED"))
            .select(*TENANT, "po_id", "po_type", F.explode("lines").alias("line"))
            .select(*TENANT, "po_id", "po_type", "line.po_item_id", "line.indent_id", "line.location_id",
                    "line.item_id", "line.qty", "line.rate"))


def inspected(passes: DataFrame, lines: DataFrame, earlier: DataFrame | None = None
              ) -> tuple[DataFrame, DataFrame]:
    """Accept what arrived as far as its order line is open.

    ``passes`` has ``pass_id``, ``pass_line_id``, ``po_item_id``, ``arrived_qty`` and
    ``arrived_on``; ``earlier`` holds the inspection lines so far. Pass lines that were
    inspected before are skipped. Returns the inspected lines with ``accepted_qty``
    and ``refused_qty``, and the pass lines that cannot be inspected, with a reason.
    """
    if earlier is not None:
        passes = passes.join(earlier.select("pass_line_id"), "pass_line_id", "left_anti")
        done = earlier.groupBy("po_item_id").agg(F.sum("accepted_qty").alias("_done"))
        lines = lines.join(done, "po_item_id", "left")
    else:
        lines = lines.withColumn("_done", F.lit(0).cast(QTY))
    known = stage(passes.join(lines, "po_item_id", "left"), "receiving")
    reason = (F.when(F.col("po_id").isNull(), "no such order line")
              .when(nz("arrived_qty") <= 0, "nothing arrived"))
    judged = known.withColumn("reason", reason)
    good = running_sum(judged.filter("reason is null").drop("reason"), ["po_item_id"], ["arrived_on", "pass_line_id"],
                       "arrived_qty", "_before", inclusive=False)
    room = F.greatest(nz("qty") - nz("_done") - F.col("_before"), F.lit(0))
    accepted = F.least("arrived_qty", room).cast(QTY)
    return (good.withColumn("accepted_qty", accepted)
            .withColumn("refused_qty", (F.col("arrived_qty") - F.col("accepted_qty")).cast(QTY))
            .drop("_before", "_done"),
            judged.filter("reason is not null").select(*passes.columns, "reason"))


def receive(passes: DataFrame, purchase_orders: DataFrame, indents: DataFrame, locators: DataFrame,
            earlier: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Turn gate passes into inspections and goods receipts, with all that follows.

    - ``inspections``: one per gate pass and order; all its lines are in ``inspection_lines``
    - ``receipts`` and ``receipt_lines``: what was accepted for local orders, at the
      order's rate, and the locator it is put away to (the item's highest in that store)
    - ``locators``: those that took something, with their new ``qty``
    - ``closed_indents`` and ``closed_orders``: fully received by now
    - ``not_inspected``: pass lines that fit no order line

    ``earlier`` has the ``inspection_lines`` and ``receipt_lines`` of the runs before;
    running again adds nothing.
    """
    earlier = earlier or {}
    lines = order_lines(purchase_orders)
    checked, not_inspected = inspected(passes, lines, earlier.get("inspection_lines"))
    heads = checked.select(*TENANT, "pass_id", "po_id", "po_type").distinct()
    used = earlier.get("inspection_lines", heads.withColumn("inspection_id", F.lit(0).cast("bigint")).limit(0))
    inspections = stage(assign_numbers(heads, used.select("inspection_id"), "inspection_id",
                                       order=["pass_id", "po_id"]), "receiving")
    numbered = stage(checked.join(inspections.select("pass_id", "po_id", "inspection_id"), ["pass_id", "po_id"]),
                     "receiving")
    # A receipt shares its inspection's number, so every link resolves.
    accepted = numbered.filter((F.col("accepted_qty") > 0) & (F.col("po_type") != IMPORT))
    places = locators.groupBy("location_id", "item_id").agg(F.max("locator_id").alias("locator_id"))
    receipt_lines = stage(accepted.join(places, ["location_id", "item_id"], "left").select(
        F.col("inspection_id").alias("receipt_id"), "inspection_id", "pass_line_id", *TENANT, "po_id", "po_item_id",
        "indent_id", "location_id", "locator_id", "item_id", "accepted_qty", "rate",
        F.round(F.col("accepted_qty") * nz("rate"), 4).cast(VALUE).alias("value")), "receiving")
    receipts = receipt_lines.groupBy("receipt_id", *TENANT, "po_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("value").cast(VALUE).alias("value")).withColumn(
        "status", F.lit("CLOSED"))
    stored = receipt_lines.groupBy("locator_id").agg(F.sum("accepted_qty").alias("_in"))
    every = receipt_lines.unionByName(earlier.get("receipt_lines", receipt_lines.limit(0)))

    def full(key: str, wanted: DataFrame) -> DataFrame:
        """Those that this run brought something for and that have all by now."""
        so_far = every.groupBy(key).agg(F.sum("accepted_qty").cast(QTY).alias("received_qty"))
        return (wanted.join(receipt_lines.select(key).distinct(), key, "left_semi").join(so_far, key)
                .filter("received_qty >= qty").select(key, "qty", "received_qty"))

    return {
        "inspections": inspections, "inspection_lines": numbered.select(
            "inspection_id", "pass_line_id", "po_item_id", "item_id", "arrived_qty", "accepted_qty", "refused_qty"),
        "receipts": receipts, "receipt_lines": receipt_lines,
        "locators": locators.join(stored, "locator_id").withColumn(
            "qty", (nz("qty") + F.col("_in")).cast(QTY)).drop("_in"),
        "closed_indents": full("indent_id", indents.filter("status != 'CLOSED'")),
        "closed_orders": full("po_id", lines.groupBy("po_id").agg(F.sum(nz("qty")).cast(QTY).alias("qty"))),
        "not_inspected": not_inspected}


def supplier_performance(purchase_orders: DataFrame, until: str) -> DataFrame:
    """What each supplier should have delivered by the day ``until``, and did.

    An excess of one shipment never makes up for what another lacks.
    """
    due = (purchase_orders.filter(F.col("po_status").isin("APPROVED", "CLOSED"))
           .select("vendor_id", F.explode("shipments").alias("s")).select("vendor_id", "s.*")
           .filter((F.col("ship_qty") > 0) & (F.col("ship_date") <= F.lit(until).cast("date"))))
    came = F.greatest(nz("received_qty"), F.lit(0))
    lacks = came < F.col("ship_qty")
    sums = {"due_qty": F.col("ship_qty"), "delivered_qty": F.least(came, "ship_qty"),
            "missing_qty": F.greatest(F.col("ship_qty") - came, F.lit(0)),
            "excess_qty": F.greatest(came - F.col("ship_qty"), F.lit(0))}
    return due.groupBy("vendor_id").agg(
        *[F.sum(value).cast(QTY).alias(name) for name, value in sums.items()],
        F.count_if(lacks).alias("overdue_shipments"), F.min(F.when(lacks, F.col("ship_date"))).alias("oldest_overdue"))
