"""Returnable cylinders: lots out with customers, returns against them, lot
corrections, fault transfers and the float of unreturned cylinders.

A lot is one delivered package line: cylinders that left with a customer and
are expected back as empties. Returns are posted first-in-first-out against
a customer's open lots of the same empty-cylinder item.

Everything is set-based except one step. Whether a receipt is refused depends
on the capacity left by the receipts accepted before it, across every item on
the receipt, so refusal is decided by a short sequential pass per customer
over compact (receipt, item) rows (see ``refused_receipts``). The allocation
itself is prefix sums and an interval-overlap join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasledger.functions import date_lit, nz
from gasledger.operators.allocation import interval_pairs, overlap, running_sum

LOT_KEY = ["company_id", "branch_id", "customer_id", "item_id"]
QTY = "decimal(18,3)"
QTY_SUM = "decimal(28,3)"

# Refused (receipt, item) pairs that a Python worker hands back at a time.
OUTPUT_ROWS = 10_000

# Fault columns of a return line and the fault type their transfer carries.
FAULT_COLUMNS = [("our_fault_qty", "O"), ("customer_fault_qty", "C"), ("leakage_qty", "L")]


def outstanding_packages(lots: DataFrame) -> DataFrame:
    """Sum of qty minus sum of adjusted qty over approved lots per tenant,
    customer and item. Received qty is ignored; negatives are kept."""
    approved = lots.filter(F.col("status") == "APPROVED")
    return approved.groupBy(*LOT_KEY).agg(
        (F.sum("qty") - F.sum(nz("adjusted_qty"))).cast(QTY_SUM).alias("outstanding"))


def open_lots(lots: DataFrame) -> DataFrame:
    """Approved lots with qty above received qty, with their capacity
    qty - received - adjusted (NULLs as 0) floored at 0."""
    cap = F.greatest(F.lit(0), F.col("qty") - nz("received_qty") - nz("adjusted_qty"))
    return (lots.filter((F.col("status") == "APPROVED") & (F.col("qty") > nz("received_qty")))
            .withColumn("capacity", cap.cast(QTY)))


def open_cylinder_float(lots: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open quantity, open lot count, oldest open lot date and its age at
    ``as_of`` per tenant, customer and item, over lots with capacity left."""
    live = open_lots(lots).filter(F.col("capacity") > 0)
    agg = live.groupBy(*LOT_KEY).agg(
        F.sum("capacity").cast(QTY_SUM).alias("open_qty"),
        F.count(F.lit(1)).alias("open_lots"),
        F.min(F.to_date("created_at")).alias("oldest_open"))
    return agg.withColumn("age_days", F.datediff(date_lit(as_of), F.col("oldest_open")))


def _refused_items(rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
    """Sequential admission of receipts, customer by customer, in receipt id order.

    Each row is one (tenant, customer, receipt, item) with the largest single
    line qty, the summed line qty and the item's total open capacity, all in
    thousandths as integers so the comparisons are exact. A receipt is refused
    when some item's largest line exceeds what earlier accepted receipts left of
    that item; an accepted receipt then uses up to its summed qty of each item.
    An item taken back without any qty leaves an unknown capacity, which
    refuses nothing. Yields the refused (receipt, item) pairs with the capacity
    that was left.
    """
    for _, receipts in groupby(rows, key=itemgetter(0, 1, 2)):
        left: dict[int, int | None] = {}
        for receipt, items in groupby(receipts, key=itemgetter(3)):
            lines = [(item, largest, total, left.get(item, capacity))
                     for *_, item, largest, total, capacity in items]
            if any(None not in (largest, rest) and largest > rest for _, largest, _, rest in lines):
                yield from ((receipt, item, rest) for item, _, _, rest in lines)
            else:
                left.update((item, None if None in (total, rest) else rest - min(total, rest))
                            for item, _, total, rest in lines)


def _refusal_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the admission over a partition sorted by tenant, customer and receipt."""
    refused = _refused_items(row for batch in batches
                             for row in zip(*(column.to_pylist() for column in batch.columns)))
    while part := list(islice(refused, OUTPUT_ROWS)):
        columns = [pa.array(values, pa.int64()) for values in zip(*part)]
        yield pa.RecordBatch.from_arrays(columns, ["loan_rec_id", "item_id", "left_milli"])


def refused_receipts(lines: DataFrame, key_capacity: DataFrame) -> DataFrame:
    """Refused (receipt, item) rows with the capacity left on that item.

    Only (receipt, key) pairs whose key has an open lot take part; the pass
    runs per (tenant, customer) on one pre-aggregated row per receipt and
    item, so a customer's work is proportional to its receipts, not its lots.
    Most customers have a few receipts only, so a partition's customers stream
    through one Python call instead of one call each.
    """
    customer = ["company_id", "branch_id", "customer_id"]

    def milli(c):
        return (c * 1000).cast("long")

    per_key = (lines.join(key_capacity, LOT_KEY, "inner")
               .groupBy(*customer, "loan_rec_id", "item_id")
               .agg(milli(F.max("received_qty")).alias("max_line"),
                    milli(F.sum("received_qty")).alias("sum_lines"),
                    milli(F.first("capacity")).alias("capacity")))
    schema = "loan_rec_id long, item_id long, left_milli long"
    refused = (per_key.repartition(*customer).sortWithinPartitions(*customer, "loan_rec_id")
               .mapInArrow(_refusal_pass, schema))
    return refused.select("loan_rec_id", "item_id",
                          (F.col("left_milli") / 1000).cast(QTY_SUM).alias("capacity_left"))


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


def post_returns(returns: DataFrame, lots: DataFrame, materialize=_as_is
                 ) -> dict[str, DataFrame]:
    """Post 'HOD_APP' return lines against open lots first-in-first-out.

    ``materialize(name, df)`` may write an intermediate result and return it
    read back; the refusals and the allocations each feed several outputs,
    so a job that writes all outputs should cut their lineage there.

    Returns a dict of DataFrames:

    * ``allocations`` - one row per (return line, lot) with take > 0 and the
      lot's adjusted qty after all takes;
    * ``refused`` - refused receipts with the reason;
    * ``remainders`` - per posted line, the qty not allocated to any lot;
    * ``lots`` - every lot with its new adjusted qty.
    """
    lines = (returns.filter(F.col("loan_rec_status") == "HOD_APP")
             .withColumn("customer_id", F.col("vendor_id")))
    live = open_lots(lots)
    key_cap = live.groupBy(*LOT_KEY).agg(F.sum("capacity").alias("capacity"))
    refused_items = materialize("refused_items", refused_receipts(lines, key_cap))
    refused = (refused_items.join(lines.select("loan_rec_id", "item_id", "received_qty"),
                                  ["loan_rec_id", "item_id"], "inner")
               .filter(F.col("received_qty") > F.col("capacity_left"))
               .groupBy("loan_rec_id")
               .agg(F.concat(F.lit("line exceeds open lot balance of item "),
                             F.min("item_id").cast("string")).alias("reason")))
    accepted = lines.join(refused.select("loan_rec_id"), "loan_rec_id", "left_anti")

    # Cumulative demand of accepted lines per key, in posting order.
    demand = running_sum(accepted.join(key_cap, LOT_KEY, "inner"), LOT_KEY,
                         ["loan_rec_id", "return_line_id"], "received_qty", "d_end")
    demand = demand.withColumn("d_start", F.col("d_end") - F.col("received_qty"))
    cap = running_sum(live, LOT_KEY, ["reference_id"], "capacity", "c_end")
    cap = cap.withColumn("c_start", F.col("c_end") - F.col("capacity"))

    d = demand.select("loan_rec_id", "return_line_id", *LOT_KEY, "d_start", "d_end")
    c = (cap.filter(F.col("capacity") > 0)
         .select("reference_id", *LOT_KEY, "c_start", "c_end", "adjusted_qty"))
    pairs = interval_pairs(d, c, LOT_KEY, ("d_start", "d_end"), ("c_start", "c_end"))
    take = overlap("d_start", "d_end", "c_start", "c_end")
    taken_in_all = F.sum("take").over(Window.partitionBy("reference_id"))
    allocations = pairs.withColumn("take", take.cast(QTY)).filter(F.col("take") > 0).select(
        "loan_rec_id", "return_line_id", "reference_id", "customer_id", "item_id", "take",
        (nz("adjusted_qty") + taken_in_all).cast(QTY).alias("adjusted_after"))
    allocations = materialize("allocations", allocations)

    taken = allocations.groupBy("return_line_id").agg(F.sum("take").alias("_taken"))
    remainders = (accepted.join(taken, "return_line_id", "left")
                  .select("loan_rec_id", "return_line_id", *LOT_KEY,
                          (F.col("received_qty") - nz("_taken")).cast(QTY).alias("remainder"))
                  .filter(F.col("remainder") != 0))
    lot_takes = allocations.groupBy("reference_id").agg(F.sum("take").alias("_t"))
    new_lots = lots.join(lot_takes, "reference_id", "left").select(
        *[F.when(F.col("_t").isNotNull(), (nz("adjusted_qty") + F.col("_t")).cast(QTY))
          .otherwise(F.col(col)).alias(col) if col == "adjusted_qty" else F.col(col)
          for col in lots.columns])
    return {"allocations": allocations, "refused": refused, "remainders": remainders,
            "lots": new_lots, "accepted": accepted}


def fault_transfers(lines: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One prepared DAMAGE transfer per positive fault column of a return line
    (own 'O', customer 'C', leakage 'L') and its two zero-value movements:
    out of the receiving store and into the tenant's damage store."""
    stacked = lines.select(
        "return_line_id", "loan_rec_id", "company_id", "branch_id", "vendor_id", "location_id",
        "item_id",
        F.explode(F.array(*[F.struct(F.lit(code).alias("faulty_type"),
                                     F.col(col).cast(QTY).alias("qty"))
                            for col, code in FAULT_COLUMNS])).alias("f"))
    faults = stacked.select("*", "f.*").drop("f").filter(F.col("qty") > 0)
    damage = (stores.filter((F.col("store_type") == "DAMAGE") & (F.col("is_active") == "Y"))
              .groupBy("company_id", "branch_id").agg(F.min("location_id").alias("to_location_id")))
    transfers = faults.join(damage, ["company_id", "branch_id"], "left").select(
        "return_line_id", "loan_rec_id", "company_id", "branch_id", "vendor_id",
        F.col("location_id").alias("from_location_id"), "to_location_id", "item_id", "qty",
        F.lit("DAMAGE").alias("transfer_type"), F.lit("PREPARED").alias("transfer_status"),
        "faulty_type")
    legs = transfers.select(
        "return_line_id", "faulty_type", "company_id", "branch_id", "item_id",
        F.explode(F.array(
            F.struct(F.col("from_location_id").alias("location_id"), (-F.col("qty")).alias("qty")),
            F.struct(F.col("to_location_id").alias("location_id"), F.col("qty").alias("qty")),
        )).alias("leg"))
    movements = legs.select("return_line_id", "faulty_type", "company_id", "branch_id",
                            "leg.location_id", "item_id", F.col("leg.qty").cast(QTY).alias("qty"),
                            F.lit(0).cast("decimal(18,4)").alias("amount"),
                            F.lit("TRN").alias("doc_type"))
    return transfers, movements


def correct_lot_receipts(corrections: DataFrame, lots: DataFrame) -> DataFrame:
    """Apply whole-unit corrections per (customer, item) to lot received qty.

    ``corrections`` holds customer_id, item_id and a signed ``correction``.
    Lots not 'CANCELED' take part. A positive correction fills
    qty - received, newest lot (highest reference_id) first. A negative one
    lowers received qty to no less than 0, over lots with a non-NULL received
    qty, smallest lot qty first, ties by reference_id. Excess is dropped.
    Returns one row per changed lot with its new received qty.
    """
    corr = (corrections
            .withColumn("correction", F.round(F.col("correction"), 0).cast("decimal(18,0)"))
            .filter(F.col("correction") != 0)
            .select("customer_id", "item_id", "correction"))
    base = lots.filter(F.col("status") != "CANCELED").join(corr, ["customer_id", "item_id"],
                                                           "inner")
    key = ["customer_id", "item_id"]
    adds = (base.filter(F.col("correction") > 0)
            .withColumn("room", F.greatest(F.lit(0), F.col("qty") - nz("received_qty")))
            .withColumn("neg_ref", -F.col("reference_id")))
    adds = running_sum(adds, key, ["neg_ref"], "room", "_before", inclusive=False)
    adds = adds.withColumn("take", F.greatest(F.lit(0), F.least(
        F.col("room"), F.col("correction") - F.col("_before"))))
    adds = adds.withColumn("new_received", nz("received_qty") + F.col("take"))
    cuts = (base.filter((F.col("correction") < 0) & F.col("received_qty").isNotNull())
            .withColumn("room", F.greatest(F.lit(0), F.col("received_qty"))))
    cuts = running_sum(cuts, key, ["qty", "reference_id"], "room", "_before", inclusive=False)
    cuts = cuts.withColumn("take", F.greatest(F.lit(0), F.least(
        F.col("room"), -F.col("correction") - F.col("_before"))))
    cuts = cuts.withColumn("new_received", F.col("received_qty") - F.col("take"))
    cols = ["reference_id", "customer_id", "item_id",
            F.col("new_received").cast(QTY).alias("received_qty"),
            F.lit("Y").alias("is_updated")]
    return (adds.filter(F.col("take") > 0).select(*cols)
            .unionByName(cuts.filter(F.col("take") > 0).select(*cols)))


# How each transfer type moves cylinders between custody types: (custody, sign).
CUSTODY_LEGS = {
    "DAMAGE": [("DAMAGE", 1)],
    "SCRAP": [("DAMAGE", -1), ("SCRAP", 1)],
    "REPAIR": [("DAMAGE", -1), ("REPAIR", 1)],
    "REPAIR-DONE": [("REPAIR", -1)],
    "REPAIR-FAILED": [("REPAIR", -1), ("SCRAP", 1)],
}


def custody_balances(transfers: DataFrame) -> DataFrame:
    """Cylinders held per tenant, customer and item in each custody type.

    Every approved transfer adds its qty to the custody it moves into and takes
    it from the custody it leaves (damage -> scrap or repair, repair -> done or
    failed). One that is only prepared has moved nothing yet. Unknown transfer
    types are ignored.
    """
    legs = F.create_map(*[x for kind, moves in CUSTODY_LEGS.items() for x in (
        F.lit(kind), F.array(*[F.struct(F.lit(c).alias("custody"), F.lit(s).alias("sign"))
                               for c, s in moves]))])
    live = transfers.filter(F.col("transfer_status") == "APPROVED")
    exploded = live.select(
        "company_id", "branch_id", F.col("vendor_id").alias("customer_id"), "item_id", "qty",
        F.explode(legs[F.col("transfer_type")]).alias("leg"))
    return exploded.groupBy("company_id", "branch_id", "customer_id", "item_id",
                            F.col("leg.custody").alias("custody")).agg(
        F.sum(F.col("qty") * F.col("leg.sign")).cast(QTY_SUM).alias("qty"))
