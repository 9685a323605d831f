"""Money that customers paid in advance, applied to their invoices oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.functions import nz
from gasledger.operators.allocation import interval_pairs, overlap, running_sum
from gasledger.session import stage
from gasledger.sources import TENANT

MONEY = "decimal(28,4)"
CUSTOMER = [*TENANT, "customer_id"]


def invoices_due(invoice_lines: DataFrame) -> DataFrame:
    """What each posted invoice asks for: goods, tax and deposit; a NULL counts 0."""
    total = nz("amount") + nz("st_amount") + nz("security_amount")
    return (invoice_lines.filter("invoice_status = 'POSTED'").groupBy(*CUSTOMER, "sales_invoice_id")
            .agg(F.min("invoice_date").alias("invoice_date"), F.sum(total).cast(MONEY).alias("due")))


def apply_advances(invoices: DataFrame, cheques: DataFrame) -> dict[str, DataFrame]:
    """Cover ``invoices`` (``due``) with ``cheques`` (``cheque_id``, ``received_on``, ``amount``).

    Within a tenant and customer the oldest money pays the oldest invoice; equal
    dates go by id. Amounts that are NULL or not positive neither pay nor are paid.

    * ``applications`` - what each cheque pays of each invoice, if anything;
    * ``invoices`` - every invoice with its ``applied`` and ``remaining`` amount
      and ``advance``: ``FULL``, ``PART`` or ``NONE``;
    * ``cheques`` - every cheque with the same two amounts.
    """
    def spans(rows: DataFrame, amount: str, order: list[str], name: str) -> DataFrame:
        """The stretch of the customer's money that each row stands for."""
        positive = rows.filter(F.col(amount) > 0).select(*CUSTOMER, *order, F.col(amount).cast(MONEY).alias("_size"))
        summed = running_sum(positive, CUSTOMER, order, "_size", f"{name}_end")
        return stage(summed.select(*CUSTOMER, order[-1], (F.col(f"{name}_end") - F.col("_size")).alias(f"{name}_start"),
                                   f"{name}_end"), "advances")

    owed = spans(invoices, "due", ["invoice_date", "sales_invoice_id"], "owed")
    paid = spans(cheques, "amount", ["received_on", "cheque_id"], "paid")
    # Money beyond all that a customer owes pays nothing and needs no comparing.
    limit = owed.groupBy(*CUSTOMER).agg(F.max("owed_end").alias("_limit"))
    paid = (paid.join(limit, CUSTOMER).withColumn("paid_end", F.least("paid_end", "_limit"))
            .filter("paid_start < paid_end").drop("_limit"))
    # Slices as wide as the mean amount: a row falls into about two of them.
    sizes = owed.select((F.col("owed_end") - F.col("owed_start")).alias("size")).unionAll(
        paid.select(F.col("paid_end") - F.col("paid_start")))
    width = float(sizes.agg(F.avg("size")).first()[0] or 1)
    pairs = interval_pairs(paid, owed, CUSTOMER, ("paid_start", "paid_end"), ("owed_start", "owed_end"), width)
    applications = stage(pairs.select(*CUSTOMER, "cheque_id", "sales_invoice_id", overlap(
        "paid_start", "paid_end", "owed_start", "owed_end").cast(MONEY).alias("applied")), "advances")

    def settled(rows: DataFrame, key: str, amount: str) -> DataFrame:
        taken = applications.groupBy(key).agg(F.sum("applied").cast(MONEY).alias("applied"))
        applied = nz("applied").cast(MONEY)
        return rows.join(taken, key, "left").withColumn("applied", applied).withColumn(
            "remaining", (nz(amount) - F.col("applied")).cast(MONEY))

    advance = F.when(F.col("applied") == 0, "NONE").when(F.col("remaining") == 0, "FULL").otherwise("PART")
    return {"applications": applications,
            "invoices": settled(invoices, "sales_invoice_id", "due").withColumn("advance", advance),
            "cheques": settled(cheques, "cheque_id", "amount")}
