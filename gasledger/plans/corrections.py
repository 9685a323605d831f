"""Publishing corrected sales documents with all that follows from them.

When order, delivery or invoice lines change, so do the totals of their invoices,
the vouchers posted for them and the sales mart. All of it is published as one
version, and of each table only the partitions that hold a changed row are
written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import marts, vouchers
from gasledger.operators.orders import invoice_totals
from gasledger.plans.accounting import invoice_documents
from gasledger.plans.common import Tables
from gasledger.session import stage
from gasledger.sinks.partitions import Rewrite, publish_partitions, read_partitions, upserted, without_rows
from gasledger.sources import TENANT

PART = "part"
#: Ids follow time, so the documents of a month share a few blocks of this many ids.
BLOCK = 50_000


def id_block(column: str) -> Column:
    return F.expr(f"cast({column} div {BLOCK} as string)")


#: Source table and key of every document table, and what its partitions follow from.
DOCUMENTS = {
    "orders": ("sales_orders", "sales_order_id", id_block, "sales_order_id"),
    "order_lines": ("sales_order_lines", "sales_order_item_id", id_block, "sales_order_id"),
    "delivery_lines": ("delivery_lines", "challan_item_id", vouchers.period_of, "challan_date"),
    "invoice_lines": ("invoice_lines", "invoice_item_id", vouchers.period_of, "invoice_date"),
}


def whole(rows: DataFrame) -> Rewrite:
    """A small table that every version holds completely."""
    return Rewrite(rows.withColumn(PART, F.lit("all")), PART, ["all"])


def publish(spark: SparkSession, out_root: str, tables: dict[str, Rewrite],
            originals: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish all tables together and return them as they are now, without the
    partition column. Tables that are not in ``originals`` start empty."""
    publish_partitions(spark, out_root, tables)
    return {name: read_partitions(spark, out_root, name, originals.get(name, table.rows.limit(0)), table.by)
            .drop(PART) for name, table in tables.items()}


def rewritten(t: Tables, name: str, changed: DataFrame) -> tuple[Rewrite, DataFrame]:
    """The partitions of a document table with its ``changed`` rows, and the table before."""
    source, key, part_of, column = DOCUMENTS[name]
    part = part_of(column)
    before = getattr(t, source).withColumn(PART, part)
    rows = stage(changed.withColumn(PART, part), "corrections")
    return upserted(before, rows, [key], PART), before


def publish_corrections(t: Tables, changed: dict[str, DataFrame], reports: dict[str, DataFrame], out_root: str,
                        posted_lines: DataFrame | None = None, mart: DataFrame | None = None
                        ) -> dict[str, DataFrame]:
    """Put the ``changed`` rows of each document table in place and publish it with the
    new ``invoice_totals``, ``voucher_lines`` and ``sales_mart``, and the ``reports``.

    The invoices leave the mart, whose next load takes them in again. Without
    ``posted_lines`` and ``mart``, both are taken to hold every posted invoice as
    it was before.
    """
    both = {name: rewritten(t, name, rows) for name, rows in changed.items()}
    tables = {name: table for name, (table, _) in both.items()}
    originals = {name: before for name, (_, before) in both.items()}

    lines, before = both["invoice_lines"]
    touched = stage(changed["invoice_lines"].select("sales_invoice_id").distinct(), "corrections")
    # An invoice has one date, so its other lines are in the same partition.
    after = stage(lines.rows.join(touched, "sales_invoice_id", "left_semi"), "corrections")
    if posted_lines is None:
        earlier = invoice_documents(before.join(touched, "sales_invoice_id", "left_semi"))
        posted_lines = stage(vouchers.post_vouchers(earlier, vouchers.ALL_RULES)["voucher_lines"], "corrections")
    differences, _ = vouchers.posting_differences(posted_lines, invoice_documents(after), vouchers.ALL_RULES)
    corrected = stage(vouchers.corrected_lines(posted_lines, stage(differences, "corrections")), "corrections")
    if mart is None:
        mart = marts.mart_load_rows(marts.mart_rows(t.invoice_lines, t.gas_items))
    mart = mart.withColumn(PART, vouchers.period_of("month"))
    tables |= {"invoice_totals": whole(invoice_totals(after)),
               "voucher_lines": upserted(posted_lines, corrected, [*TENANT, *vouchers.DOCUMENT], "period"),
               "sales_mart": without_rows(mart, after, ["invoice_item_id"], PART),
               **{name: whole(rows) for name, rows in reports.items()}}
    return publish(t.spark, out_root, tables,
                   {**originals, "voucher_lines": posted_lines, "sales_mart": mart})
