"""Named voucher, trial balance and profit report jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.functions import month_grid, month_start, nz
from gasledger.operators import accounts, vouchers
from gasledger.operators.vouchers import CREDIT, DEBIT, DOCUMENT, MONEY
from gasledger.plans.common import Tables
from gasledger.session import new_run_dir, stage
from gasledger.sinks.partitions import Rewrite, publish_partitions, read_partitions, upserted
from gasledger.sources import TENANT

# The fiscal year that the reports cover, and taka for a US dollar.
YEAR_FIRST, YEAR_LAST = _dt.date(2024, 7, 1), _dt.date(2025, 6, 1)
DOLLAR = 120

#: Column of an invoice line that each account takes, and on which side.
INVOICE_ACCOUNTS = {"REVENUE": ("amount", CREDIT), "VAT": ("st_amount", CREDIT),
                    "DEPOSIT": ("security_amount", CREDIT), "RECEIVABLE": ("total", DEBIT)}
#: Kinds of stock movement that change the profit, and the account that takes them.
COST_ACCOUNTS = {"DC": "COST_OF_SALES", "ADJ": "STOCK_ADJUSTMENTS"}


def invoice_documents(invoice_lines: DataFrame) -> DataFrame:
    """Posted invoices as documents for vouchers; a NULL amount counts 0."""
    parts = {"net": "amount", "vat": "st_amount", "deposit": "security_amount"}
    sums = (invoice_lines.filter(F.col("invoice_status") == "POSTED")
            .groupBy(*TENANT, F.col("sales_invoice_id").alias("doc_id"))
            .agg(F.to_date(F.min("invoice_date")).alias("doc_date"),
                 *[F.sum(nz(column)).cast(MONEY).alias(name) for name, column in parts.items()]))
    total = sum((F.col(name) for name in parts), F.lit(0)).cast(MONEY)
    amounts = [F.lit("total"), total] + [c for name in parts for c in (F.lit(name), F.col(name))]
    return sums.select(*TENANT, F.lit("INVOICE").alias("event"), "doc_id", "doc_date",
                       F.create_map(*amounts).alias("amounts"))


def stock_documents(ledger: DataFrame) -> DataFrame:
    """Goods receipts and deliveries in the stock ledger as documents for vouchers."""
    kinds = {"GRN": ("GOODS_RECEIPT", "value", 1), "DC": ("DELIVERY", "cost", -1)}
    kind = F.create_map(*[c for k, (event, part, sign) in kinds.items() for c in (
        F.lit(k), F.struct(F.lit(event).alias("event"), F.lit(part).alias("part"), F.lit(sign).alias("sign")))])
    sums = (ledger.filter(F.col("doc_type").isin(*kinds)).groupBy(*TENANT, "doc_type", "doc_id")
            .agg(F.to_date(F.min("moved_at")).alias("doc_date"), F.sum(nz("amount")).alias("value"))
            .withColumn("k", kind[F.col("doc_type")]))
    return sums.select(*TENANT, "k.event", "doc_id", "doc_date", F.create_map(
        "k.part", (F.col("value") * F.col("k.sign")).cast(MONEY)).alias("amounts"))


def run_voucher_posting(spark: SparkSession, data_dir: str, out_root: str,
                        posted: DataFrame | None = None) -> dict[str, DataFrame]:
    """Post a voucher for each invoice, goods receipt and delivery without one, and
    publish vouchers, their lines and the rejected documents together, by period."""
    t = Tables(spark, data_dir)
    documents = invoice_documents(t.invoice_lines).unionByName(stock_documents(t.ledger()))
    made = vouchers.post_vouchers(documents, vouchers.ALL_RULES, posted)
    made["rejected"] = made["rejected"].withColumn(
        "period", F.coalesce(vouchers.period_of("doc_date"), F.lit("none")))
    made = {name: stage(rows, "voucher_posting") for name, rows in made.items()}
    publish_partitions(spark, out_root, {
        name: Rewrite(rows, "period", sorted(r[0] for r in rows.select("period").distinct().collect()))
        for name, rows in made.items()})
    return {name: read_partitions(spark, out_root, name, rows.limit(0), "period")
            for name, rows in made.items()}


def voucher_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of balanced, numbered vouchers for invoices, goods receipts and deliveries."""
    return run_voucher_posting(spark, data_dir, new_run_dir(spark, "voucher_posting"))["voucher_lines"]


def refresh_postings(spark: SparkSession, posted_lines: DataFrame, documents: DataFrame, out_root: str
                     ) -> dict[str, DataFrame]:
    """Correct the vouchers whose documents have changed since they were posted.

    Publishes the corrected ``voucher_lines``, rewriting only the periods in which
    some changed, and the ``unposted`` documents. ``changes`` tells what changed.
    """
    changed, unposted = vouchers.posting_differences(posted_lines, documents, vouchers.ALL_RULES)
    changed = stage(changed, "posting_refresh")
    unposted = stage(unposted.withColumn("period", F.coalesce(vouchers.period_of("doc_date"), F.lit("none"))),
                     "posting_refresh")
    lines = stage(vouchers.corrected_lines(posted_lines, changed), "posting_refresh")
    publish_partitions(spark, out_root, {
        "voucher_lines": upserted(posted_lines, lines, [*TENANT, *DOCUMENT], "period"),
        "unposted": upserted(unposted.limit(0), unposted, [*TENANT, *DOCUMENT], "period")})
    return {"changes": changed, "unposted": unposted,
            "voucher_lines": read_partitions(spark, out_root, "voucher_lines", posted_lines, "period")}


def invoice_legs(invoice_lines: DataFrame, gas_items: DataFrame) -> DataFrame:
    """What posted invoice lines debit and credit, by account, segment and item."""
    items = gas_items.select("item_id", F.col("segment1").alias("segment"))
    total = nz("amount") + nz("st_amount") + nz("security_amount")

    def side(column: str, wanted: str, given: str):
        return (nz(column) if wanted == given else F.lit(0)).cast(MONEY)

    legs = F.array(*[F.struct(F.lit(account).alias("account"), side(column, DEBIT, given).alias("debit"),
                              side(column, CREDIT, given).alias("credit"))
                     for account, (column, given) in INVOICE_ACCOUNTS.items()])
    return (invoice_lines.filter(F.col("invoice_status") == "POSTED").withColumn("total", total)
            .join(F.broadcast(items), "item_id", "left")  # master data of fixed size
            .select(*TENANT, "segment", F.col("item_id").cast("string").alias("item"),
                    month_start("invoice_date").alias("month"), F.explode(legs).alias("leg"))
            .select(*TENANT, "leg.account", "segment", "item", "month", "leg.debit", "leg.credit"))


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debits, credits and balance per tenant, account path and month of the fiscal year."""
    t = Tables(spark, data_dir)
    return accounts.trial_balance(invoice_legs(t.invoice_lines, t.gas_items),
                                  ["account", "segment", "item"], YEAR_FIRST, YEAR_LAST)


def monthly_balances(t: Tables) -> DataFrame:
    """Debits less credits per tenant, account and month, from invoices and stock movements."""
    invoiced = (invoice_legs(t.invoice_lines, t.gas_items).groupBy(*TENANT, "account", "month")
                .agg(F.sum(F.col("debit") - F.col("credit")).cast(MONEY).alias("balance")))
    account = F.create_map(*[F.lit(x) for pair in COST_ACCOUNTS.items() for x in pair])[F.col("doc_type")]
    moved = (t.ledger().filter(F.col("doc_type").isin(*COST_ACCOUNTS))
             .groupBy(*TENANT, account.alias("account"), month_start("moved_at").alias("month"))
             .agg((-F.sum(nz("amount"))).cast(MONEY).alias("balance")))
    return invoiced.unionByName(moved)


def profit_and_loss_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of the profit and loss report per tenant and month, with the prior year."""
    return accounts.report_lines(monthly_balances(Tables(spark, data_dir)), accounts.PROFIT_LAYOUT,
                                 YEAR_FIRST, YEAR_LAST)


def ebitda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit before interest, depreciation and tax of all tenants: in total,
    a year before, per tonne sold and in US dollars."""
    t = Tables(spark, data_dir)
    profit = (profit_and_loss_close(spark, data_dir).filter("line = 50").groupBy("month")
              .agg(F.sum("amount").alias("ebitda"), F.sum("prior_amount").alias("prior_ebitda")))
    kg = nz("qty") * nz("kg_per_unit")
    sold = (t.invoice_lines.filter(F.col("invoice_status") == "POSTED")
            .join(F.broadcast(t.gas_items.select("item_id", "kg_per_unit")), "item_id")
            .groupBy(month_start("invoice_date").alias("month")).agg(F.sum(kg).alias("kg")))
    months = spark.range(1).select(F.explode(month_grid(YEAR_FIRST, YEAR_LAST)).alias("month"))
    rows = months.join(profit, "month", "left").join(sold, "month", "left")
    ebitda, weight = nz("ebitda"), nz("kg")
    # These types leave 14 digits behind the point of each quotient.
    per_tonne = F.try_divide((ebitda * 1000).cast("decimal(22,4)"), F.nullif(weight, F.lit(0)).cast("decimal(20,6)"))
    return rows.select(
        "month", ebitda.cast(MONEY).alias("ebitda"), nz("prior_ebitda").cast(MONEY).alias("prior_ebitda"),
        F.round(weight.cast("decimal(26,6)") / F.lit(1000).cast("decimal(4,0)"), 6).cast("decimal(38,6)").alias("tonnes"),
        F.round(per_tonne, 4).cast(MONEY).alias("ebitda_per_tonne"),
        F.round(ebitda.cast("decimal(26,4)") / F.lit(DOLLAR).cast("decimal(3,0)"), 4).cast(MONEY).alias("ebitda_usd"))
