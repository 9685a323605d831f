"""Posting vouchers from rules, and correcting them when documents change.

A document is one row: its tenant, ``event``, ``doc_id``, ``doc_date`` and
``amounts``, a map from components (net, vat, ...) to money. A rule says which
account takes a component of an event, and on which side. So a new kind of
document needs new rules and no new code.

Rules are configuration of a few dozen rows. They become part of the expression
that expands a document into its legs, so posting shuffles nothing before the
vouchers are numbered.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.operators.numbering import assign_numbers
from gasledger.session import stage
from gasledger.sources import TENANT

DEBIT, CREDIT = "D", "C"
MONEY = "decimal(38,4)"
DOCUMENT = ["event", "doc_id"]


class Rule(NamedTuple):
    """The ``account`` that takes a component of an event, and its side."""

    event: str
    component: str
    side: str
    account: str


RECEIVABLE_RULES = [
    Rule("INVOICE", "total", DEBIT, "RECEIVABLE"),
    Rule("INVOICE", "net", CREDIT, "REVENUE"),
    Rule("INVOICE", "vat", CREDIT, "VAT"),
    Rule("INVOICE", "deposit", CREDIT, "DEPOSIT"),
    Rule("DELIVERY", "cost", DEBIT, "COST_OF_SALES"),
    Rule("DELIVERY", "cost", CREDIT, "STOCK"),
    Rule("COLLECTION", "received", DEBIT, "BANK"),
    Rule("COLLECTION", "charge", DEBIT, "BANK_CHARGES"),
    Rule("COLLECTION", "settled", CREDIT, "RECEIVABLE"),
    Rule("CUSTOMER_ADVANCE", "received", DEBIT, "BANK"),
    Rule("CUSTOMER_ADVANCE", "received", CREDIT, "CUSTOMER_ADVANCES"),
]
PAYABLE_RULES = [
    Rule("GOODS_RECEIPT", "value", DEBIT, "STOCK"),
    Rule("GOODS_RECEIPT", "value", CREDIT, "GOODS_NOT_INVOICED"),
    Rule("SUPPLIER_INVOICE", "goods", DEBIT, "GOODS_NOT_INVOICED"),
    Rule("SUPPLIER_INVOICE", "expenses", DEBIT, "PURCHASE_EXPENSES"),
    Rule("SUPPLIER_INVOICE", "total", CREDIT, "PAYABLE"),
    Rule("PAYMENT", "paid", DEBIT, "PAYABLE"),
    Rule("PAYMENT", "paid", CREDIT, "BANK"),
    Rule("PREPAYMENT", "paid", DEBIT, "SUPPLIER_ADVANCES"),
    Rule("PREPAYMENT", "paid", CREDIT, "BANK"),
]
STAFF_ADVANCE_RULES = [
    Rule("STAFF_ADVANCE", "paid", DEBIT, "STAFF_ADVANCES"),
    Rule("STAFF_ADVANCE", "paid", CREDIT, "CASH"),
    Rule("STAFF_SETTLEMENT", "spent", DEBIT, "EXPENSES"),
    Rule("STAFF_SETTLEMENT", "returned", DEBIT, "CASH"),
    Rule("STAFF_SETTLEMENT", "reimbursed", CREDIT, "CASH"),
    Rule("STAFF_SETTLEMENT", "settled", CREDIT, "STAFF_ADVANCES"),
]
ALL_RULES = RECEIVABLE_RULES + PAYABLE_RULES + STAFF_ADVANCE_RULES


def period_of(day: str | Column) -> Column:
    """The accounting period of a day, such as ``2025-05``."""
    return F.date_format(day, "yyyy-MM")


def _rules_of_event(rules: list[Rule]) -> Column:
    every = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in rule._asdict().items()])
                      for rule in rules])
    return F.filter(every, lambda rule: rule["event"] == F.col("event"))


def with_legs(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``legs``, the accounts a document changes by how much (debits count
    positive), and ``reject_reason``, NULL if it may be posted."""
    mine = _rules_of_event(rules)
    legs = F.transform(mine, lambda rule: F.struct(
        rule["account"].alias("account"),
        (F.when(rule["side"] == DEBIT, 1).otherwise(-1)
         * F.coalesce(F.col("amounts")[rule["component"]], F.lit(0))).cast(MONEY).alias("balance")))
    used = F.map_filter("amounts", lambda _, value: value != 0)
    unruled = F.array_except(F.map_keys(used), F.transform("_rules", lambda rule: rule["component"]))
    off = F.aggregate("legs", F.lit(0).cast(MONEY), lambda total, leg: (total + leg["balance"]).cast(MONEY))
    reason = (F.when(F.col("doc_date").isNull() | F.col("doc_id").isNull(), "no date or number")
              .when(F.size("_rules") == 0, "no rules for this event")
              .when(F.size(unruled) > 0, F.concat(F.lit("no rule for "), F.array_join(unruled, ", ")))
              .when(off != 0, "debits and credits differ")
              .when(F.size("legs") == 0, "nothing to post"))
    return (documents.withColumn("_rules", mine)
            .withColumn("legs", F.filter(legs, lambda leg: leg["balance"] != 0))
            .withColumn("reject_reason", reason).drop("_rules"))


def leg_lines(documents: DataFrame) -> DataFrame:
    """A line per leg with its ``debit`` or ``credit``; a negative amount changes sides."""
    lines = documents.select(*[c for c in documents.columns if c not in ("legs", "amounts", "reject_reason")],
                             F.posexplode("legs").alias("_at", "leg"))
    balance = F.col("leg.balance")
    return (lines.withColumn("line_no", F.col("_at") + 1).withColumn("account", F.col("leg.account"))
            .withColumn("debit", F.greatest(balance, F.lit(0)).cast(MONEY))
            .withColumn("credit", F.greatest(-balance, F.lit(0)).cast(MONEY)).drop("_at", "leg"))


def post_vouchers(documents: DataFrame, rules: list[Rule], posted: DataFrame | None = None
                  ) -> dict[str, DataFrame]:
    """One balanced voucher per document: ``vouchers``, ``voucher_lines``, ``rejected``.

    Vouchers are numbered per tenant, event and period after the highest number
    in ``posted``. Documents that ``posted`` already holds are left out, so a
    second run posts nothing. A document whose legs do not balance, or with an
    amount that no rule covers, is rejected whole, with the reason.
    """
    if posted is not None:
        documents = documents.join(posted.select(*TENANT, *DOCUMENT), [*TENANT, *DOCUMENT], "left_anti")
    judged = stage(with_legs(documents, rules), "vouchers")
    accepted = judged.filter("reject_reason is null").withColumn("period", period_of("doc_date"))
    scope = [*TENANT, "event", "period"]
    existing = (posted if posted is not None else accepted.withColumn("voucher_no", F.lit(0).cast("bigint"))
                .limit(0)).select(*scope, "voucher_no")
    numbered = stage(assign_numbers(accepted, existing, "voucher_no", order=["doc_date", "doc_id"],
                                    scope=scope), "vouchers")
    header = [*scope, "voucher_no", "doc_id", "doc_date"]
    lines = leg_lines(numbered)
    return {"vouchers": numbered.select(*header), "voucher_lines": lines.select(
                *header, "line_no", "account", "debit", "credit"),
            "rejected": judged.filter("reject_reason is not null").drop("legs")}


def posting_differences(posted_lines: DataFrame, documents: DataFrame, rules: list[Rule]
                        ) -> tuple[DataFrame, DataFrame]:
    """What changed since the vouchers in ``posted_lines`` were posted.

    Returns a row per document and account whose ``old_balance`` (debit less
    credit) is not the ``new_balance`` its document gives today, and the
    documents that have no voucher yet. Vouchers without a document today stay.
    """
    key = [*TENANT, *DOCUMENT]
    today = with_legs(documents, rules)
    headers = posted_lines.groupBy(*key).agg(F.first("period").alias("period"))
    old = posted_lines.groupBy(*key, "account").agg(
        F.sum(F.col("debit") - F.col("credit")).cast(MONEY).alias("old_balance"))
    new = (leg_lines(today.select(*key, "legs")).groupBy(*key, "account").agg(
        F.sum(F.col("debit") - F.col("credit")).cast(MONEY).alias("new_balance")))
    both = (old.join(today.select(*key), key, "left_semi").join(new, [*key, "account"], "full")
            .join(headers, key))  # documents that were never posted have no header
    old_balance, new_balance = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("old_balance", "new_balance"))
    changed = both.select(*key, "period", "account", old_balance.alias("old_balance"),
                          new_balance.alias("new_balance")).filter("old_balance != new_balance")
    return changed, today.select(*key, "doc_date").join(headers, key, "left_anti")


def corrected_lines(posted_lines: DataFrame, changed: DataFrame) -> DataFrame:
    """The lines of the changed vouchers with their new amounts.

    An account that a voucher lacks gets a line at its end. If several lines of a
    voucher share an account, the first one takes the whole amount.
    """
    key = [*TENANT, *DOCUMENT]
    affected = posted_lines.join(changed.select(*key).distinct(), key, "left_semi")
    first = affected.groupBy(*key, "account").agg(F.min("line_no").alias("_first"))
    heads = affected.groupBy(*key).agg(
        F.max("line_no").alias("_last"), F.first("voucher_no").alias("voucher_no"),
        F.first("doc_date").alias("doc_date"))
    new = changed.select(*key, "account", "new_balance", F.lit(True).alias("_new"))
    kept = (affected.join(first, [*key, "account"]).join(new, [*key, "account"], "left")
            .withColumn("_balance", F.when(F.col("_new").isNull(), F.col("debit") - F.col("credit"))
                        .when(F.col("line_no") == F.col("_first"), F.col("new_balance")).otherwise(0)))
    added = (changed.join(first, [*key, "account"], "left_anti").join(heads, key)
             .withColumn("_balance", F.col("new_balance"))
             # By account, so that a rerun gives each one the same number.
             .withColumn("line_no", F.col("_last") + F.rank().over(_by_voucher())))
    columns = [c for c in posted_lines.columns if c not in ("debit", "credit")]
    both = kept.select(*columns, "_balance").unionByName(added.select(*columns, "_balance"))
    amounts = {"debit": F.greatest("_balance", F.lit(0)), "credit": F.greatest(-F.col("_balance"), F.lit(0))}
    return both.select(*[amounts[c].cast(MONEY).alias(c) if c in amounts else F.col(c)
                         for c in posted_lines.columns])


def _by_voucher():
    from pyspark.sql import Window

    # A voucher has no more lines than its event has rules.
    return Window.partitionBy(*TENANT, *DOCUMENT).orderBy("account")
