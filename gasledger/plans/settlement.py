"""Publishing what customers owe: advances applied to invoices, and opening balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gasledger.operators.advances import apply_advances, invoices_due
from gasledger.operators.orders import sync_customer_balances
from gasledger.plans.common import Tables
from gasledger.sinks import publish_version, read_published


def _published(t: Tables, out_root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    publish_version(t.spark, out_root, 1, tables)
    return {name: read_published(t.spark, out_root, name) for name in tables}


def run_advance_application(t: Tables, cheques: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Apply cheques to all posted invoices and publish both with what is left of them."""
    return _published(t, out_root, apply_advances(invoices_due(t.invoice_lines), cheques))


def run_balance_sync(t: Tables, ledger_balances: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Publish the distributors with the balances (``customer_id``, ``balance``) of the
    customer ledger, and those balances that belong to no distributor."""
    distributors, unknown = sync_customer_balances(t.distributors, ledger_balances)
    return _published(t, out_root, {"distributors": distributors, "unknown": unknown})
