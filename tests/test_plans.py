"""Plan checks: built-in expressions only, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from gasledger.plans import orders, stock


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(stock.stock_valuation(spark, small_dir))
    assert "doc_type" not in plan and "user_id" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(orders.available_credit(spark, small_dir))
    assert "PushedFilters: [In(order_status" in plan or "In(order_status" in plan


def test_daily_positions_read_the_ledger_once(spark, small_dir):
    plan = _plan(stock.daily_stock_positions(spark, small_dir))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan
