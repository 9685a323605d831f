"""Sales mart, fiscal calendar, numbering and tier jobs against reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from gasledger.operators import tiers
from gasledger.plans import sales as jobs
from tests.oracle import duckdb_rows

JOBS = {
    "sales_mart_load": (),
    "monthly_volumes": (),
    "fiscal_ytd_volumes": (),
    "product_line_metrics": (),
    "distributor_monthly_revenue": (),
    "fiscal_periods": (),
    "document_numbering": (),
    "monthly_distributor_scores": ("score",),
    "tier_period_close": ("period_score",),
}


def test_active_distributor_counts_within_five_percent(spark, odd_dir):
    got = {(r.company_id, r.branch_id, r.month): r.distributors
           for r in jobs.active_distributor_counts(spark, odd_dir).collect()}
    _, exact = duckdb_rows(
        "SELECT company_id, branch_id, CAST(date_trunc('month', invoice_date) AS DATE), "
        "count(DISTINCT customer_id) FROM invoice_lines WHERE invoice_status = 'POSTED' "
        "GROUP BY 1, 2, 3", odd_dir)
    assert len(got) == len(exact)
    for c, b, m, n in exact:
        assert abs(got[(c, b, m)] - n) <= 0.05 * n


def test_fiscal_quarter_worked_example():
    assert tiers.fiscal_quarter(2025, 3) == (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
    assert tiers.fiscal_quarter(2025, 1) == (dt.date(2024, 7, 1), dt.date(2024, 9, 30))


def test_period_score_counts_null_months_as_zero(spark):
    scores = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), 90.0), (1, dt.date(2025, 2, 1), None),
         (1, dt.date(2025, 3, 1), 60.0)], "customer_id long, month date, score double")
    row = tiers.period_tiers(scores, dt.date(2025, 1, 1), dt.date(2025, 3, 31)).collect()[0]
    assert (row.period_score, row.tier) == (50.0, "Silver")


def test_mart_load_rerun_adds_nothing(spark, small_dir, tmp_path):
    path = str(tmp_path / "mart")
    first = jobs.run_mart_load(spark, small_dir, path).count()
    again = jobs.run_mart_load(spark, small_dir, path).count()
    assert first > 0 and again == 0
    assert spark.read.parquet(path).count() == first


def test_scores_worked_example(spark):
    items = spark.createDataFrame(
        [(1, "91", 9), (2, "92", 9), (9, "95", None)],
        "item_id long, segment1 string, transfer_item_id long")
    dist = spark.createDataFrame([(7, 1, "01", 1)],
                                 "customer_id long, company_id long, branch_id string, "
                                 "customer_type long")
    inv = spark.createDataFrame(
        [(1, "POSTED", 1, "01", 7, dt.datetime(2025, 1, 5), 1, D("100")),
         (2, "POSTED", 1, "01", 7, dt.datetime(2025, 1, 20), 2, D("18"))],
        "invoice_item_id long, invoice_status string, company_id long, branch_id string, "
        "customer_id long, invoice_date timestamp_ntz, item_id long, qty decimal(18,3)")
    rets = spark.createDataFrame([(7, 9, dt.datetime(2025, 1, 25), D("10"))],
                                 "vendor_id long, item_id long, received_at timestamp_ntz, "
                                 "received_qty decimal(18,3)")
    row = tiers.monthly_scores(inv, items, rets, dist, dt.date(2025, 1, 1),
                               dt.date(2025, 1, 1)).collect()[0]
    assert (row.base, row.target, row.score, row.tier) == (D("90"), 20, 90.0, "Platinum")


def test_tier_close_publishes_days_and_opens_the_next_quarter(spark, small_dir, tmp_path):
    days, periods = jobs.run_tier_period_close(spark, small_dir, str(tmp_path / "tiers"))
    assert days.select("day").distinct().count() == 90
    assert {(str(r["start_date"]), str(r["end_date"]), r["fiscal_year"], r["is_active"]) for r in periods.collect()} == {
        ("2025-01-01", "2025-03-31", 2025, "N"), ("2025-04-01", "2025-06-30", 2025, "Y")}
