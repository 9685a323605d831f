"""Price, repricing, rollover, closure, credit and backlog jobs against their
reference SQL, plus checks of the tables a rollover publishes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gasledger.plans import orders as jobs
from gasledger.plans.common import reference_sql
from tests.oracle import assert_same_rows

JOBS = ["price_lookup", "monthly_repricing", "undelivered_repricing", "month_end_rollover",
        "sales_order_closure", "available_credit", "order_backlog", "store_attributes"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, reference_sql(name), data_dir)


def test_rollover_publishes_consistent_tables(spark, odd_dir, tmp_path):
    out = jobs.run_month_end_rollover(spark, odd_dir, str(tmp_path / "rollover"))
    moves = out["moves"]
    n = moves.count()
    assert n > 0
    # One new order and one new line per moved line, linked back to the old order.
    assert out["new_orders"].count() == n
    assert out["new_orders"].filter(F.col("order_status") != "CLOSED").count() == 0
    lines = out["new_order_lines"]
    assert lines.count() == n
    assert lines.select("sales_order_item_id").distinct().count() == n
    # Every relinked delivery line points at a new order.
    new_ids = {r[0] for r in moves.select("new_sales_order_id").collect()}
    relinked = out["delivery_lines"].filter(F.col("sales_order_id").isin(list(new_ids)))
    assert relinked.count() > 0
    # Moved quantity equals the quantity now delivered against the new lines.
    moved = moves.agg(F.sum("moved_qty")).first()[0]
    assert relinked.filter(F.col("delivery_status") != "CANCELED").agg(
        F.sum("qty")).first()[0] == moved
    # Old orders of moved lines are closed.
    closed = out["orders"].join(moves.select(F.col("old_sales_order_id").alias(
        "sales_order_id")), "sales_order_id", "left_semi")
    assert closed.filter(F.col("order_status") != "CLOSED").count() == 0


@pytest.mark.parametrize("run", [jobs.run_monthly_repricing, jobs.run_month_end_rollover])
def test_corrections_reach_vouchers_totals_and_mart(spark, odd_dir, tmp_path, run):
    """What is published agrees with the corrected invoices; other partitions stay unwritten."""
    out = run(spark, odd_dir, str(tmp_path / "out"))
    before = spark.read.parquet(f"{odd_dir}/invoice_lines.parquet")
    now = out["invoice_lines"]
    assert now.count() == before.count() and now.exceptAll(before).count() > 0
    totals = out["invoice_totals"]
    touched = now.join(totals, "sales_invoice_id", "left_semi").filter("invoice_status = 'POSTED'")
    assert totals.count() > 0 and out["sales_mart"].join(touched, "invoice_item_id", "left_semi").count() == 0
    assert out["sales_mart"].count() > 0
    owed = touched.groupBy("sales_invoice_id").agg(F.sum(
        F.coalesce("amount", F.lit(0)) + F.coalesce("st_amount", F.lit(0)) + F.coalesce("security_amount", F.lit(0)))
        .alias("owed"))
    posted = out["voucher_lines"].filter("account = 'RECEIVABLE'").select(
        F.col("doc_id").alias("sales_invoice_id"), (F.col("debit") - F.col("credit")).alias("posted"))
    compared = owed.join(posted, "sales_invoice_id", "left")
    assert compared.filter("coalesce(posted, 0) != owed").count() == 0
    sums = out["voucher_lines"].groupBy("doc_id").agg(F.sum(F.col("debit") - F.col("credit")).alias("off"))
    assert sums.filter("off != 0").count() == 0
    written = {p.name for p in (tmp_path / "out").glob("v=*/invoice_lines/part=*")}
    assert 0 < len(written) < before.select(F.date_format("invoice_date", "yyyy-MM")).distinct().count()


def test_closure_publishes_statuses(spark, odd_dir, tmp_path):
    out = jobs.run_order_closure(spark, odd_dir, str(tmp_path / "out"))
    before = spark.read.parquet(f"{odd_dir}/sales_orders.parquet")
    assert out["orders"].count() == before.count()
    found = out["totals"].join(out["orders"], "sales_order_id")
    assert found.count() == out["totals"].count() and found.filter("new_status != order_status").count() == 0
    assert out["orders"].exceptAll(before).select("order_status").distinct().collect()[0][0] == "CLOSED"
