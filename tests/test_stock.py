"""Stock ledger jobs against their reference SQL, plus worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from gasledger.operators import stock as ops
from gasledger.plans import stock as jobs

JOBS = ["stock_valuation", "stock_balance_update", "stock_key_seeding", "stock_reconciliation",
        "stock_attributes", "wip_transfer_movements", "daily_stock_positions",
        "stock_ledger_ingest"]


LEDGER = ("movement_id bigint, company_id bigint, branch_id string, location_id bigint, "
          "item_id bigint, qty decimal(18,3), amount decimal(18,4), posted_at timestamp_ntz")
BAL = ("balance_id bigint, company_id bigint, branch_id string, location_id bigint, "
       "item_id bigint, cur_stock decimal(18,3), cur_avg_rate decimal(28,10), "
       "cur_amount decimal(18,4)")


def _moves(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    data = [(i + 1, 1, "01", 5, 7, D(q), D(a), t0 + dt.timedelta(hours=i))
            for i, (q, a) in enumerate(rows)]
    return spark.createDataFrame(data, LEDGER)


def test_valuation_worked_example(spark):
    out = ops.stock_valuation(_moves(spark, [("10", "100"), ("10", "140"), ("-5", "-50")]))
    row = out.collect()[0]
    assert (row.stock, row.amount, row.rate) == (D("15.000"), D("190.0000"), D("12.6667"))


def test_moving_average_keeps_rate_on_issue(spark):
    empty = spark.createDataFrame([], BAL)
    out = ops.apply_movements(empty, _moves(spark, [("10", "100"), ("10", "140"), ("-5", "-50")]))
    row = out.collect()[0]
    assert (row.cur_stock, row.cur_amount, row.cur_avg_rate) == (
        D("15.000"), D("190.0000"), D("12.0000000000"))


def test_receipt_to_zero_stock_gives_null_rate(spark):
    opening = spark.createDataFrame([(1, 1, "01", 5, 7, D("-5"), D("10"), D("-50"))], BAL)
    out = ops.apply_movements(opening, _moves(spark, [("5", "60")])).collect()[0]
    assert out.cur_stock == 0 and out.cur_amount == D("10") and out.cur_avg_rate is None


def test_issue_only_new_key_takes_first_rate(spark):
    empty = spark.createDataFrame([], BAL)
    out = ops.apply_movements(empty, _moves(spark, [("-4", "-10"), ("-1", "-7")])).collect()[0]
    assert out.cur_avg_rate == D("2.5") and out.cur_stock == D("-5")


def test_batch_split_gives_same_balances(spark):
    rows = [("10", "100"), ("-3", "-30"), ("7", "91"), ("0", "5"), ("-2", "-20"), ("4", "44")]
    empty = spark.createDataFrame([], BAL)
    whole = ops.apply_movements(empty, _moves(spark, rows)).collect()[0]
    moves = _moves(spark, rows)
    first = ops.apply_movements(empty, moves.filter("movement_id <= 3"))
    opening = first.selectExpr("1L as balance_id", "*")
    second = ops.apply_movements(opening, moves.filter("movement_id > 3")).collect()[0]
    assert whole == second


def test_daily_positions_carry_over_days_without_movements(spark):
    rows = [(7, "4", "40", 1), (7, "-1", None, 4), (7, None, "5", 4), (7, "9", "9", 6), (None, "3", "30", 3)]
    ledger = spark.createDataFrame(
        [(1, "01", 5, item, q and D(q), a and D(a), dt.datetime(2024, 1, day, 23)) for item, q, a, day in rows],
        "company_id bigint, branch_id string, location_id bigint, item_id bigint, qty decimal(18,3), "
        "amount decimal(18,4), moved_at timestamp_ntz")
    got = ops.daily_positions(ledger, "2024-01-05")
    assert sorted(((r.item_id or 0, r.day.day, r.day_qty, r.closing_qty, r.closing_amount)
                   for r in got.collect())) == [
        (0, 3, 0, 0, 0), (0, 4, 0, 0, 0), (0, 5, 0, 0, 0),  # no item: days without stock
        (7, 1, 4, 4, 40), (7, 2, 0, 4, 40), (7, 3, 0, 4, 40), (7, 4, -1, 3, 45), (7, 5, 0, 3, 45)]


def test_reconcile_zeroes_stock_but_keeps_rate(spark):
    cache = spark.createDataFrame([(1, 1, "01", 5, 7, D("7"), D("3"), D("21"))], BAL)
    empty = spark.createDataFrame([], LEDGER)
    row = ops.reconcile_stock(cache, empty).collect()[0]
    assert (row.cur_stock, row.cur_amount, row.cur_avg_rate, row.action, row.drifted) == (
        0, 0, D("3"), "ZEROED", True)


def test_seeded_balances_are_appended_once(spark, small_dir, tmp_path):
    path = str(tmp_path / "balances")
    assert jobs.run_stock_key_seeding(spark, small_dir, path).columns[-1] == "balance_id"
    first = spark.read.parquet(path)
    ids = first.agg({"balance_id": "min", "*": "count"}).first()
    top = spark.read.parquet(f"{small_dir}/stock_balances.parquet").agg({"balance_id": "max"}).first()[0]
    assert ids[0] == top + 1 and ids[1] > 0
    jobs.run_stock_key_seeding(spark, small_dir, path)
    assert spark.read.parquet(path).count() == ids[1]
