"""Vouchers, rates, the chart of accounts, trial balance and profit reports."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gasledger.operators import accounts, vouchers
from gasledger.plans import accounting as jobs
from gasledger.plans.common import reference_sql
from gasledger.sinks.partitions import publish_partitions, read_partitions, upserted, without_rows
from tests.oracle import assert_same_rows

DOCS = "company_id long, branch_id string, event string, doc_id long, doc_date date, amounts map<string,decimal(18,4)>"
MAY = dt.date(2025, 5, 3)


def documents(spark, *rows):
    """Made-up documents: event, number, day and amounts, all of one tenant."""
    return spark.createDataFrame([(1, "01", e, i, d, {k: Decimal(v) for k, v in a.items()})
                                  for e, i, d, a in rows], DOCS)


@pytest.mark.parametrize("name", ["trial_balance", "ebitda_report"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), reference_sql(name), data_dir)


EVENTS = [
    ("INVOICE", {"total": 115, "net": 90, "vat": 15, "deposit": 10},
     {"RECEIVABLE": 115, "REVENUE": -90, "VAT": -15, "DEPOSIT": -10}),
    ("COLLECTION", {"received": 98, "charge": 2, "settled": 100}, {"BANK": 98, "BANK_CHARGES": 2, "RECEIVABLE": -100}),
    ("SUPPLIER_INVOICE", {"goods": 70, "expenses": 5, "total": 75},
     {"GOODS_NOT_INVOICED": 70, "PURCHASE_EXPENSES": 5, "PAYABLE": -75}),
    ("STAFF_SETTLEMENT", {"spent": 40, "returned": 10, "settled": 50}, {"EXPENSES": 40, "CASH": 10, "STAFF_ADVANCES": -50}),
    ("DELIVERY", {"cost": -7}, {"COST_OF_SALES": -7, "STOCK": 7}),
]


def test_each_event_posts_its_accounts(spark):
    docs = documents(spark, *[(event, i, MAY, amounts) for i, (event, amounts, _) in enumerate(EVENTS)])
    made = vouchers.post_vouchers(docs, vouchers.ALL_RULES)
    found: dict[int, dict[str, int]] = {}
    for line in made["voucher_lines"].collect():
        assert min(line["debit"], line["credit"]) == 0 and line["period"] == "2025-05" and line["voucher_no"] == 1
        found.setdefault(line["doc_id"], {})[line["account"]] = int(line["debit"] - line["credit"])
    assert found == {i: want for i, (_, _, want) in enumerate(EVENTS)}
    assert made["rejected"].count() == 0


def test_faulty_documents_are_rejected_whole(spark):
    made = vouchers.post_vouchers(documents(
        spark, ("INVOICE", 1, MAY, {"total": 10, "net": 9}), ("INVOICE", 2, MAY, {"total": 5, "net": 5, "tip": 1}),
        ("GIFT", 3, MAY, {"total": 5}), ("INVOICE", 4, None, {"total": 5, "net": 5}),
        ("INVOICE", 5, MAY, {"total": 0}), ("INVOICE", 6, MAY, {"total": 5, "net": 5})), vouchers.ALL_RULES)
    assert {r["doc_id"]: r["reject_reason"] for r in made["rejected"].collect()} == {
        1: "debits and credits differ", 2: "no rule for tip", 3: "no rules for this event",
        4: "no date or number", 5: "nothing to post"}
    assert [r["doc_id"] for r in made["vouchers"].collect()] == [6]


def test_numbers_go_on_per_period_and_nothing_is_posted_twice(spark):
    sale = {"total": 5, "net": 5}
    first = vouchers.post_vouchers(documents(spark, ("INVOICE", 9, MAY, sale), ("INVOICE", 4, MAY, sale)),
                                   vouchers.ALL_RULES)["vouchers"]
    more = documents(spark, ("INVOICE", 9, MAY, sale), ("INVOICE", 10, MAY, sale),
                     ("INVOICE", 11, dt.date(2025, 6, 1), sale), ("PAYMENT", 9, MAY, {"paid": 1}))
    again = vouchers.post_vouchers(more, vouchers.ALL_RULES, first)["vouchers"]
    number = {(r["event"], r["doc_id"]): r["voucher_no"] for r in first.unionByName(again).collect()}
    assert number == {("INVOICE", 4): 1, ("INVOICE", 9): 2, ("INVOICE", 10): 3, ("INVOICE", 11): 1, ("PAYMENT", 9): 1}


def test_posted_vouchers_balance(spark, odd_dir, tmp_path):
    made = jobs.run_voucher_posting(spark, odd_dir, str(tmp_path / "v"))
    sums = made["voucher_lines"].groupBy("company_id", "branch_id", "event", "period", "voucher_no").agg(
        F.sum("debit").alias("d"), F.sum("credit").alias("c"), F.countDistinct("doc_id").alias("n"))
    assert sums.count() == made["vouchers"].count() > 0
    assert sums.filter("d != c or n != 1").count() == 0
    again = jobs.run_voucher_posting(spark, odd_dir, str(tmp_path / "w"), posted=made["vouchers"])
    assert again["vouchers"].count() == 0


def test_refresh_rewrites_only_changed_periods(spark, tmp_path):
    sale = {"total": 5, "net": 5}
    june = dt.date(2025, 6, 1)
    posted = vouchers.post_vouchers(documents(
        spark, ("INVOICE", 1, MAY, sale), ("INVOICE", 2, MAY, sale), ("INVOICE", 3, june, sale)),
        vouchers.ALL_RULES)["voucher_lines"]
    today = documents(spark, ("INVOICE", 1, MAY, {"total": 8, "net": 7, "vat": 1}), ("INVOICE", 2, MAY, sale),
                      ("INVOICE", 3, june, sale), ("INVOICE", 4, june, sale))
    root = str(tmp_path / "ledger")
    out = jobs.refresh_postings(spark, posted, today, root)
    changes = {r["account"]: (r["old_balance"], r["new_balance"]) for r in out["changes"].collect()}
    assert changes == {"RECEIVABLE": (5, 8), "REVENUE": (-5, -7), "VAT": (0, -1)}
    assert [r["doc_id"] for r in out["unposted"].collect()] == [4]
    assert {p.name for p in (tmp_path / "ledger").glob("v=*/voucher_lines/period=*")} == {"period=2025-05"}
    lines = out["voucher_lines"].collect()
    assert len(lines) == 7 and {r["voucher_no"] for r in lines if r["doc_id"] == 1} == {1}
    balance = {i: sum(r["debit"] - r["credit"] for r in lines if r["doc_id"] == i) for i in (1, 2, 3)}
    assert balance == {1: 0, 2: 0, 3: 0}
    # Nothing is left to correct.
    assert jobs.refresh_postings(spark, out["voucher_lines"], today, str(tmp_path / "x"))["changes"].count() == 0


def test_newest_version_of_each_partition_counts(spark, tmp_path):
    root, schema = str(tmp_path), "id long, v string, month string"
    base = spark.createDataFrame([(1, "a", "01"), (2, "a", "01"), (3, "a", "02"), (4, "a", None)], schema)

    def now():
        return {tuple(r) for r in read_partitions(spark, root, "t", base, "month").collect()}

    publish_partitions(spark, root, {"t": upserted(base, spark.createDataFrame(
        [(2, "b", "01"), (5, "b", "03")], schema), ["id"], "month")})
    assert now() == {(1, "a", "01"), (2, "b", "01"), (3, "a", "02"), (4, "a", None), (5, "b", "03")}
    current = read_partitions(spark, root, "t", base, "month")
    publish_partitions(spark, root, {"t": without_rows(
        current, spark.createDataFrame([(3,), (1,)], "id long"), ["id"], "month")})
    assert now() == {(2, "b", "01"), (4, "a", None), (5, "b", "03")}


def test_rates_are_the_latest_on_or_before(spark):
    """Against a plain loop, with gaps, several rates a day, NULLs and a currency without rates."""
    draw = random.Random(2)
    start = dt.date(2025, 1, 1)
    rates = [(i, draw.choice(["USD", "EUR"]), start + dt.timedelta(draw.randrange(60)), draw.choice([None, i + 0.5]))
             for i in range(50)]
    rows = [(i, draw.choice(["USD", "EUR", "JPY", None]), draw.choice([None, start + dt.timedelta(draw.randrange(-5, 90))]), "x")
            for i in range(300)]
    got = accounts.with_rate(spark.createDataFrame(rows, "id long, currency string, day date, rate string"),
                             spark.createDataFrame(rates, "rate_id long, currency string, rate_date date, rate double"),
                             "currency", "day", "found").collect()

    def latest(currency, day):
        old = [(d, i, r) for i, c, d, r in rates if r is not None and day and c == currency and d <= day]
        return max(old)[2] if old else None

    assert {r["id"]: r["found"] for r in got} == {i: latest(c, d) for i, c, d, _ in rows}
    assert len(got) == 300 and {r["rate"] for r in got} == {"x"}


def test_account_paths(spark):
    chart = [("1", "Assets", 1, None), ("11", "Current", 2, "1"), ("111", "Cash", 3, "11"), ("1111", "Tills", 4, "111"),
             ("11111", "Till 1", 5, "1111"), ("19", "Skips a level", 4, "11"), ("x", "Lost", 3, "gone"),
             ("a", "Loop", 3, "b"), ("b", "Loop", 2, "a"), ("r", "Not a root", 2, None), ("z", "Deep", 9, "1")]
    rows = {r["code"]: r for r in accounts.account_paths(spark.createDataFrame(
        chart, "code string, description string, level int, parent_code string")).collect()}
    assert [rows["11111"][f"level_{i}_code"] for i in range(1, 6)] == ["1", "11", "111", "1111", "11111"]
    assert rows["11111"]["level_3_description"] == "Cash"
    assert [rows["19"][f"level_{i}_code"] for i in range(1, 6)] == ["1", "11", "11", "19", "19"]
    assert [rows["1"][f"level_{i}_code"] for i in range(1, 6)] == ["1"] * 5
    assert {c: r["fault"] for c, r in rows.items() if r["fault"]} == {
        "x": "parent is missing", "a": "parent is not above its child", "b": "parent is not above its child",
        "r": "parent is missing", "z": "level outside the chart"}


def test_each_level_adds_up(spark, odd_dir):
    rows = jobs.trial_balance(spark, odd_dir).collect()
    balance = {(r["company_id"], r["branch_id"], r["path"], r["month"]): r["balance"] for r in rows}
    below: dict = {}
    for (company, branch, path, month), value in balance.items():
        above = (company, branch, path.rpartition("/")[0], month)
        below[above] = below.get(above, 0) + value
    for key, value in below.items():
        assert value == (balance[key] if key[2] else 0)


def test_report_follows_its_layout(spark):
    balances = spark.createDataFrame(
        [(1, "01", a, m, Decimal(b)) for a, m, b in [
            ("REVENUE", MAY.replace(day=1), -100), ("COSTS", MAY.replace(day=1), 30), ("OTHER", MAY.replace(day=1), 9),
            ("REVENUE", dt.date(2024, 5, 1), -60)]],
        "company_id long, branch_id string, account string, month date, balance decimal(38,4)")
    line = accounts.Line
    layout = [line(1, "Sales", ("-REVENUE",)), line(2, "Costs", ("COSTS",)), line(3, "Profit", (1, -2)), line(4, "None", ())]

    def report(lines):
        rows = accounts.report_lines(balances, lines, MAY.replace(day=1), MAY.replace(day=1)).collect()
        return {r["line"]: (r["amount"], r["prior_amount"]) for r in rows}

    assert report(layout) == {1: (100, 60), 2: (30, 0), 3: (70, 60), 4: (0, 0)}
    assert report([*layout[:2], line(3, "Profit", (1, -2, "-OTHER"))])[3] == (61, 60)
    with pytest.raises(ValueError, match="not before"):
        accounts.account_factors([line(1, "Early", (2,)), line(2, "Late", ("COSTS",))])
