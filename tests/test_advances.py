"""Advances against a plain loop over cheques and invoices; all amounts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from gasledger.operators.advances import apply_advances, invoices_due

INVOICES = "company_id long, branch_id string, customer_id long, sales_invoice_id long, " \
           "invoice_date timestamp_ntz, due decimal(28,4)"
CHEQUES = "company_id long, branch_id string, customer_id long, cheque_id long, received_on date, " \
          "amount decimal(18,4)"


def by_loop(invoices, cheques):
    open_invoices = defaultdict(list)
    for *customer, number, day, due in sorted(invoices, key=lambda r: (r[4], r[3])):
        if due and due > 0:
            open_invoices[tuple(customer)].append([number, due])
    applied = {}
    for *customer, cheque, _, amount in sorted(cheques, key=lambda r: (r[4], r[3])):
        for invoice in open_invoices[tuple(customer)]:
            take = min(invoice[1], max(amount or 0, 0))
            if take > 0:
                applied[cheque, invoice[0]] = take
                invoice[1] -= take
                amount -= take
    return applied


def test_equals_a_plain_loop(spark):
    rng = random.Random(7)
    start = dt.date(2025, 1, 1)

    def customer():  # one customer has a third of all rows
        return (1, "01", 1 if rng.random() < .33 else rng.randrange(2, 30))

    def money(top):
        return None if rng.random() < .03 else Decimal(rng.randrange(-500, top * 10_000)) / 10_000

    invoices = [(*customer(), i, dt.datetime(2025, 1, 1 + rng.randrange(20)), money(900)) for i in range(1500)]
    cheques = [(*customer(), i, start + dt.timedelta(rng.randrange(20)), money(rng.choice([50, 9000])))
               for i in range(400)]
    out = apply_advances(spark.createDataFrame(invoices, INVOICES), spark.createDataFrame(cheques, CHEQUES))
    expected = by_loop(invoices, cheques)
    got = {(r["cheque_id"], r["sales_invoice_id"]): r["applied"] for r in out["applications"].collect()}
    assert got == expected and len(got) > 1000
    paid = defaultdict(Decimal)
    for (_, invoice), amount in expected.items():
        paid[invoice] += amount
    settled = {r["sales_invoice_id"]: r for r in out["invoices"].collect()}
    assert len(settled) == len(invoices)
    for *_, number, _, due in invoices:
        row = settled[number]
        assert (row["applied"], row["remaining"]) == (paid[number], (due or 0) - paid[number])
        assert row["advance"] == ("NONE" if not paid[number] else "FULL" if paid[number] == due else "PART")
    assert sum(r["applied"] for r in out["cheques"].collect()) == sum(expected.values())


def test_without_cheques_or_invoices(spark, odd_dir):
    invoices = invoices_due(spark.read.parquet(f"{odd_dir}/invoice_lines.parquet"))
    out = apply_advances(invoices, spark.createDataFrame([], CHEQUES))
    assert out["applications"].count() == 0
    assert {r["advance"] for r in out["invoices"].select("advance").distinct().collect()} == {"NONE"}
    cheque = spark.createDataFrame([(1, "01", 1, 1, dt.date(2025, 1, 1), Decimal(5))], CHEQUES)
    left = apply_advances(invoices.limit(0), cheque)["cheques"].first()
    assert (left["applied"], left["remaining"]) == (0, 5)
