"""Open shipments, tariff revision and objective closure on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from gasledger.operators import people
from gasledger.operators.orders import revise_transport_tariffs
from gasledger.operators.procurement import open_shipments


def test_open_shipments_by_type_and_status(spark):
    pos = spark.createDataFrame(
        [(1, 1, "01", 9, "P", "APPROVED"), (2, 1, "01", 9, "S", "APPROVED"),
         (3, 1, "01", 9, "P", "CLOSED")],
        "po_id bigint, company_id bigint, branch_id string, vendor_id bigint, po_type string, "
        "po_status string")
    day = dt.date(2024, 3, 1)
    sh = spark.createDataFrame(
        [(11, 1, 5, day, D(10), D(4)), (12, 1, 5, day, D(10), D(10)), (13, 1, 5, day, D(10), None),
         (21, 2, 6, day, D(3), D(1)), (31, 3, 7, day, D(8), D(0))],
        "po_item_shipment_id bigint, po_id bigint, item_id bigint, ship_date date, "
        "ship_qty decimal(18,3), received_qty decimal(18,3)")
    goods = [(r.po_item_shipment_id, r.balance_qty) for r in open_shipments(pos, sh, "P").collect()]
    assert goods == [(11, D("6.000"))]   # full, unknown and closed-order rows drop out
    services = [r.po_item_shipment_id for r in open_shipments(pos, sh, "S").collect()]
    assert services == [21]


def test_tariff_revision_numbers_after_maxima(spark):
    heads = spark.createDataFrame(
        [(5, 1, 40, 1, "01", "APPROVED"), (6, 2, 40, 1, "01", "CLOSED"), (9, 7, 41, 1, "01",
                                                                         "APPROVED"),
         (4, 3, 40, 2, "01", "APPROVED")],
        "trans_cost_id bigint, trans_cost_no bigint, location_id bigint, company_id bigint, "
        "branch_id string, status string")
    lines = spark.createDataFrame(
        [(50, 5, 1, D(10), "APPROVED"), (51, 5, 2, D(20), "APPROVED"), (60, 6, 1, D(5), "APPROVED"),
         (40, 4, 1, D(7), "APPROVED")],
        "trans_item_id bigint, trans_cost_id bigint, item_id bigint, rate decimal(18,4), "
        "status string")
    locs = spark.createDataFrame([(40,)], "location_id bigint")
    out = revise_transport_tariffs(heads, lines, locs, 99)
    h = sorted((r.old_trans_cost_id, r.trans_cost_id, r.company_id, r.trans_cost_no, r.status)
               for r in out["headers"].collect())
    # Headers 4 and 5 (approved, location 40) are cloned; ids follow 9, numbers
    # follow each tenant's highest number.
    assert h == [(4, 10, 2, 4, "CREATED"), (5, 11, 1, 8, "CREATED")]
    ln = sorted((r.old_trans_item_id, r.trans_item_id, r.trans_cost_id, r.rate)
                for r in out["lines"].collect())
    assert ln == [(40, 61, 10, D("99.0000")), (50, 62, 11, D("99.0000")),
                  (51, 63, 11, D("99.0000"))]


def test_objectives_close_only_on_exact_dates(spark):
    d = dt.date
    acts = spark.createDataFrame(
        [(1, d(2024, 1, 1), d(2024, 1, 31), "OPEN"), (2, d(2024, 1, 1), d(2024, 1, 31), "OPEN"),
         (3, d(2024, 2, 1), d(2024, 2, 28), "DRAFT")],
        "emp_id bigint, start_date date, end_date date, status string")
    closes = spark.createDataFrame(
        [(1, d(2024, 1, 1), d(2024, 1, 31)), (1, d(2024, 1, 1), d(2024, 1, 31)),
         (2, d(2024, 1, 1), d(2024, 2, 1))],
        "emp_id bigint, start_date date, end_date date")
    got = sorted((r.emp_id, r.status) for r in people.close_objectives(acts, closes).collect())
    assert got == [(1, "CLOSED"), (2, "OPEN"), (3, "DRAFT")]
