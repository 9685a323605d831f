"""People and governance operators on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from gasledger.operators import governance, people


def test_kpi_bands_and_nulls(spark):
    rows = [(1, D(10), D(10)), (2, D(100), D(96)), (3, D(100), D("90.995")), (4, D(0), D(5)),
            (5, D(10), D(11)), (6, D(10), None), (7, D(100), D("0.5"))]
    kpi = spark.createDataFrame(rows, "appraisal_id bigint, weight decimal(18,4), "
                                      "marks decimal(18,4)")
    got = {r.appraisal_id: (r.kpi_pct, r.kpi_score) for r in people.kpi_scores(kpi).collect()}
    assert got[1] == (D("100.00"), 5)
    assert got[2] == (D("96.00"), 4)
    assert got[3] == (D("91.00"), 3)   # 90.995 rounds half away to 91.00
    assert got[4] == (None, None)      # zero weight
    assert got[5] == (D("110.00"), None)
    assert got[6] == (None, None)      # nothing marked
    assert got[7] == (D("0.50"), None)


def test_unmarked_lines_lower_the_mean_and_grid(spark):
    gen = spark.createDataFrame([(1, D(4)), (1, None), (2, D(5)), (2, D(4))],
                                "appraisal_id bigint, marks decimal(18,4)")
    pot = spark.createDataFrame([(1, D(5)), (2, D("2.5"))],
                                "appraisal_id bigint, marks decimal(18,4)")
    kpi = spark.createDataFrame([(1, D(10), D(10)), (2, D(10), D(10))],
                                "appraisal_id bigint, weight decimal(18,4), marks decimal(18,4)")
    scores = people.overall_scores(people.appraisal_scores(kpi, gen, pot))
    out = {r.appraisal_id: r for r in people.nine_box(scores).collect()}
    assert out[1].general_score == D("2.00") and out[1].potential_category == "HIGH"
    assert out[1].overall_score == D("3.50")
    assert out[1].grid_label == "High Potential (High Potential/Moderate Performance)"
    assert out[2].overall_score == D("4.75") and out[2].potential_category == "LOW"
    assert out[2].grid_label == "Solid Performer (Low Potential/High Performance)"


def test_supervisor_chain_respects_resignations(spark):
    emps = spark.createDataFrame(
        [(1, None, False), (2, 1, False), (3, 2, True), (4, 3, False), (5, 4, None)],
        "emp_id bigint, supervisor_id bigint, resigned boolean")
    got = sorted(tuple(r) for r in people.supervisor_pairs(emps).collect())
    # 3 is resigned: no level-1 pair of its own, and nothing above it is reached
    # through it; its own level 2 needs only its supervisor 2 to be active.
    assert got == [(2, 1, 1), (3, 1, 2), (4, 3, 1), (5, 3, 2), (5, 4, 1)]


def test_payroll_changes_and_resignation(spark):
    comps = spark.createDataFrame([(1, "BASIC", D(3100)), (2, "BASIC", D(3100))],
                                  "emp_id bigint, component string, amount decimal(18,4)")
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
    daily = people.daily_salary(comps, start, end)
    changes = spark.createDataFrame([
        (1, "BASIC", dt.date(2024, 1, 10), 1, "REPLACE", D(7)),
        (1, "BASIC", dt.date(2024, 1, 20), 1, "REMOVE", None),
        (1, "BASIC", dt.date(2024, 1, 25), 2, "REPLACE", D(9)),
        (2, "FUEL", dt.date(2024, 1, 30), 1, "ADD", D(3)),
    ], "emp_id bigint, component string, effective_date date, seq int, action string, "
       "new_amount decimal(18,4)")
    changed = people.apply_salary_changes(daily, changes, end)
    resign = spark.createDataFrame([(2, dt.date(2024, 1, 30))], "emp_id bigint, resign_date date")
    out = people.cut_off_resigned(changed, resign)
    rows = {(r.emp_id, r.component, r.day.day): r.amount for r in out.collect()}
    assert rows[(1, "BASIC", 9)] == D("100.0000000000")
    assert rows[(1, "BASIC", 10)] == D("7.0000000000")
    assert (1, "BASIC", 20) not in rows and (1, "BASIC", 26) not in rows
    assert rows[(2, "FUEL", 30)] == D("3.0000000000")
    assert (2, "BASIC", 31) not in rows and (2, "FUEL", 31) not in rows


def test_audit_sees_only_real_changes(spark):
    schema = ("customer_id bigint, name string, limit_ decimal(18,4), seen timestamp_ntz")
    t = dt.datetime(2024, 5, 1, 8, 30, 0, 250000)
    before = spark.createDataFrame([(1, "A ", D("10.5000"), t), (2, None, None, None),
                                    (3, "C", D(0), t)], schema)
    after = spark.createDataFrame([(1, "A", D("10.5000"), t), (2, None, None, None)], schema)
    heads, details = governance.audit_changes(before, after, "customer_id", "tester",
                                              F.current_timestamp())
    assert sorted((r.customer_id, r.action) for r in heads.collect()) == [(1, "UPDATE"),
                                                                          (3, "DELETE")]
    got = sorted(tuple(r) for r in details.collect())
    assert got == [(1, "UPDATE", "name", "A ", "A"),
                   (3, "DELETE", "customer_id", "3", None),
                   (3, "DELETE", "limit_", "0", None),
                   (3, "DELETE", "name", "C", None),
                   (3, "DELETE", "seen", "2024-05-01T08:30:00.25", None)]


def test_payroll_follows_the_rules_day_by_day(spark):
    start, end = dt.date(2024, 1, 3), dt.date(2024, 1, 12)
    draw = random.Random(5)
    comps = [(i, "BASIC", D(100)) for i in range(60)] + [(5, "BASIC", D(100))]
    changes = [(i, draw.choice(["BASIC", "FUEL"]), dt.date(2024, 1, draw.randint(1, 14)), seq,
                draw.choice(["ADD", "REPLACE", "REPLACE", "REMOVE"]), D(draw.randint(1, 9)))
               for i in range(80) for seq in range(draw.randint(0, 4))]
    resigned = {i: dt.date(2024, 1, draw.randint(1, 14)) for i in range(0, 80, 3)}
    pay = people.daily_salary(spark.createDataFrame(
        comps, "emp_id bigint, component string, amount decimal(18,4)"), start, end)
    pay = people.apply_salary_changes(pay, spark.createDataFrame(
        changes, "emp_id bigint, component string, effective_date date, seq int, action string, "
                 "new_amount decimal(18,4)"), end)
    # Days become rows at the very end: before it, an employee has one for each amount.
    assert pay.count() <= len(comps) + len(changes)
    out = people.cut_off_resigned(pay, spark.createDataFrame(
        list(resigned.items()), "emp_id bigint, resign_date date"))
    want = []
    for emp in range(80):
        for component in ("BASIC", "FUEL"):
            for day in (dt.date(2024, 1, d) for d in range(1, 13)):
                known = sorted(c[2:] for c in changes if c[:2] == (emp, component) and c[2] <= day)
                paid = component == "BASIC" and emp < 60 and day >= start
                if (not paid and all(c[2] != "ADD" for c in known) or any(c[2] == "REMOVE" for c in known)
                        or day > resigned.get(emp, end)):
                    continue
                want.append((emp, component, day, known[-1][3] if known else D(10), "N"))
    assert sorted(tuple(r) for r in out.select("emp_id", "component", "day", "amount", "posted").collect()) == want
