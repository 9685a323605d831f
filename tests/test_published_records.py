"""Payroll, audit and lot corrections as they are read back after publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gasledger.plans import records


def test_payroll_is_unposted_and_resignations_reach_other_months(spark, tmp_path):
    pay = "emp_id long, component string, amount decimal(18,4)"
    parts = spark.createDataFrame([(1, "BASIC", 3100), (2, "BASIC", 3100)], "emp_id long, component string, amount long")
    parts = parts.select("emp_id", "component", F.col("amount").cast("decimal(18,4)").alias("amount"))
    none = spark.createDataFrame([], pay.replace("amount", "new_amount")
                                 + ", effective_date date, seq int, action string")
    months = {m: (dt.date(2024, m, 1), dt.date(2024, m, 28)) for m in (1, 2, 3)}
    gone = spark.createDataFrame([(2, dt.date(2024, 2, 10))], "emp_id long, resign_date date")
    february = records.run_payroll(parts, none, gone.limit(0), *months[2], str(tmp_path / "a"))
    assert february.count() == 56 and {r["posted"] for r in february.collect()} == {"N"}
    march = records.run_payroll(parts, none, gone, *months[3], str(tmp_path / "b"), earlier=february)
    days = {(r["emp_id"], r["period"]): r["count"] for r in march.groupBy("emp_id", "period").count().collect()}
    assert days == {(1, "2024-02"): 28, (2, "2024-02"): 10, (1, "2024-03"): 28}


def test_audit_has_a_header_per_changed_row(spark, tmp_path):
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    after = spark.createDataFrame([(1, "a"), (2, "x")], "id long, v string")
    out = records.run_change_audit(before, after, "id", "me", F.lit(dt.datetime(2025, 1, 1)), str(tmp_path))
    assert {tuple(r)[:3] for r in out["headers"].collect()} == {(2, "UPDATE", "me"), (3, "DELETE", "me")}
    assert out["details"].count() == 3
