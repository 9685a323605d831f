"""Jobs that write payroll rows and audit entries from tables they are given."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.operators import people
from gasledger.operators.governance import audit_changes
from gasledger.operators.vouchers import period_of
from gasledger.session import stage
from gasledger.sinks import publish_version, read_published
from gasledger.sinks.partitions import Rewrite, publish_partitions, read_partitions, without_rows


def run_payroll(components: DataFrame, changes: DataFrame, resignations: DataFrame, start: _dt.date, end: _dt.date,
                out_root: str, earlier: DataFrame | None = None) -> DataFrame:
    """Write the unposted daily pay of a period and return all daily pay.

    ``earlier`` holds the pay of other months with their ``period``. Days after an
    employee's resignation go there too; only months with such days are rewritten.
    """
    spark = components.sparkSession
    daily = people.apply_salary_changes(people.daily_salary(components, start, end), changes, end)
    daily = people.cut_off_resigned(daily, resignations).withColumn("period", period_of("day"))
    months = [f"{month // 12}-{month % 12 + 1:02d}" for month in range(
        start.year * 12 + start.month - 1, end.year * 12 + end.month)]
    rewrite = Rewrite(daily, "period", months)
    if earlier is None:
        earlier = daily.limit(0)
    else:
        kept = people.cut_off_resigned(earlier, resignations)
        key = ["emp_id", "day", "component"]
        gone = stage(earlier.join(kept.select(*key), key, "left_anti"), "payroll")
        old = without_rows(earlier.filter(~F.col("period").isin(months)), gone, key, "period")
        rewrite = Rewrite(daily.unionByName(old.rows.select(*daily.columns)), "period", months + old.touched)
    publish_partitions(spark, out_root, {"daily_pay": rewrite})
    return read_partitions(spark, out_root, "daily_pay", earlier.select(*daily.columns), "period")


def run_change_audit(before: DataFrame, after: DataFrame, key: str, actor: str, at: Column, out_root: str
                     ) -> dict[str, DataFrame]:
    """Publish one header per updated or deleted row and a detail per changed column."""
    headers, details = audit_changes(before, after, key, actor=actor, at=at)
    publish_version(before.sparkSession, out_root, 1, {"headers": headers, "details": details})
    return {name: read_published(before.sparkSession, out_root, name) for name in ("headers", "details")}
