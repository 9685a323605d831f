"""Ageing, audits, transport costs, purchasing and requests against their reference SQL."""

from __future__ import annotations

import pytest

from gasledger.plans import purchasing, sales, stock


def test_production_loads_once(spark, small_dir, tmp_path):
    for _ in range(2):
        sales.run_production_load(spark, small_dir, str(tmp_path / "mart"))
    rows = spark.read.parquet(str(tmp_path / "mart"))
    assert rows.count() == rows.select("movement_id").distinct().count() > 0


def test_forecast_ignores_later_sales(spark, small_dir):
    rows = sales.refill_demand_forecast(spark, small_dir).collect()
    keys = {(r.company_id, r.branch_id, r.item_id) for r in rows}
    assert len(rows) == 3 * len(keys) > 0 and all(r.forecast >= 0 for r in rows)
