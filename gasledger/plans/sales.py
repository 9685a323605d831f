"""Named sales mart, revenue, fiscal calendar and distributor-tier jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.functions import fiscal_year, fiscal_year_end, fiscal_year_start
from gasledger.operators import marts, tiers
from gasledger.operators.numbering import assign_numbers
from gasledger.plans.common import Tables
from gasledger.session import new_run_dir
from gasledger.sinks import append_new, publish_version, read_published

# Reporting parameters of the scheduled runs.
SCORE_FIRST_MONTH = _dt.date(2023, 7, 1)
SCORE_LAST_MONTH = _dt.date(2025, 6, 1)
YTD_FISCAL_YEAR_END = _dt.date(2025, 6, 30)
YTD_RUN_DATE = _dt.date(2025, 4, 10)
YTD_CUTOVER = _dt.date(2024, 6, 30)
CLOSE_FISCAL_YEAR, CLOSE_QUARTER = 2025, 3
FORECAST_FROM = _dt.date(2025, 4, 1)

MART_COLUMNS = ["invoice_item_id", "company_id", "branch_id", "customer_id", "invoice_no",
                "invoice_date", "month", "item_code", "qty_pcs", "qty_kgs", "amount"]


def _mart(t: Tables) -> DataFrame:
    return marts.mart_rows(t.invoice_lines, t.gas_items)


def run_mart_load(spark: SparkSession, data_dir: str, mart_path: str) -> DataFrame:
    """Append posted invoice lines not yet in the mart, partitioned by month."""
    rows = marts.mart_load_rows(_mart(Tables(spark, data_dir)))
    return append_new(spark, rows, mart_path, ["invoice_item_id"], partition_by=["month"])


def sales_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posted invoice lines into a fresh monthly sales mart; return the mart."""
    out = new_run_dir(spark, "sales_mart_load")
    run_mart_load(spark, data_dir, f"{out}/mart")
    return spark.read.parquet(f"{out}/mart").select(*MART_COLUMNS)


def monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk kg and cylinder pieces per tenant and month, plus all-tenant bulk."""
    return marts.monthly_volumes(_mart(Tables(spark, data_dir)))


def fiscal_ytd_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fiscal-year-to-date volumes per tenant up to the month before the run."""
    t = Tables(spark, data_dir)
    return marts.fiscal_ytd_volumes(_mart(t), t.distributors, YTD_FISCAL_YEAR_END,
                                    YTD_RUN_DATE, YTD_CUTOVER)


def product_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces, kg, revenue and revenue per tonne per product-line level."""
    return marts.product_line_metrics(_mart(Tables(spark, data_dir)))


def distributor_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted quantity, amounts and invoice count per distributor and month."""
    return marts.distributor_monthly_revenue(Tables(spark, data_dir).invoice_lines)


def active_distributor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct invoiced distributors per tenant and month."""
    return marts.active_distributor_counts(Tables(spark, data_dir).invoice_lines)


def _scores(t: Tables, last_month: _dt.date = SCORE_LAST_MONTH) -> DataFrame:
    return tiers.monthly_scores(t.invoice_lines, t.gas_items, t.cylinder_returns,
                                t.distributors, SCORE_FIRST_MONTH, last_month)


def monthly_distributor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refill target, actual, score and tier per distributor and month."""
    return _scores(Tables(spark, data_dir))


def daily_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier of each eligible distributor on every day of fiscal 2025 quarter 3."""
    t = Tables(spark, data_dir)
    start, end = tiers.fiscal_quarter(CLOSE_FISCAL_YEAR, CLOSE_QUARTER)
    return tiers.close_tier_period(t.distributors, _scores(t, end.replace(day=1)), start, end)


def run_tier_period_close(spark: SparkSession, data_dir: str, out_root: str,
                          periods: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the daily tier rows, deactivate the closed quarter and open the
    next one, published together as one version."""
    start, end = tiers.fiscal_quarter(CLOSE_FISCAL_YEAR, CLOSE_QUARTER)
    nxt_year = CLOSE_FISCAL_YEAR + (1 if CLOSE_QUARTER == 4 else 0)
    nxt_quarter = CLOSE_QUARTER % 4 + 1
    nxt_start, nxt_end = tiers.fiscal_quarter(nxt_year, nxt_quarter)
    if periods is None:
        periods = spark.createDataFrame(
            [(start, end, CLOSE_FISCAL_YEAR, "Y")],
            "start_date date, end_date date, fiscal_year int, is_active string")
    daily = daily_tiers(spark, data_dir)
    rolled = tiers.roll_periods(periods, start, nxt_start, nxt_end, nxt_year)
    publish_version(spark, out_root, 1, {"daily_tiers": daily, "periods": rolled})
    return read_published(spark, out_root, "daily_tiers"), read_published(spark, out_root,
                                                                          "periods")


def tier_period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close fiscal 2025 quarter 3 and open the next; the daily tiers it published."""
    return run_tier_period_close(spark, data_dir, new_run_dir(spark, "tier_period_close"))[0]


def fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and July-June fiscal-year bounds of every invoice line."""
    lines = Tables(spark, data_dir).invoice_lines
    d = F.to_date("invoice_date")
    return lines.select(
        "invoice_item_id",
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        fiscal_year(d).alias("fiscal_year"),
        fiscal_year_start(d).alias("fy_start"),
        fiscal_year_end(d).alias("fy_end"),
        F.date_sub(fiscal_year_start(d), 1).alias("prev_fy_end"),
    )


def document_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive numbers for new ('CREATED') invoices per tenant, after the
    tenant's highest number among its other invoices, in invoice date order."""
    lines = Tables(spark, data_dir).invoice_lines
    invoices = lines.groupBy("sales_invoice_id").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.min_by(F.struct("company_id", "branch_id", "invoice_status", "invoice_no"),
                 F.col("invoice_date")).alias("h"))
    invoices = invoices.select("sales_invoice_id", "invoice_date", "h.*")
    new = invoices.filter(F.col("invoice_status") == "CREATED")
    others = invoices.filter(F.col("invoice_status") != "CREATED")
    numbered = assign_numbers(new, others, "new_invoice_no",
                              order=["invoice_date", "sales_invoice_id"],
                              scope=["company_id", "branch_id"], existing_id_col="invoice_no")
    return numbered.select("sales_invoice_id", "company_id", "branch_id", "new_invoice_no")


def run_production_load(spark: SparkSession, data_dir: str, mart_path: str) -> DataFrame:
    """Append finished production not yet in the mart, partitioned by month."""
    t = Tables(spark, data_dir)
    return append_new(spark, marts.production_rows(t.ledger(), t.gas_items), mart_path,
                      ["movement_id"], partition_by=["month"])


def production_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load finished production into a fresh monthly production mart; return the mart."""
    out = new_run_dir(spark, "production_mart_load")
    columns = run_production_load(spark, data_dir, f"{out}/mart").columns
    return spark.read.parquet(f"{out}/mart").select(*columns)


def refill_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refills each tenant is expected to sell per item in the next three months."""
    return marts.refill_forecast(_mart(Tables(spark, data_dir)), FORECAST_FROM)
