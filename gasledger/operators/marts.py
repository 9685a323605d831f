"""Sales mart operators: mart rows from posted invoices, monthly volumes,
fiscal-year-to-date volumes, product-line metrics and revenue summaries.

The mart row is the unit every report here aggregates: one posted invoice
line with its item's product attributes and its weight in kilograms. All
reports are single aggregations over mart rows (partial aggregation before
the shuffle), joined only to the small item master.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.functions import date_lit, month_start

# Product segments of the item master.
SEGMENT_PACKAGE = "91"   # cylinder with gas
SEGMENT_REFILL = "92"    # gas only, into the customer's cylinder
SEGMENT_BULK = "93"      # bulk gas sold by the kilogram
CYLINDER_SEGMENTS = [SEGMENT_PACKAGE, SEGMENT_REFILL]

KGS = "decimal(28,6)"


def mart_rows(invoice_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Posted invoice lines with item code, segment, report level, month and kgs.

    Lines of unknown items keep NULL item attributes and weigh 0 kg.
    """
    attrs = items.select("item_id", "item_code", "segment1", "uom", "kg_per_unit",
                         "report_level")
    posted = invoice_lines.filter(F.col("invoice_status") == "POSTED")
    return (posted.join(F.broadcast(attrs), "item_id", "left")
            .withColumn("month", month_start("invoice_date"))
            .withColumn("kgs", (F.col("qty") * F.coalesce(F.col("kg_per_unit"), F.lit(0)))
                        .cast(KGS)))


def mart_load_rows(mart: DataFrame) -> DataFrame:
    """The columns the monthly sales mart stores."""
    return mart.select(
        "invoice_item_id", "company_id", "branch_id", "customer_id", "invoice_no",
        "invoice_date", "month", "item_code",
        F.when(F.col("uom") == "PCS", F.col("qty")).otherwise(F.lit(0))
        .cast("decimal(18,3)").alias("qty_pcs"),
        F.col("kgs").alias("qty_kgs"),
        "amount",
    )


def _bulk_kgs() -> F.Column:
    return F.sum(F.when(F.col("segment1") == SEGMENT_BULK, F.col("kgs")).otherwise(F.lit(0)))


def _cylinder_pcs() -> F.Column:
    return F.sum(F.when(F.col("segment1").isin(*CYLINDER_SEGMENTS), F.col("qty"))
                 .otherwise(F.lit(0)))


def monthly_volumes(mart: DataFrame) -> DataFrame:
    """Bulk kg and cylinder pieces per tenant and month, plus one all-tenant
    row per month carrying bulk kg only (an unscoped request matches no
    cylinders). The all-tenant rows are summed from the tenant rows."""
    per_tenant = mart.groupBy("company_id", "branch_id", "month").agg(
        _bulk_kgs().alias("bulk_kgs"), _cylinder_pcs().alias("cylinder_pcs"))
    per_tenant = per_tenant.select(
        "company_id", "branch_id", "month",
        F.col("bulk_kgs").cast("decimal(38,6)").alias("bulk_kgs"),
        F.col("cylinder_pcs").cast("decimal(28,3)").alias("cylinder_pcs"))
    all_tenants = per_tenant.groupBy("month").agg(
        F.sum("bulk_kgs").cast("decimal(38,6)").alias("bulk_kgs"))
    all_rows = all_tenants.select(
        F.lit(None).cast("bigint").alias("company_id"),
        F.lit(None).cast("string").alias("branch_id"),
        "month", "bulk_kgs",
        F.lit(None).cast("decimal(28,3)").alias("cylinder_pcs"))
    return per_tenant.unionByName(all_rows)


def fiscal_ytd_volumes(mart: DataFrame, tenants: DataFrame, fy_end: _dt.date,
                       run_date: _dt.date, cutover: _dt.date) -> DataFrame:
    """Bulk kg and cylinder pieces per tenant from the start of the fiscal
    year ending ``fy_end`` through the end of the month before ``run_date``.

    Every tenant of ``tenants`` or of the mart appears, with 0 when it sold
    nothing; a fiscal year ending before ``cutover`` reports 0 throughout.
    """
    fy_start = _dt.date(fy_end.year - 1, 7, 1)
    range_end = _dt.date(run_date.year, run_date.month, 1) - _dt.timedelta(days=1)
    in_range = mart.filter((F.to_date("invoice_date") >= date_lit(fy_start))
                           & (F.to_date("invoice_date") <= date_lit(range_end)))
    if fy_end < cutover:
        in_range = in_range.limit(0)
    sums = in_range.groupBy("company_id", "branch_id").agg(
        _bulk_kgs().alias("bulk_kgs"), _cylinder_pcs().alias("cylinder_pcs"))
    keys = (tenants.select("company_id", "branch_id")
            .unionByName(mart.select("company_id", "branch_id")).distinct())
    return keys.join(sums, ["company_id", "branch_id"], "left").select(
        "company_id", "branch_id",
        F.coalesce(F.col("bulk_kgs"), F.lit(0)).cast("decimal(38,6)").alias("bulk_kgs"),
        F.coalesce(F.col("cylinder_pcs"), F.lit(0)).cast("decimal(28,3)").alias("cylinder_pcs"))


def product_line_metrics(mart: DataFrame) -> DataFrame:
    """Pieces, kg, revenue and revenue per tonne per tenant, month and
    product-line report level ('101' bulk, '102.x' cylinder sizes).

    tonnes = kg / 1000 rounded to a whole number; revenue per tonne is 0 when
    that rounds to 0.
    """
    rows = mart.filter(F.col("report_level").isNotNull())
    agg = rows.groupBy("company_id", "branch_id", "month", "report_level").agg(
        F.sum(F.when(F.col("report_level") == "101", F.lit(0)).otherwise(F.col("qty")))
        .alias("pcs"),
        F.sum("kgs").alias("kgs"),
        F.sum("amount").alias("revenue"))
    tonnes = F.round(F.col("kgs").cast("decimal(29,6)") / F.lit(1000).cast("decimal(4,0)"), 0)
    rpt = F.when(tonnes == 0, F.lit(0)).otherwise(
        F.round(F.try_divide(F.col("revenue").cast("decimal(24,4)"),
                             tonnes.cast("decimal(24,0)")), 4))
    return agg.select(
        "company_id", "branch_id", "month", "report_level",
        F.col("pcs").cast("decimal(28,3)").alias("pcs"),
        F.col("kgs").cast("decimal(38,6)").alias("kgs"),
        F.col("revenue").cast("decimal(28,4)").alias("revenue"),
        rpt.cast("decimal(38,4)").alias("revenue_per_tonne"))


def distributor_monthly_revenue(invoice_lines: DataFrame) -> DataFrame:
    """Posted quantity, net amount, VAT, deposits and invoice count per
    distributor and month."""
    posted = invoice_lines.filter(F.col("invoice_status") == "POSTED")
    return (posted.withColumn("month", month_start("invoice_date"))
            .groupBy("customer_id", "month")
            .agg(F.sum("qty").cast("decimal(28,3)").alias("qty"),
                 F.sum("amount").cast("decimal(28,4)").alias("amount"),
                 F.sum("st_amount").cast("decimal(28,4)").alias("st_amount"),
                 F.sum("security_amount").cast("decimal(28,4)").alias("security_amount"),
                 F.countDistinct("sales_invoice_id").alias("invoices")))


def active_distributor_counts(invoice_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct invoiced distributors per tenant and month.

    HyperLogLog++ sketches merge across partitions, so the count needs no
    shuffle of distinct customer ids; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    posted = invoice_lines.filter(F.col("invoice_status") == "POSTED")
    return (posted.withColumn("month", month_start("invoice_date"))
            .groupBy("company_id", "branch_id", "month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("distributors")))


def production_rows(ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Finished production of cylinders, refills and bulk gas, a row per ledger movement."""
    made = items.filter(F.col("segment1").isin(*CYLINDER_SEGMENTS, SEGMENT_BULK)).select(
        "item_id", "item_code", "uom", "kg_per_unit")
    day, none = F.to_date("moved_at"), F.lit(0)
    return ledger.filter("doc_type = 'WIP' and qty > 0").join(F.broadcast(made), "item_id").select(
        "movement_id", "company_id", "branch_id", "location_id", F.col("doc_id").alias("refill_no"),
        day.alias("production_date"), month_start(day).alias("month"), "item_id", "item_code",
        F.when(F.col("uom") == "PCS", F.col("qty")).otherwise(none).cast("decimal(18,3)")
        .alias("qty_pcs"),
        F.coalesce(F.col("qty") * F.col("kg_per_unit"), none).cast(KGS).alias("qty_kgs"))


def refill_forecast(mart: DataFrame, cutoff: _dt.date, months: int = 3) -> DataFrame:
    """Expected refills per tenant and item for each month from ``cutoff`` on.

    The forecast is the mean monthly demand of the twelve months before the
    cutoff; months without sales count as 0. Later sales are never read.
    """
    start = F.add_months(date_lit(cutoff), -12)
    past = mart.filter((F.col("segment1") == SEGMENT_REFILL)
                       & (F.to_date("invoice_date") >= start)
                       & (F.to_date("invoice_date") < date_lit(cutoff)))
    mean = past.groupBy("company_id", "branch_id", "item_id").agg(
        F.greatest(F.sum("qty") / 12, F.lit(0)).cast("double").alias("forecast"))
    ahead = F.array(*[F.add_months(date_lit(cutoff), i) for i in range(months)])
    return mean.select("company_id", "branch_id", "item_id", F.explode(ahead).alias("month"),
                       F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
