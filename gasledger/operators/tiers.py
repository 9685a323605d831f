"""Distributor tiers: installed base, refill target and actual, monthly score
and tier, quarterly tier periods and the daily tier rows of a closed period.

The installed base of a distributor at a month end is the number of package
cylinders it has bought (uncancelled invoices at its own tenant) minus the
empty cylinders it has returned for those packages. The refill target is a
fixed share of that base; the score compares the month's refills with it.

Everything is computed once for all distributors and months: invoices are
aggregated to (customer, month), a month grid is generated per distributor,
and running sums over the grid (at most one row per month of a distributor)
give the month-end totals.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasledger.functions import date_lit, day_grid, month_grid, month_start, tier_of
from gasledger.operators.marts import SEGMENT_PACKAGE, SEGMENT_REFILL

# Refills expected per installed package cylinder and month: one per 4.5.
REFILL_DIVISOR = 4.5


def monthly_scores(invoice_lines: DataFrame, items: DataFrame, returns: DataFrame,
                   distributors: DataFrame, first_month: _dt.date,
                   last_month: _dt.date) -> DataFrame:
    """base, target, actual, score and tier per distributor and month.

    * base at month end = packages invoiced by then minus return lines
      received by then (any tenant) of empty cylinders paired with a package
      the distributor had bought by then; NULL before its first package.
    * target = floor(base / 4.5); actual = refills invoiced in the month.
    * score = actual / target x 100; a zero target scores 0 with no tier;
      a NULL actual or target gives NULL for both.
    """
    grid_start = date_lit(first_month)
    home = distributors.select("customer_id", "company_id", "branch_id")
    attrs = items.select("item_id", "segment1", "transfer_item_id")
    own = (invoice_lines.filter(F.col("invoice_status") != "CANCELED")
           .join(home, ["customer_id", "company_id", "branch_id"], "left_semi")
           .join(F.broadcast(attrs), "item_id", "inner")
           .filter(F.col("segment1").isin(SEGMENT_PACKAGE, SEGMENT_REFILL))
           .withColumn("m", month_start("invoice_date")))

    packages = own.filter(F.col("segment1") == SEGMENT_PACKAGE)
    # Purchases before the grid count toward the first month's base.
    pkg_month = (packages.withColumn("m", F.greatest(F.col("m"), grid_start))
                 .groupBy("customer_id", "m").agg(F.sum("qty").alias("pkg_qty")))
    # First month each distributor bought a package paired with an empty item.
    first_buy = (packages.filter(F.col("transfer_item_id").isNotNull())
                 .groupBy("customer_id", F.col("transfer_item_id").alias("item_id"))
                 .agg(F.min("m").alias("first_m")))
    ret = (returns.select(F.col("vendor_id").alias("customer_id"), "item_id",
                          month_start("received_at").alias("rm"), "received_qty")
           .join(first_buy, ["customer_id", "item_id"], "inner")
           .withColumn("m", F.greatest(F.col("rm"), F.col("first_m"), grid_start))
           .groupBy("customer_id", "m").agg(F.sum("received_qty").alias("ret_qty")))
    refills = (own.filter(F.col("segment1") == SEGMENT_REFILL)
               .groupBy("customer_id", "m").agg(F.sum("qty").alias("actual")))

    grid = home.select("customer_id", F.explode(month_grid(first_month, last_month)).alias("m"))
    w = (Window.partitionBy("customer_id").orderBy("m")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (grid.join(pkg_month, ["customer_id", "m"], "left")
              .join(ret, ["customer_id", "m"], "left")
              .join(refills, ["customer_id", "m"], "left")
              .withColumn("pkg_cum", F.sum("pkg_qty").over(w))
              .withColumn("ret_cum", F.sum("ret_qty").over(w)))
    base = F.when(F.col("pkg_cum").isNotNull(),
                  F.col("pkg_cum") - F.coalesce(F.col("ret_cum"), F.lit(0)))
    scored = filled.select(
        "customer_id", F.col("m").alias("month"),
        base.cast("decimal(28,3)").alias("base"), "actual")
    target = F.floor(F.col("base") / F.lit(Decimal(str(REFILL_DIVISOR)))).cast("bigint")
    scored = scored.withColumn("target", target)
    score = (F.when(F.col("actual").isNull() | F.col("target").isNull(), F.lit(None))
             .when(F.col("target") == 0, F.lit(0.0))
             .otherwise(F.col("actual").cast("double") / F.col("target").cast("double")
                        * F.lit(100.0)))
    scored = scored.withColumn("score", score.cast("double"))
    tier = F.when(F.col("target") == 0, F.lit(None).cast("string")).otherwise(
        tier_of("score"))
    return scored.select("customer_id", "month", "base", "target",
                         F.col("actual").cast("decimal(28,3)").alias("actual"), "score",
                         tier.alias("tier"))


def fiscal_quarter(fiscal_year: int, quarter: int) -> tuple[_dt.date, _dt.date]:
    """Start and end of a quarter of a July-June fiscal year named by its
    ending year (quarter 1 is July-September)."""
    first = (fiscal_year - 1) * 12 + 6 + 3 * (quarter - 1)   # months since year 0
    after = first + 3

    def month_date(index: int) -> _dt.date:
        return _dt.date(index // 12, index % 12 + 1, 1)

    return month_date(first), month_date(after) - _dt.timedelta(days=1)


def fiscal_quarters(years: DataFrame) -> DataFrame:
    """Quarter periods (fiscal_year, quarter, start_date, end_date) for a
    DataFrame of ``fiscal_year`` values."""
    q = years.select("fiscal_year", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("quarter"))
    start = F.add_months(F.make_date(F.col("fiscal_year") - 1, F.lit(7), F.lit(1)),
                         (F.col("quarter") - 1) * 3)
    return q.select("fiscal_year", "quarter", start.alias("start_date"),
                    F.last_day(F.add_months(start, 2)).alias("end_date"))


def period_tiers(scores: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Mean monthly score over every month of [start, end] (a missing or NULL
    score counts 0, no cap) and the tier of that mean, per distributor."""
    months = scores.filter((F.col("month") >= F.trunc(date_lit(start), "month"))
                           & (F.col("month") <= F.trunc(date_lit(end), "month")))
    n_months = (end.year - start.year) * 12 + end.month - start.month + 1
    mean = months.groupBy("customer_id").agg(
        (F.sum(F.coalesce(F.col("score"), F.lit(0.0))) / F.lit(float(n_months)))
        .alias("period_score"))
    return mean.withColumn("tier", tier_of("period_score"))


def close_tier_period(distributors: DataFrame, scores: DataFrame, start: _dt.date,
                      end: _dt.date, customer_types=(1, 2, 3)) -> DataFrame:
    """The tier of each eligible distributor written on every day of the period."""
    eligible = distributors.filter(F.col("customer_type").isin(*customer_types)).select(
        "customer_id", "company_id", "branch_id")
    tiers = period_tiers(scores, start, end)
    days = eligible.join(tiers, "customer_id", "left").select(
        "customer_id", "company_id", "branch_id",
        F.explode(day_grid(date_lit(start), date_lit(end))).alias("day"),
        F.coalesce(F.col("period_score"), F.lit(0.0)).alias("period_score"),
        F.coalesce(F.col("tier"), tier_of(F.lit(0.0))).alias("tier"))
    return days


def roll_periods(periods: DataFrame, closed_start: _dt.date, next_start: _dt.date,
                 next_end: _dt.date, next_fiscal_year: int) -> DataFrame:
    """Deactivate the closed period and append the next quarter as active."""
    closed = periods.withColumn(
        "is_active", F.when(F.col("start_date") == date_lit(closed_start), F.lit("N"))
        .otherwise(F.col("is_active")))
    nxt = periods.sparkSession.createDataFrame(
        [(next_start, next_end, next_fiscal_year, "Y")],
        "start_date date, end_date date, fiscal_year int, is_active string")
    return closed.unionByName(nxt.join(closed.select("start_date"), "start_date", "left_anti"),
                              allowMissingColumns=True)
