"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c: str | Column) -> Column:
    """NULL read as 0, keeping the column's type."""
    return F.coalesce(col_or(c), F.lit(0))


def ratio(num: str | Column, den: str | Column, scale: int, out_type: str) -> Column:
    """num / den rounded half away from zero to ``scale`` places.

    NULL on a zero or NULL denominator or a NULL numerator. Both sides are
    narrowed to ``decimal(20,4)`` if they fit: Spark then keeps 18 fractional
    digits in the quotient, so the final HALF_UP round (half away from zero for
    decimals) is exact except for quotients within 1e-18 of a rounding edge.
    Larger numbers keep 10 fractional digits.
    """
    def quotient(n_type: str, d_type: str) -> Column:
        d = F.nullif(col_or(den).try_cast(d_type), F.lit(0))
        return F.round(F.try_divide(col_or(num).try_cast(n_type), d), scale).cast(out_type)

    return F.coalesce(quotient("decimal(20,4)", "decimal(20,4)"),
                      quotient("decimal(28,4)", "decimal(28,4)"))


def round_half_away(c: str | Column, scale: int) -> Column:
    """Round half away from zero (Spark's HALF_UP on decimals)."""
    return F.round(col_or(c), scale)


def day_of(c: str | Column) -> Column:
    """Calendar date of a stamp."""
    return F.to_date(col_or(c))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or stamp."""
    return F.trunc(F.to_date(col_or(c)), "month")


def fiscal_year(d: str | Column) -> Column:
    """Fiscal years run 1 July to 30 June and are named by their ending year."""
    d = F.to_date(col_or(d))
    return (F.year(d) + F.when(F.month(d) >= 7, 1).otherwise(0)).cast("int")


def fiscal_year_start(d: str | Column) -> Column:
    return F.make_date(fiscal_year(d) - 1, F.lit(7), F.lit(1))


def fiscal_year_end(d: str | Column) -> Column:
    return F.make_date(fiscal_year(d), F.lit(6), F.lit(30))


def date_lit(value: str | _dt.date) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def month_grid(start: str | _dt.date, end: str | _dt.date) -> Column:
    """Array of month starts from ``start``'s month to ``end``'s month inclusive.

    Spark's ``sequence`` counts down for a reversed range; callers validate
    their ranges first, so a reversed range here yields an empty array.
    """
    s = F.trunc(date_lit(start), "month")
    e = F.trunc(date_lit(end), "month")
    return F.when(s <= e, F.sequence(s, e, F.expr("interval 1 month"))).otherwise(F.array())


def day_grid(start: Column, end: Column) -> Column:
    """Array of days from start to end inclusive; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>"))


# Distributor tier bands on a refill score (percent of target).
TIER_BANDS = [(90, "Platinum"), (75, "Gold"), (50, "Silver"), (25, "Bronze")]
TIER_FLOOR = "Non Performer"


def tier_of(score: str | Column) -> Column:
    s = col_or(score)
    expr = F.when(s.isNull(), F.lit(None).cast("string"))
    for edge, name in TIER_BANDS:
        expr = expr.when(s >= edge, F.lit(name))
    return expr.otherwise(F.lit(TIER_FLOOR))
