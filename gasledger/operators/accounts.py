"""Exchange rates, the chart of accounts, trial balances and profit reports."""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasledger.functions import date_lit, month_grid
from gasledger.operators.vouchers import MONEY
from gasledger.sources import TENANT

LEVELS = 5


def with_rate(rows: DataFrame, rates: DataFrame, currency: str, day: str | Column, out: str) -> DataFrame:
    """Add ``out``, the newest rate of the row's currency on or before its day.

    ``rates`` has ``currency``, ``rate_date``, ``rate`` and ``rate_id``; the highest
    id counts on a day with several. NULL where no rate is that old.

    Only the different days of each currency are put in order, and a currency has
    no more of them than the calendar, however many rows use it.
    """
    keyed = rows.withColumn("_day", F.to_date(day))
    known = (rates.filter("rate is not null and rate_date is not null")
             .groupBy(F.col("currency").alias("_currency"), F.col("rate_date").alias("_day"))
             .agg(F.max_by("rate", "rate_id").alias("_rate")))
    asked = keyed.select(F.col(currency).alias("_currency"), "_day").dropna().distinct()
    order = Window.partitionBy("_currency").orderBy("_day")
    found = (known.join(asked.withColumn("_asked", F.lit(True)), ["_currency", "_day"], "full")
             .withColumn(out, F.last("_rate", ignorenulls=True).over(order))
             .filter("_asked").select("_currency", "_day", out))
    joined = keyed.drop(out).withColumn("_currency", F.col(currency)).join(found, ["_currency", "_day"], "left")
    return joined.drop("_currency", "_day")


def with_rates(rows: DataFrame, rates: DataFrame, currency: str, days: dict[str, str]) -> DataFrame:
    """Add a rate for each of several days of a row: ``days`` names the new column
    and the day it holds for, such as when it was ordered, received or invoiced."""
    for out, day in days.items():
        rows = with_rate(rows, rates, currency, day, out)
    return rows


def account_paths(accounts: DataFrame) -> DataFrame:
    """Code and description of every account's ancestors, a pair per level.

    ``accounts`` has ``code``, ``description``, ``level`` (1 to 5) and
    ``parent_code``. An account that skips a level repeats its ancestor above
    there, and levels below its own repeat the account itself. ``fault`` tells why
    a chain does not reach level 1: a parent that is missing or not above its
    child, which also covers cycles. Such accounts have the levels that were found.

    The chart is master data, so each step up joins two small tables.
    """
    level = F.col("level")
    # One row per code: the parent that is looked up must be one account.
    chart = accounts.groupBy("code").agg(F.min(F.struct("level", "description", "parent_code")).alias("a"))
    step = chart.select("code", "a.*").select(
        "code", level, F.col("parent_code").alias("_up"), level.alias("_level"),
        F.array(F.struct(level, "code", "description")).alias("_chain"),
        F.when(level.between(1, LEVELS), F.lit(None)).otherwise(F.lit("level outside the chart"))
        .cast("string").alias("fault"))
    parents = chart.select(F.col("code").alias("_code"), F.col("a.level").alias("_above"),
                           F.col("a.description").alias("_text"), F.col("a.parent_code").alias("_next"))
    for _ in range(LEVELS - 1):
        climbs = F.col("fault").isNull() & (F.col("_level") > 1)
        fits = F.col("_above").isNotNull() & (F.col("_above") < F.col("_level")) & (F.col("_above") >= 1)
        step = (step.join(parents, F.col("_up") == F.col("_code"), "left")
                .select("code", "level",
                        F.when(climbs & fits, F.col("_next")).otherwise(F.col("_up")).alias("_up"),
                        F.when(climbs & fits, F.col("_above")).otherwise(F.col("_level")).alias("_level"),
                        F.when(climbs & fits, F.concat("_chain", F.array(F.struct(
                            F.col("_above").alias("level"), F.col("_code").alias("code"),
                            F.col("_text").alias("description"))))).otherwise(F.col("_chain")).alias("_chain"),
                        F.when(climbs & F.col("_code").isNull(), "parent is missing")
                        .when(climbs & ~fits, "parent is not above its child")
                        .otherwise(F.col("fault")).alias("fault")))

    def ancestor(at: int) -> Column:
        # The chain runs upwards, so the first entry at or above the level is the nearest.
        return F.get(F.filter("_chain", lambda a: a["level"] <= at), F.lit(0))

    return step.select("code", "level", *[
        ancestor(at)[part].alias(f"level_{at}_{part}") for at in range(1, LEVELS + 1)
        for part in ("code", "description")], "fault")


def trial_balance(legs: DataFrame, levels: list[str], first: _dt.date, last: _dt.date) -> DataFrame:
    """Debits, credits and running balance per tenant, account path and month.

    ``legs`` has the tenant, a column for each of ``levels`` from the account
    downwards, ``month``, ``debit`` and ``credit``. Every path that a leg between
    the months ``first`` and ``last`` reaches has a row for each month. ``path`` joins
    the levels by ``/``; ``account_level`` is how many there are.

    Legs are summed once at the lowest level and month. Grouping sets over those
    sums give all levels in one pass, so each level adds up to the one above.
    """
    month = F.col("month")
    sums = [F.sum(side).cast(MONEY).alias(side) for side in ("debit", "credit")]
    lowest = (legs.filter(month.between(date_lit(first), date_lit(last)))
              .groupBy(*TENANT, *levels, "month").agg(*sums))
    named = lowest.select(*TENANT, *[F.coalesce(c, F.lit("none")).alias(c) for c in levels],
                          "month", "debit", "credit")
    sets = [[*TENANT, *levels[:n], "month"] for n in range(1, len(levels) + 1)]
    every = named.groupingSets(sets, *TENANT, *levels, "month").agg(*sums)
    path = every.select(*TENANT, F.concat_ws("/", *levels).alias("path"),
                        sum(F.col(c).isNotNull().cast("int") for c in levels).alias("account_level"),
                        "month", "debit", "credit")
    # No more entries than months; a month without legs takes the balance before it.
    whole = path.groupBy(*TENANT, "path", "account_level").agg(
        F.collect_list(F.struct("month", "debit", "credit")).alias("_months"))

    def total(entries: Column, side: str) -> Column:
        return F.aggregate(entries, F.lit(0).cast(MONEY), lambda t, e: (t + e[side]).cast(MONEY))

    rows = whole.withColumn("month", F.explode(month_grid(first, last)))
    this = F.filter("_months", lambda e: e["month"] == F.col("month"))
    so_far = F.filter("_months", lambda e: e["month"] <= F.col("month"))
    return rows.select(*TENANT, "path", "month", "account_level", total(this, "debit").alias("debit"),
                       total(this, "credit").alias("credit"),
                       (total(so_far, "debit") - total(so_far, "credit")).cast(MONEY).alias("balance"))


class Line(NamedTuple):
    """A report line: the accounts and earlier lines it adds (or, with ``-``, takes away)."""

    number: int
    title: str
    adds: tuple[str | int, ...]


PROFIT_LAYOUT = [
    Line(10, "Sales", ("-REVENUE",)),
    Line(20, "Cost of sales", ("COST_OF_SALES",)),
    Line(30, "Gross profit", (10, -20)),
    Line(40, "Stock adjustments", ("STOCK_ADJUSTMENTS",)),
    Line(45, "Running costs", ("EXPENSES", "PURCHASE_EXPENSES", "BANK_CHARGES")),
    Line(50, "Profit before interest, depreciation and tax", (30, -40, -45)),
    Line(60, "Interest", ("INTEREST",)),
    Line(70, "Profit before depreciation and tax", (50, -60)),
    Line(80, "Depreciation", ("DEPRECIATION",)),
    Line(90, "Profit before tax", (70, -80)),
    Line(100, "Income tax", ("INCOME_TAX",)),
    Line(110, "Profit after tax", (90, -100)),
]


def account_factors(layout: list[Line]) -> list[tuple[int, str, str | None, int]]:
    """(line, title, account, factor): each line in terms of accounts alone.

    A line without accounts has one entry with account NULL. Raises if a line
    builds on one that does not stand before it.
    """
    of: dict[int, dict[str, int]] = {}
    for line in layout:
        made: dict[str, int] = {}
        for term in line.adds:
            if isinstance(term, int):
                if abs(term) not in of:
                    raise ValueError(f"line {line.number} builds on line {abs(term)}, which is not before it")
                parts, sign = of[abs(term)], 1 if term > 0 else -1
            else:
                parts, sign = {term.lstrip("-"): 1}, -1 if term.startswith("-") else 1
            for account, factor in parts.items():
                made[account] = made.get(account, 0) + sign * factor
        if line.number in of:
            raise ValueError(f"line {line.number} is there twice")
        of[line.number] = made
    return [(line.number, line.title, account, factor) for line in layout
            for account, factor in (of[line.number] or {None: 0}).items()]


def report_lines(balances: DataFrame, layout: list[Line], first: _dt.date, last: _dt.date) -> DataFrame:
    """``amount`` of each report line per tenant and month, and ``prior_amount`` a year before.

    ``balances`` has the tenant, ``account``, ``month`` and ``balance``, the month's
    debits less credits; it must reach a year back. Every tenant has all lines
    and months from ``first`` to ``last``.
    """
    factors = balances.sparkSession.createDataFrame(
        account_factors(layout), "line int, title string, account string, factor int")
    monthly = balances.groupBy(*TENANT, "account", "month").agg(F.sum("balance").cast(MONEY).alias("balance"))
    # A prior year's amount is also an amount of the month a year later.
    both = monthly.select(*TENANT, "account", F.explode(F.array(
        F.struct("month", F.col("balance").alias("amount"), F.lit(0).cast(MONEY).alias("prior_amount")),
        F.struct(F.to_date(F.add_months("month", 12)).alias("month"), F.lit(0).cast(MONEY).alias("amount"),
                 F.col("balance").alias("prior_amount")))).alias("m")).select(*TENANT, "account", "m.*")
    sums = [F.coalesce(F.sum(F.col(c) * F.col("factor")), F.lit(0)).cast(MONEY).alias(c)
            for c in ("amount", "prior_amount")]
    found = (both.filter(F.col("month").between(date_lit(first), date_lit(last)))
             .join(F.broadcast(factors), "account").groupBy(*TENANT, "line", "month").agg(*sums))
    # Tenants, lines and months are few, whatever the number of postings.
    titles = F.array(*[F.struct(F.lit(line.number).alias("line"), F.lit(line.title).alias("title"))
                       for line in layout])
    grid = (monthly.select(*TENANT).distinct().withColumn("_l", F.explode(titles))
            .select(*TENANT, "_l.*", F.explode(month_grid(first, last)).alias("month")))
    zero = F.lit(0).cast(MONEY)
    return grid.join(found, [*TENANT, "line", "month"], "left").select(
        *TENANT, "month", "line", "title", F.coalesce("amount", zero).alias("amount"),
        F.coalesce("prior_amount", zero).alias("prior_amount"))
