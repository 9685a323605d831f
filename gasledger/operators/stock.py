"""Stock ledger operators: valuation, moving-average balances, seeding,
reconciliation, attribute lookups, production transfers and daily positions.

All operators take the cleaned ledger (see ``gasledger.sources.ledger``): one
row per movement_id with store 0 standing in for a missing location. The stock
key ``K`` is (company_id, branch_id, location_id, item_id).

Scale notes. A single key may carry a large share of all movements (one refill
item carries about a tenth of the ledger), so nothing here sorts or windows a
whole key in one task: per-key results come from aggregations, which combine
partially before the shuffle, and per-key positions are found with one more
aggregate plus a join that adaptive execution can split when a key is skewed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasledger.functions import date_lit, day_grid, ratio
from gasledger.sources.schemas import STOCK_KEY as K
from gasledger.sources.tables import latest_balances

QTY_SUM = "decimal(28,3)"
AMT_SUM = "decimal(28,4)"
RATE = "decimal(28,10)"
# What a movement changes a balance by, and the order in which movements apply.
APPLIED = ["movement_id", "posted_at", "qty", "amount"]


def stock_valuation(ledger: DataFrame) -> DataFrame:
    """Stock, value and average rate per stock key from the whole ledger.

    rate = amount / stock rounded to 4 places; NULL when the stock is 0 or a
    sum is NULL. Keys without ledger rows are absent (unknown, not zero).
    """
    sums = ledger.groupBy(*K).agg(F.sum("qty").alias("stock"), F.sum("amount").alias("amount"))
    return sums.select(
        *K,
        F.col("stock").cast(QTY_SUM).alias("stock"),
        F.col("amount").cast(AMT_SUM).alias("amount"),
        ratio("amount", "stock", 4, "decimal(18,4)").alias("rate"),
    )


def reject_reason() -> Column:
    """Why a movement cannot be applied, NULL if it can."""
    return (F.when(F.col("qty").isNull(), F.lit("qty is NULL"))
            .when(F.col("amount").isNull(), F.lit("amount is NULL")))


def details_of_rejects_only(movements: DataFrame) -> DataFrame:
    """Empty the columns that balances do not follow from, except in rejected movements."""
    details = [c for c in movements.columns if c not in (*K, *APPLIED)]
    return movements.withColumns(
        {c: F.when(reject_reason().isNotNull(), F.col(c)) for c in details})


def split_rejects(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Movements that can be applied, and the rejected ones with a reason."""
    tagged = ledger.withColumn("reject_reason", reject_reason())
    good = tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    bad = tagged.filter(F.col("reject_reason").isNotNull())
    return good, bad


def apply_movements(balances: DataFrame, movements: DataFrame) -> DataFrame:
    """Advance moving-average balances by a set of movements.

    Per key, movements apply in (posted_at, movement_id) order. Stock and
    amount accumulate; a movement with qty >= 0 resets the rate to the new
    amount / new stock (NULL at zero stock) and an issue keeps the rate. A key
    with no opening balance starts from its first movement with rate =
    amount / qty whatever the sign. Rates are rounded to 10 places.

    Because the rate only changes on receipts, the final rate is fixed by the
    totals up to the last receipt of each key. Those totals are found without
    ordering a whole key in one task: one aggregate finds the position of the
    last receipt, and a second conditional aggregate sums up to it.

    ``movements`` must already be free of NULL qty and amount
    (see ``split_rejects``).
    """
    pos = F.struct(F.col("posted_at"), F.col("movement_id"))
    last_in = movements.groupBy(*K).agg(
        F.max(F.when(F.col("qty") >= 0, pos)).alias("last_in"))
    joined = movements.join(last_in, K, "inner")
    upto = pos <= F.col("last_in")
    moved = joined.groupBy(*K).agg(
        F.sum("qty").alias("tq"),
        F.sum("amount").alias("ta"),
        F.sum(F.when(upto, F.col("qty"))).alias("uq"),
        F.sum(F.when(upto, F.col("amount"))).alias("ua"),
        F.first("last_in").alias("last_in"),
        F.min_by(F.struct("qty", "amount"), pos).alias("first"),
    )
    opening = latest_balances(balances).select(
        *K, "cur_stock", "cur_avg_rate", "cur_amount", F.lit(True).alias("has_open"))
    both = opening.join(moved, K, "full_outer")

    has_open = F.coalesce(F.col("has_open"), F.lit(False))
    base_stock = F.when(has_open, F.col("cur_stock")).otherwise(F.lit(0))
    base_amount = F.when(has_open, F.col("cur_amount")).otherwise(F.lit(0))
    new_stock = F.when(F.col("tq").isNull(), F.col("cur_stock")).otherwise(
        base_stock + F.col("tq"))
    new_amount = F.when(F.col("ta").isNull(), F.col("cur_amount")).otherwise(
        base_amount + F.col("ta"))
    receipt_rate = ratio(base_amount + F.col("ua"), base_stock + F.col("uq"), 10, RATE)
    first_rate = ratio(F.col("first.amount"), F.col("first.qty"), 10, RATE)
    rate = (F.when(F.col("last_in").isNotNull(), receipt_rate)
            .when(has_open, F.col("cur_avg_rate").cast(RATE))
            .otherwise(first_rate))
    return both.select(
        *K,
        new_stock.cast("decimal(18,3)").alias("cur_stock"),
        rate.alias("cur_avg_rate"),
        new_amount.cast("decimal(18,4)").alias("cur_amount"),
    )


def seed_balances(balances: DataFrame, stores: DataFrame, items: DataFrame) -> DataFrame:
    """Zero balance rows for every active store x active item with no balance.

    The pairs are the product of two bounded dimension tables (stores and the
    item master), which is the definition of the grid being seeded; the item
    side is broadcast. Existing keys are removed with an anti join.
    """
    active_stores = stores.filter(F.col("is_active") == "Y").select(
        "company_id", "branch_id", "location_id")
    active_items = items.filter(F.col("is_active") == "Y").select("item_id")
    grid = active_stores.join(F.broadcast(active_items), how="cross")
    existing = balances.select(*K).filter(F.col("location_id").isNotNull())
    missing = grid.join(existing, K, "left_anti")
    return missing.select(
        *K,
        F.lit(0).cast("decimal(18,3)").alias("cur_stock"),
        F.lit(0).cast(RATE).alias("cur_avg_rate"),
        F.lit(0).cast("decimal(18,4)").alias("cur_amount"),
    )


def reconcile_stock(balances: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rebuild cached balances from the ledger and flag drift.

    Key in both: ledger values ('UPDATED'). Ledger only: inserted
    ('INSERTED'). Balance only with non-zero stock: stock and amount zeroed,
    rate kept ('ZEROED'). Balance only with zero stock: 'UNCHANGED'.
    ``drifted`` marks balances with non-zero stock that differ from the
    ledger or have no ledger rows.
    """
    valued = stock_valuation(ledger).withColumn("in_ledger", F.lit(True))
    cached = latest_balances(balances).select(
        *K, "cur_stock", "cur_avg_rate", "cur_amount", F.lit(True).alias("in_cache"))
    both = cached.join(valued, K, "full_outer")
    in_ledger = F.coalesce(F.col("in_ledger"), F.lit(False))
    in_cache = F.coalesce(F.col("in_cache"), F.lit(False))
    zero_q = F.lit(0).cast(QTY_SUM)
    zero_a = F.lit(0).cast(AMT_SUM)
    action = (F.when(in_cache & in_ledger, F.lit("UPDATED"))
              .when(in_ledger, F.lit("INSERTED"))
              .when(F.col("cur_stock") != 0, F.lit("ZEROED"))
              .otherwise(F.lit("UNCHANGED")))
    stock = (F.when(in_ledger, F.col("stock"))
             .when(F.col("cur_stock") != 0, zero_q)
             .otherwise(F.col("cur_stock").cast(QTY_SUM)))
    amount = (F.when(in_ledger, F.col("amount"))
              .when(F.col("cur_stock") != 0, zero_a)
              .otherwise(F.col("cur_amount").cast(AMT_SUM)))
    rate = F.when(in_ledger, F.col("rate").cast(RATE)).otherwise(F.col("cur_avg_rate"))
    drifted = (in_cache & (F.col("cur_stock") != 0)
               & (~in_ledger | ~F.col("cur_stock").eqNullSafe(F.col("stock"))))
    return both.select(
        *K,
        stock.cast(QTY_SUM).alias("cur_stock"),
        rate.cast(RATE).alias("cur_avg_rate"),
        amount.cast(AMT_SUM).alias("cur_amount"),
        action.alias("action"),
        drifted.alias("drifted"),
    )


def stock_drift(balances: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keys whose non-zero cached stock differs from the ledger."""
    return reconcile_stock(balances, ledger).filter(F.col("drifted")).select(*K)


def with_stock_attributes(rows: DataFrame, balances: DataFrame, items: DataFrame) -> DataFrame:
    """Attach cached stock and rate by stock key, and the item's WIP flag and
    paired empty-cylinder item. Misses stay NULL."""
    cached = latest_balances(balances).select(
        *K, F.col("cur_stock").alias("cached_stock"), F.col("cur_avg_rate").alias("cached_rate"))
    item_attrs = items.select("item_id", "wip_item", "transfer_item_id")
    return (rows.join(cached, K, "left")
            .join(F.broadcast(item_attrs), "item_id", "left"))


def wip_movements(issues: DataFrame, stores: DataFrame) -> DataFrame:
    """Incoming movements at each issuing store's transfer location.

    qty = -issued qty; amount = qty x round(issue amount / issued qty, 4),
    rounded to 4 places. A store that is unknown or has no transfer location
    sends to location 0. No matching outflow is produced.
    """
    targets = stores.select("location_id", "transfer_location_id")
    qty = (-F.col("qty")).cast("decimal(18,3)")
    issue_rate = ratio("amount", "qty", 4, "decimal(18,4)")
    return (issues.join(F.broadcast(targets), "location_id", "left")
            .select(
                "movement_id", "company_id", "branch_id",
                F.coalesce(F.col("transfer_location_id"), F.lit(0)).cast("bigint")
                .alias("location_id"),
                "item_id",
                qty.alias("qty"),
                F.round(qty * issue_rate, 4).cast("decimal(18,4)").alias("amount"),
            ))


def daily_positions(ledger: DataFrame, end: str | _dt.date) -> DataFrame:
    """End-of-day stock and value per key and day, first movement day to ``end``.

    Movements are aggregated to (key, day) first, so the running sums are
    windows over at most one row per calendar day of a key. Each of these rows
    then stands for the days up to the key's next movement as well; these days
    are added last, so they are never shuffled or sorted. Movements that lack a
    tenant or an item belong to no stock: their keys have days, but stay at 0.
    """
    last = date_lit(end)
    has_key = F.expr(" and ".join(f"{c} is not null" for c in K))
    daily = (ledger.withColumn("day", F.to_date("moved_at"))
             .filter(F.col("day") <= last)
             .groupBy(*K, "day")
             .agg(F.sum("qty").alias("dq"), F.sum("amount").alias("da"))
             .withColumns({c: F.when(has_key, F.col(c)) for c in ("dq", "da")}))
    by_day = Window.partitionBy(*K).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = daily.select(
        *K, F.col("day").alias("moved_on"), "dq",
        F.coalesce(F.sum("dq").over(so_far), F.lit(0)).cast(QTY_SUM).alias("closing_qty"),
        F.coalesce(F.sum("da").over(so_far), F.lit(0)).cast(AMT_SUM).alias("closing_amount"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until"))
    days = closing.withColumn("day", F.explode(day_grid(F.col("moved_on"), F.col("until"))))
    moved = F.when(F.col("day") == F.col("moved_on"), F.col("dq"))
    return days.select(*K, "day", F.coalesce(moved, F.lit(0)).cast(QTY_SUM).alias("day_qty"),
                       "closing_qty", "closing_amount")


def validate_movements(movements: DataFrame, stores: DataFrame, items: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Split de-duplicated raw movements into valid ledger rows and rejects.

    Valid: qty and amount present, a known item, and either no location or a
    store of the same tenant. Rejects carry ``reject_reason``.
    """
    store_keys = stores.select(
        "location_id", F.col("company_id").alias("s_company"),
        F.col("branch_id").alias("s_branch"), F.lit(True).alias("store_ok"))
    item_keys = items.select("item_id", F.lit(True).alias("item_ok"))
    checked = (movements
               .join(F.broadcast(item_keys), "item_id", "left")
               .join(F.broadcast(store_keys), "location_id", "left"))
    store_match = (F.col("store_ok").isNotNull() & (F.col("s_company") == F.col("company_id"))
                   & (F.col("s_branch") == F.col("branch_id")))
    reason = (F.when(F.col("qty").isNull(), F.lit("qty is NULL"))
              .when(F.col("amount").isNull(), F.lit("amount is NULL"))
              .when(F.col("item_ok").isNull(), F.lit("unknown item"))
              .when(F.col("location_id").isNotNull() & ~F.coalesce(store_match, F.lit(False)),
                    F.lit("store not in tenant")))
    tagged = checked.withColumn("reject_reason", reason).drop(
        "s_company", "s_branch", "store_ok", "item_ok")
    cols = movements.columns
    good = (tagged.filter(F.col("reject_reason").isNull()).select(*cols)
            .withColumn("location_id", F.coalesce(F.col("location_id"), F.lit(0).cast("bigint")))
            .withColumn("month", F.trunc(F.to_date("moved_at"), "month")))
    bad = tagged.filter(F.col("reject_reason").isNotNull()).select(*cols, "reject_reason")
    return good, bad
