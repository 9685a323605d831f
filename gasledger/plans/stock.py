"""Named stock jobs over a data folder of raw extracts.

Each public function takes ``(spark, data_dir)`` and returns the job's result
as a DataFrame. Jobs that publish tables write under the session's shared work
folder (``spark.checkpoint.dir``) and return what they published.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators import ageing
from gasledger.operators import stock as ops
from gasledger.plans.common import Tables
from gasledger.session import new_run_dir
from gasledger.sinks import append_new, is_folder, publish_version, read_published
from gasledger.sources import STOCK_KEY, table_path

# Last day of the reporting period the daily positions cover.
PERIOD_END = _dt.date(2025, 6, 30)


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock, value and average rate per stock key from the ledger."""
    return ops.stock_valuation(Tables(spark, data_dir).ledger())


def balance_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """New moving-average balances after every ledger movement (not published)."""
    t = Tables(spark, data_dir)
    good, _ = ops.split_rejects(t.ledger())
    return ops.apply_movements(t.stock_balances, good)


def run_balance_update(spark: SparkSession, data_dir: str, out_root: str,
                       version: int = 1) -> tuple[DataFrame, DataFrame]:
    """Publish the advanced balances and the rejected movements as one version."""
    t = Tables(spark, data_dir)
    good, bad = ops.split_rejects(t.ledger())
    snapshot = ops.apply_movements(t.stock_balances, good)
    publish_version(spark, out_root, version, {"balances": snapshot, "rejects": bad})
    return (read_published(spark, out_root, "balances"),
            read_published(spark, out_root, "rejects"))


def stock_balance_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance cached balances by the whole ledger and publish a new snapshot."""
    out = new_run_dir(spark, "stock_balance_update")
    snapshot, _ = run_balance_update(spark, data_dir, out)
    return snapshot


def run_ledger_ingest(spark: SparkSession, data_dir: str, ledger_path: str,
                      quarantine_path: str) -> DataFrame:
    """Load raw movements into the month-partitioned ledger, once per movement.

    Copies are dropped, invalid movements go to the quarantine table with a
    reason, and movement ids already in the ledger are not appended again.
    Returns the appended rows.
    """
    t = Tables(spark, data_dir)
    raw = t.stock_movements.dropDuplicates(["movement_id"])
    good, bad = ops.validate_movements(raw, t.stores, t.gas_items)
    append_new(spark, bad, quarantine_path, ["movement_id"])
    return append_new(spark, good, ledger_path, ["movement_id"], partition_by=["month"])


def stock_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the movements into a fresh ledger table and return the table."""
    out = new_run_dir(spark, "stock_ledger_ingest")
    run_ledger_ingest(spark, data_dir, f"{out}/ledger", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ledger")


def run_stock_key_seeding(spark: SparkSession, data_dir: str, balance_path: str) -> DataFrame:
    """Append the seeded rows to a balance table, numbering their balance_id
    after the table's current maximum; reruns add nothing."""
    from gasledger.operators.numbering import assign_numbers

    t = Tables(spark, data_dir)
    seeded = ops.seed_balances(t.stock_balances, t.stores, t.gas_items)
    numbered = assign_numbers(seeded, t.stock_balances.select("balance_id"),
                              id_col="balance_id", order=STOCK_KEY)
    return append_new(spark, numbered, balance_path, STOCK_KEY)


def stock_key_seeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero balance rows for active store x active item pairs with no balance, as appended."""
    path = f"{new_run_dir(spark, 'stock_key_seeding')}/balances"
    columns = run_stock_key_seeding(spark, data_dir, path).drop("balance_id").columns
    return spark.read.parquet(path).select(*columns)


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild balances from the ledger; publish the snapshot and drift list."""
    t = Tables(spark, data_dir)
    rebuilt = ops.reconcile_stock(t.stock_balances, t.ledger())
    out = new_run_dir(spark, "stock_reconciliation")
    drift = rebuilt.filter(F.col("drifted")).select(*STOCK_KEY)
    publish_version(spark, out, 1, {"balances": rebuilt, "drift": drift})
    return read_published(spark, out, "balances")


def stock_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached stock and rate, WIP flag and empty-cylinder item per movement."""
    t = Tables(spark, data_dir)
    rows = t.ledger().select("movement_id", *STOCK_KEY)
    out = ops.with_stock_attributes(rows, t.stock_balances, t.gas_items)
    return out.select("movement_id", *STOCK_KEY, "cached_stock", "cached_rate", "wip_item",
                      "transfer_item_id")


def wip_transfer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production issues (ledger rows of type SIN going out) turned into
    incoming movements at the issuing store's transfer location."""
    t = Tables(spark, data_dir)
    issues = t.ledger().filter((F.col("doc_type") == "SIN") & (F.col("qty") < 0))
    return ops.wip_movements(issues, t.stores)


def daily_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day stock and value per key and day through the period end."""
    return ops.daily_positions(Tables(spark, data_dir).ledger(), PERIOD_END)


def run_balance_stream(spark: SparkSession, data_dir: str, out_root: str,
                       source: str | None = None, max_files: int | None = None):
    """Run the balance stream until every movement file present is applied.

    ``source`` is the landing folder of movement files; by default the
    stock_movements table of ``data_dir``, one file or a folder of part files.
    Returns the finished query.
    """
    from gasledger.streaming.balances import start_stream

    t = Tables(spark, data_dir)
    pattern = None
    if source is None:
        source = table_path(data_dir, "stock_movements")
        if not is_folder(spark, source):
            source, pattern = data_dir, "stock_movements.parquet"
    query = start_stream(spark, source, t.stock_balances, out_root, f"{out_root}/_checkpoint",
                         available_now=True, max_files=max_files, pattern=pattern)
    query.awaitTermination()
    return query


def stock_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances kept current by the movement stream, after every movement arrived."""
    from gasledger.streaming.balances import latest_snapshot

    out = new_run_dir(spark, "stock_balance_stream")
    run_balance_stream(spark, data_dir, out)
    return latest_snapshot(spark, out).select(*STOCK_KEY, "cur_stock", "cur_avg_rate",
                                              "cur_amount")


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each store's stock on hand came in how long ago."""
    return ageing.stock_ageing(Tables(spark, data_dir).ledger(), PERIOD_END)
