"""Moving-average stock balances kept current from a stream of movements.

Movements arrive as Parquet files (the ledger's landing folder). Each
micro-batch is applied to the snapshot the previous batch published:

* copies of a movement are applied once - within a batch by de-duplication,
  across batches by an anti join against the ids of earlier batches, kept in a
  table partitioned by batch id;
* movements with a NULL qty or amount go to a quarantine partition of the
  batch with a reason;
* the new snapshot, the batch's applied ids and its rejects are written under
  version ``batch_id`` and only then marked published.

Batch n reads the snapshot of the newest published version before n, so a
batch replayed after a failure overwrites its own partial output and gives
the same result. The streaming checkpoint records which files each batch
took, so a restart neither skips nor re-reads files. Late movements are
applied when they arrive, in arrival order; no watermark applies because the
state is the balance snapshot itself, not a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.operators.stock import apply_movements, details_of_rejects_only, split_rejects
from gasledger.sinks import path_exists, publish_version, read_published
from gasledger.sources.schemas import schema_of


def _previous_snapshot(spark: SparkSession, out_root: str, batch_id: int,
                       opening: DataFrame) -> DataFrame:
    prev = read_published(spark, out_root, "balances", before=batch_id)
    if prev is None:
        return opening
    # Published snapshots hold one row per key, so any balance id will do.
    return prev.withColumn("balance_id", F.lit(0).cast("bigint"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str,
                opening: DataFrame) -> None:
    """Apply one micro-batch of raw movements and publish version ``batch_id``."""
    ids_path = f"{out_root.rstrip('/')}/applied_ids"
    # The batch is shuffled, kept and read for each table below, so it is narrowed first.
    moves = (details_of_rejects_only(batch).dropDuplicates(["movement_id"])
             .withColumn("location_id", F.coalesce(F.col("location_id"),
                                                   F.lit(0).cast("bigint"))))
    if path_exists(spark, ids_path):
        seen = spark.read.parquet(ids_path).filter(F.col("batch") < batch_id).select(
            "movement_id")
        moves = moves.join(seen, "movement_id", "left_anti")
    moves = moves.cache()
    good, bad = split_rejects(moves)
    snapshot = apply_movements(_previous_snapshot(spark, out_root, batch_id, opening), good)
    (moves.select("movement_id", F.lit(batch_id).cast("long").alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(ids_path))
    publish_version(spark, out_root, batch_id, {"balances": snapshot, "rejects": bad})
    moves.unpersist()


def start_stream(spark: SparkSession, source: str, opening: DataFrame, out_root: str,
                 checkpoint: str, available_now: bool = True, max_files: int | None = None,
                 pattern: str | None = None):
    """Start the balance stream over the Parquet files in the folder ``source``
    (only names matching ``pattern`` when given).

    ``opening`` is the balance table the first batch starts from. Returns the
    streaming query; with ``available_now`` it stops once every file present
    at start has been applied.
    """
    reader = spark.readStream.schema(schema_of("stock_movements"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    stream = reader.parquet(source)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: apply_batch(spark, df, bid, out_root, opening))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def latest_snapshot(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest published balance snapshot."""
    return read_published(spark, out_root, "balances")
