"""Readers for the raw extracts and the cleaned views every job shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.sources.schemas import DDL, STOCK_KEY, schema_of


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    if name in DDL:
        return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    return spark.read.parquet(table_path(data_dir, name))


def blank_to_null(c: Column) -> Column:
    """The source system stores '' and NULL alike; read '' as NULL."""
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def ledger(movements: DataFrame) -> DataFrame:
    """The stock ledger: one row per movement_id, NULL location read as store 0.

    Re-delivered copies of a movement are identical, so any copy may be kept.
    The de-duplication hashes on movement_id, which spreads evenly even when a
    single stock key carries a large share of all movements.
    """
    return (movements.dropDuplicates(["movement_id"])
            .withColumn("location_id", F.coalesce(F.col("location_id"), F.lit(0).cast("bigint"))))


def latest_balances(balances: DataFrame) -> DataFrame:
    """One cached balance per stock key: the row with the highest balance_id."""
    cols = [c for c in balances.columns if c not in STOCK_KEY]
    picked = balances.groupBy(*STOCK_KEY).agg(
        F.max_by(F.struct(*cols), F.col("balance_id")).alias("b"))
    return picked.select(*STOCK_KEY, "b.*")
