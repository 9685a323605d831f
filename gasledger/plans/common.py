"""Helpers the named jobs share: reading tables and loading reference SQL."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gasledger.sources import ledger, read_table

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) that states what the job ``name`` returns,
    over the raw tables registered as views under their own names."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def ledger(self) -> DataFrame:
        return ledger(self.stock_movements)
