"""Rewriting only the partitions of a table that a correction touches.

A correction publishes a version that holds the new contents of the touched
partitions and a list of them. The current table is, for each partition, what
the newest published version says, and the original rows where none does. So
untouched files stay as they are, a run that dies half-way is never seen, and
several tables change together.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.sinks.publish import MARKER, published_versions


#: Tables of a version that are written at the same time.
WRITERS = 4
#: Partition values that are a folder's name as they are.
PLAIN = re.compile(r"[\w-]+", re.ASCII)


class Rewrite(NamedTuple):
    """New contents of the partitions ``touched`` of a table split by column ``by``."""

    rows: DataFrame
    by: str
    touched: list[str]


def upserted(current: DataFrame, changes: DataFrame, key: list[str], by: str) -> Rewrite:
    """Put ``changes`` (whole rows) in the place of rows of the same key, or add them.

    Reads only the partitions that ``changes`` fall into, so a changed row must
    stay in its partition. ``changes`` is used more than once: pass a written table.
    """
    touched = sorted(r[0] for r in changes.select(by).distinct().collect())
    kept = current.filter(F.col(by).isin(touched)).join(changes.select(*key), key, "left_anti")
    return Rewrite(kept.unionByName(changes.select(*current.columns)), by, touched)


def without_rows(current: DataFrame, removed: DataFrame, key: list[str], by: str) -> Rewrite:
    """Take away the rows whose key is in ``removed``."""
    gone = removed.select(*key).distinct()
    touched = sorted(r[0] for r in current.join(gone, key, "left_semi").select(by).distinct().collect())
    return Rewrite(current.filter(F.col(by).isin(touched)).join(gone, key, "left_anti"), by, touched)


def publish_partitions(spark: SparkSession, root: str, tables: dict[str, Rewrite]) -> int:
    """Write the touched partitions of all tables as the next version, then mark it."""
    version = max(published_versions(spark, root), default=0) + 1
    folder = f"{root.rstrip('/')}/v={version:012d}"

    def write(name: str) -> None:
        rows, by, touched = tables[name]
        if len(touched) == 1 and PLAIN.fullmatch(str(touched[0])):
            # Spark sorts rows that it deals to several folders; a single one needs no sort.
            rows.filter(F.col(by) == F.lit(touched[0])).drop(by).write.mode("overwrite").parquet(
                f"{folder}/{name}/{by}={touched[0]}")
        else:
            rows.write.mode("overwrite").partitionBy(by).parquet(f"{folder}/{name}")

    # Most of these tables are small, so side by side they fill the cluster better.
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, tables))
    listed = [(name, value) for name, table in tables.items() for value in table.touched]
    spark.createDataFrame(listed, "name string, value string").coalesce(1).write.mode(
        "overwrite").json(f"{folder}/{MARKER}")
    return version


def read_partitions(spark: SparkSession, root: str, name: str, original: DataFrame, by: str) -> DataFrame:
    """The current table: ``original`` with the newest contents of each rewritten partition."""
    seen: set[str] = set()
    parts = []
    for version in reversed(published_versions(spark, root)):
        folder = f"{root.rstrip('/')}/v={version:012d}"
        listed = spark.read.schema("name string, value string").json(f"{folder}/{MARKER}")
        newest = {r["value"] for r in listed.filter(F.col("name") == name).collect()} - seen
        if newest:
            rows = spark.read.schema(original.schema).parquet(f"{folder}/{name}")
            parts.append(rows.filter(F.col(by).isin(sorted(newest))).select(*original.columns))
            seen |= newest
    untouched = original.filter(~F.coalesce(F.col(by).isin(sorted(seen)), F.lit(False))) if seen else original
    for part in parts:
        untouched = untouched.unionByName(part)
    return untouched
