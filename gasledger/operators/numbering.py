"""Consecutive numbering of new rows after the current maximum.

The source system numbered each new document with ``MAX(no) + 1`` inside a
loop, one row at a time. Here every new row of a run is numbered at once:
``base + position``, where ``base`` is the scope's current maximum and the
position is the row's rank in the requested order.

A plain ``row_number()`` over a whole scope would sort that scope in a single
task, and one tenant may own a large share of the rows. Instead the rows are
range-partitioned on (scope, order), each range is numbered locally, and the
ranges are offset by the counts of the ranges before them, which is a table
of (ranges x scopes) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasledger.session import stage


def assign_numbers(new: DataFrame, existing: DataFrame, id_col: str, order: list[str | Column],
                   scope: list[str] | None = None, existing_id_col: str | None = None,
                   ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` = scope's current maximum of ``existing`` + rank of the row.

    ``order`` must be a total order within a scope (end it with a unique
    column). ``existing`` holds the numbers already used, in
    ``existing_id_col`` (default ``id_col``) plus the scope columns; a scope
    with no existing numbers starts at 1.
    """
    scope = list(scope or [])
    src = existing_id_col or id_col
    spark = new.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]

    # Written once: the rows and the range counts must see the same boundaries,
    # and Spark samples them anew each time it runs the partitioning.
    ranged = stage(new.repartitionByRange(n, *[F.col(c) for c in scope], *order_cols)
                   .withColumn("_range", F.spark_partition_id()), "numbering")
    w = Window.partitionBy("_range", *scope).orderBy(*order_cols)
    local = ranged.withColumn("_pos", F.row_number().over(w))
    counts = ranged.groupBy("_range", *scope).agg(F.count(F.lit(1)).alias("_n"))
    wo = (Window.partitionBy(*scope).orderBy("_range")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_range", *scope,
                            F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_offset"))
    if not scope:
        # A single scope: its current maximum is one number, read once.
        top = existing.agg(F.max(src)).first()[0]
        numbered = local.join(F.broadcast(offsets), ["_range"], "inner")
        value = F.lit(top if top is not None else 0) + F.col("_offset") + F.col("_pos")
    else:
        # One row per scope: both tables are bounded by the number of scopes.
        base = existing.groupBy(*scope).agg(F.max(src).alias("_base"))
        numbered = (local.join(F.broadcast(offsets), ["_range", *scope], "inner")
                    .join(F.broadcast(base), scope, "left"))
        value = F.coalesce(F.col("_base"), F.lit(0)) + F.col("_offset") + F.col("_pos")
    return numbered.withColumn(id_col, value.cast("bigint")).drop(
        "_range", "_pos", "_offset", "_base")
