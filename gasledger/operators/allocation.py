"""Running sums and first-in-first-out allocation without one task per key.

Allocating a demand over ordered lots is a matter of prefix sums: a lot covers
the interval [start, end) of its key's cumulative capacity, a demand covers
[start, end) of the key's cumulative demand, and the take of a (demand, lot)
pair is the length of the overlap of the two intervals.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every key in a single
task, and one customer or item may hold a large share of all rows. Here the
rows are range-partitioned on (key, order) instead, so a hot key is spread
over several partitions; each partition sums its slice locally and the slices
of a key that spans partitions are shifted by the totals of the slices before
them. Only keys that cross a partition boundary need a shift, and there are
fewer of those than partitions, which bounds the broadcast offset table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasledger.session import stage


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str | Column,
                out: str, inclusive: bool = True, ranges: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same key up to this one
    (``inclusive``) or strictly before it, in ``order``.

    ``order`` must be unique within a key. NULL values count as 0.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.coalesce(value if isinstance(value, Column) else F.col(value), F.lit(0))
    # Written once: the rows and the slice totals must see the same boundaries,
    # and Spark samples them anew each time it runs the partitioning.
    ranged = stage(df.withColumn("_v", v)
                   .repartitionByRange(n, *[F.col(c) for c in keys], *[F.col(c) for c in order])
                   .withColumn("_range", F.spark_partition_id()), "running_sum")
    frame_end = Window.currentRow if inclusive else -1
    w = (Window.partitionBy("_range", *keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, frame_end))
    local = ranged.withColumn("_local", F.coalesce(F.sum("_v").over(w), F.lit(0)))

    # Slices per (range, key); keys present in more than one range need a shift.
    slices = ranged.groupBy("_range", *keys).agg(F.sum("_v").alias("_t"))
    spanning = (slices.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).drop("_n"))
    ws = (Window.partitionBy(*keys).orderBy("_range")
          .rowsBetween(Window.unboundedPreceding, -1))
    # At most (ranges - 1) keys span a boundary, each over a handful of ranges,
    # so the shift table stays within a few rows per partition.
    shifts = (slices.join(spanning, keys, "left_semi")
              .select("_range", *keys, F.coalesce(F.sum("_t").over(ws), F.lit(0))
                      .alias("_shift")))
    return (local.join(F.broadcast(shifts), ["_range", *keys], "left")
            .withColumn(out, F.coalesce(F.col("_shift"), F.lit(0)) + F.col("_local"))
            .drop("_v", "_range", "_local", "_shift"))


def overlap(a_start: str, a_end: str, b_start: str, b_end: str) -> Column:
    """Length of the overlap of [a_start, a_end) and [b_start, b_end), 0 if none."""
    return F.greatest(F.lit(0), F.least(F.col(a_end), F.col(b_end))
                      - F.greatest(F.col(a_start), F.col(b_start)))


def allocate_single_demand(lots: DataFrame, keys: list[str], order: list[str],
                           capacity: str, demand: str) -> DataFrame:
    """Spread one demand per key over the key's lots in ``order``.

    ``lots`` carries the key's ``demand`` on every row. take = the part of the
    demand that falls inside the lot's slice of cumulative capacity.
    """
    cum = running_sum(lots, keys, order, capacity, "_cap_before", inclusive=False)
    take = F.greatest(F.lit(0), F.least(F.col(capacity), F.col(demand) - F.col("_cap_before")))
    return cum.withColumn("take", take).drop("_cap_before")


def interval_pairs(left: DataFrame, right: DataFrame, keys: list[str],
                   left_span: tuple[str, str], right_span: tuple[str, str],
                   width: float = 1000.0) -> DataFrame:
    """Pairs of rows of the same key whose [start, end) intervals overlap.

    An equi-join on the key alone would compare every pair of a key, which
    grows with the square of a hot key's rows. Instead each interval is cut
    into the fixed-width buckets of the cumulative axis it touches and the
    join runs on (key, bucket); a pair is kept only in the bucket where its
    overlap begins, so it appears once. Empty intervals are dropped.
    """
    ls, le = left_span
    rs, re = right_span

    def bucketed(df: DataFrame, s: str, e: str) -> DataFrame:
        first = F.floor(F.col(s) / width).cast("long")
        last = F.floor((F.col(e) - F.lit(1e-9)) / width).cast("long")
        return (df.filter(F.col(e) > F.col(s))
                .withColumn("_bucket", F.explode(F.sequence(first, last))))

    lb = bucketed(left, ls, le).alias("_l")
    rb = bucketed(right, rs, re).alias("_r")

    def lc(c: str) -> Column:
        return F.col(f"_l.{c}")

    def rc(c: str) -> Column:
        return F.col(f"_r.{c}")

    cond = [lc(k).eqNullSafe(rc(k)) for k in keys] + [
        lc("_bucket") == rc("_bucket"), lc(ls) < rc(re), rc(rs) < lc(le)]
    joined = lb.join(rb, cond, "inner")
    start = F.greatest(lc(ls), rc(rs))
    joined = joined.filter(F.floor(start / width).cast("long") == lc("_bucket"))
    right_cols = [c for c in right.columns if c not in keys]
    return joined.select(*[lc(c).alias(c) for c in left.columns],
                         *[rc(c).alias(c) for c in right_cols])
