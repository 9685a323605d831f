"""Bloom filters as small tables of 64-bit words.

A filter has a fixed number of bits and so a bounded size: 2**26 bits are at
most a million rows of 16 bytes, whatever the input. Rows pass it by broadcast
joins, without a shuffle. It never misses a value it holds; a filter that is
small for its input lets more other rows through, which an exact step sorts out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def slots(value: Column, bits: int = BITS) -> list[Column]:
    """A value's two bits, one in each half of the filter, from independent hashes."""
    half = bits // 2
    return [F.pmod(F.xxhash64(value), F.lit(half)),
            F.pmod(F.xxhash64(value, F.lit(1)), F.lit(half)) + half]


def words(slot_rows: DataFrame) -> DataFrame:
    """The filter (``word``, ``mask``) with the bits of column ``slot`` set."""
    return slot_rows.groupBy(F.expr("slot >> 6").alias("word")).agg(
        F.expr("bit_or(1L << cast(slot & 63 as int))").alias("mask"))


def with_hit(rows: DataFrame, value: Column, filter_words: DataFrame, hit_col: str,
             bits: int = BITS) -> DataFrame:
    """Add ``hit_col``: whether both bits of ``value`` are set."""
    columns = rows.columns
    hits = []
    for i, slot in enumerate(slots(value, bits)):
        rows = rows.withColumn(f"slot_{i}", slot)
        part = filter_words.select(F.col("word").alias(f"word_{i}"), F.col("mask").alias(f"mask_{i}"))
        rows = rows.join(F.broadcast(part), F.expr(f"slot_{i} >> 6 = word_{i}"), "left")
        hits.append(f"coalesce((mask_{i} >> cast(slot_{i} & 63 as int)) & 1, 0) = 1")
    return rows.select(*columns, F.expr(" and ".join(hits)).alias(hit_col))
