"""Exact de-duplication of texts in two passes over a Bloom filter.

Most texts of a corpus occur once, and shuffling them to find that out is the
main cost of exact de-duplication. The first pass hashes every text to two
slots of a bit table and keeps the slots that were hit more than once. The
second pass looks up each text's slots: if either was hit once, no other row
can have the same text, and the row passes straight through. Only the rest,
the possibly repeated rows, are shuffled by their SHA-256 digest and compared
exactly, so the filter's size affects speed and never the result.

The filter has a fixed number of bits, which bounds the broadcast table. Raise ``filter_bits`` to about ten times the number of rows for large corpora.

Texts are equal if they are identical after lower-casing A to Z. NULL counts as
the empty text. The row with the largest id stays; a NULL id counts as smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.llm import bloom
from gasledger.llm.text import ascii_lower, quoted
from gasledger.session import stage

def _normal(text_col: str) -> Column:
    return F.coalesce(ascii_lower(quoted(text_col)), F.lit(""))


def repeated_slots(docs: DataFrame, text_col: str, filter_bits: int) -> DataFrame:
    """First pass: the filter's words (``word``, ``mask``), a set bit for each
    slot that more than one row falls into."""
    slots = docs.select(F.explode(F.array(*bloom.slots(_normal(text_col), filter_bits)))
                        .alias("slot"))
    return bloom.words(slots.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))


def _flagged(docs: DataFrame, text_col: str, seen: DataFrame, filter_bits: int) -> DataFrame:
    """Second pass: ``row``, its ``text_sha256`` and whether its text may repeat."""
    text = _normal(text_col)
    rows = docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("row"),
                       F.sha2(text, 256).alias("text_sha256"), text.alias("normal"))
    return bloom.with_hit(rows, F.col("normal"), seen, "may_repeat", filter_bits).drop("normal")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_bits: int = bloom.BITS) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id`` (the document that stays),
    ``group_size``, ``kept`` and ``text_sha256``.

    Rows that repeat an id and its text count one by one in ``group_size`` and
    share their ``kept``. An empty table gives an empty result.
    """
    docs = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    seen = stage(repeated_slots(docs, "text", filter_bits), "exact_dedup")
    # The digests are all that later steps need, so texts are not read again.
    digests = stage(_flagged(docs, "text", seen, filter_bits)
                    .select("row.id", "text_sha256", "may_repeat"), "exact_dedup")
    once = digests.filter("not may_repeat").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "text_sha256")
    repeated = digests.filter("may_repeat")
    # Staged, so that the join shuffles both sides and Spark can split a group
    # that holds a large share of all rows.
    groups = stage(repeated.groupBy("text_sha256").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "exact_dedup")
    repeated = repeated.join(groups, "text_sha256").select(
        "id", "keep_id", "group_size", "text_sha256")
    return once.unionByName(repeated).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_bits: int = bloom.BITS) -> DataFrame:
    """The documents with one row for each different text, all columns kept.

    Of rows that repeat both id and text, one stays. Texts that occur once are
    never shuffled; of repeated texts each task sends on one row per text.
    """
    seen = stage(repeated_slots(docs, text_col, filter_bits), "exact_dedup")
    flagged = _flagged(docs, text_col, seen, filter_bits)
    rank = F.struct(F.col("row").getField(id_col))
    one_each = (flagged.filter("may_repeat").groupBy("text_sha256")
                .agg(F.max_by("row", rank).alias("row")))
    return flagged.filter("not may_repeat").select("row.*").unionByName(one_each.select("row.*"))
