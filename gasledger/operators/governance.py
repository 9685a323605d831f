"""Governance operators: column-level change auditing between two snapshots.

A row-level trigger that logs every update and delete becomes a diff of a
before and an after snapshot joined on the primary key. The diff sees only
real changes: values compare NULL-safely, and an update that changes nothing
logs nothing. Inserts are not audited.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampNTZType, TimestampType


def as_text(c: Column, dtype) -> Column:
    """Value as audit text: decimals without trailing zeros, stamps in ISO
    form, everything else by its plain string cast. NULL stays NULL."""
    s = c.cast("string")
    if isinstance(dtype, DecimalType) and dtype.scale > 0:
        trimmed = F.regexp_replace(F.regexp_replace(s, "0+$", ""), "\\.$", "")
        return F.when(s.contains("."), trimmed).otherwise(s)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
        return F.when(c.isNull(), F.lit(None)).when(frac == "", base).otherwise(
            F.concat(base, F.lit("."), frac))
    return s


def audit_changes(before: DataFrame, after: DataFrame, key: str, actor: Column | str,
                  at: Column) -> tuple[DataFrame, DataFrame]:
    """Audit headers and details between two snapshots keyed by ``key``.

    Headers: one per updated or deleted row, with action, actor and time.
    Details: per updated row one row per changed column; per deleted row one
    row per column, with new_value NULL.
    """
    cols = [c for c in before.columns]
    types = {f.name: f.dataType for f in before.schema.fields}
    b = before.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    a = after.select(*[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_kept"))
    joined = b.join(a, b[f"o_{key}"] == a[f"n_{key}"], "left")
    kept = F.coalesce(F.col("_kept"), F.lit(False))
    entries = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        as_text(F.col(f"o_{c}"), types[c]).alias("old_value"),
        F.when(kept, as_text(F.col(f"n_{c}"), types[c])).alias("new_value"),
        (~kept | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))).alias("changed"))
        for c in cols])
    changed = F.filter(entries, lambda e: e["changed"])
    diff = (joined.select(F.col(f"o_{key}").alias(key),
                          F.when(kept, F.lit("UPDATE")).otherwise(F.lit("DELETE")).alias("action"),
                          changed.alias("_changes"))
            .filter(F.size("_changes") > 0))
    actor_col = F.lit(actor) if isinstance(actor, str) else actor
    headers = diff.select(key, "action", actor_col.alias("actor"), at.alias("audited_at"))
    details = diff.select(key, "action", F.explode("_changes").alias("e")).select(
        key, "action", "e.column_name", "e.old_value", "e.new_value")
    return headers, details
