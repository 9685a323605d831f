"""Passing returned cylinders on to other distributors, each return once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gasledger.operators import transfers as ops
from gasledger.plans.common import Tables
from gasledger.session import stage
from gasledger.sinks.publish import publish_version, published_versions, read_added, read_published


def run_customer_transfers(t: Tables, returns: DataFrame, agreements: DataFrame, out_root: str
                           ) -> dict[str, DataFrame]:
    """Make the documents of all returns that no earlier run has passed on.

    ``chain`` says which return led to which documents. It is published together
    with them, so a return counts as done exactly if its documents exist, and a
    run after a crash starts from the same returns. One run at a time may write
    to ``out_root``. Returns every table with the rows of all runs so far, and
    ``refused`` as this run found it.
    """
    spark = t.spark

    def added(name: str, schema: StructType | str) -> DataFrame:
        return read_added(spark, out_root, name, schema)

    judged = stage(ops.judged_returns(returns, agreements, t.stores, t.gas_items, t.distributors)
                   .join(added("chain", "return_line_id long"), "return_line_id", "left_anti"),
                   "customer_transfers")

    def used(name: str) -> DataFrame:
        table = getattr(t, name)
        return table.unionByName(added(name, table.schema))

    def highest(rows: DataFrame, column: str) -> int:
        return rows.agg(F.max(column)).first()[0] or 0

    ids = {**ops.ORDER_IDS, **ops.LINE_IDS, "movement_id": "stock_movements"}
    last = {column: highest(used(name), column) for column, name in ids.items()}
    last["gate_pass_id"] = highest(added("gate_passes", "gate_pass_id long"), "gate_pass_id")
    chain = stage(ops.numbered_chain(judged.filter("reject_reason is null"), last, used("invoice_lines")),
                  "customer_transfers")
    tables = {"chain": chain, **ops.chain_documents(chain)}
    refused = judged.filter("reject_reason is not null")
    version = max(published_versions(spark, out_root), default=0) + 1
    publish_version(spark, out_root, version, {**tables, "refused": refused})
    return {**{name: added(name, rows.schema) for name, rows in tables.items()},
            "refused": read_published(spark, out_root, "refused")}
