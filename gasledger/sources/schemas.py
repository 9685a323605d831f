"""Declared schemas of the raw ERP extracts.

Reading with a declared schema (rather than inferring one) keeps every job on
the same types: ids ``bigint``, quantities ``decimal(18,3)``, money and rates
``decimal(18,4)``, stamps ``timestamp_ntz`` and business days ``date``.
Branch ids are strings because leading zeros matter.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

Q = "decimal(18,3)"
M = "decimal(18,4)"

DDL: dict[str, str] = {
    "gas_items": (
        "item_id bigint, item_code string, item_name string, segment1 string, uom string, "
        f"kg_per_unit {Q}, wip_item string, is_active string, transfer_item_id bigint, "
        "report_level string"
    ),
    "stores": (
        "location_id bigint, company_id bigint, branch_id string, location_name string, "
        "store_type string, location_group_id bigint, transfer_location_id bigint, "
        "is_active string, dc_date_bypass string"
    ),
    "price_list": (
        "price_line_id bigint, price_id bigint, customer_type bigint, item_id bigint, "
        f"header_status string, line_status string, item_rate {M}, security_rate {M}, "
        f"vat_amount_1 {M}, vat_amount_2 {M}, approved_on date"
    ),
    "stock_balances": (
        "balance_id bigint, company_id bigint, branch_id string, location_id bigint, "
        f"item_id bigint, cur_stock {Q}, cur_avg_rate decimal(28,10), cur_amount {M}, "
        "updated_at timestamp_ntz"
    ),
    "stock_movements": (
        "movement_id bigint, company_id bigint, branch_id string, location_id bigint, "
        f"item_id bigint, qty {Q}, amount {M}, doc_type string, doc_id bigint, "
        "moved_at timestamp_ntz, posted_at timestamp_ntz, user_id bigint"
    ),
    "distributors": (
        "customer_id bigint, company_id bigint, branch_id string, customer_name string, "
        f"customer_type bigint, phone string, opening_balance {M}, credit_limit {M}, "
        "vendor_code bigint, created_at timestamp_ntz"
    ),
    "sales_orders": (
        "sales_order_id bigint, company_id bigint, branch_id string, customer_id bigint, "
        "customer_type bigint, order_date date, order_status string, legacy_do_no string, "
        "old_do_id bigint, created_by bigint, created_at timestamp_ntz"
    ),
    "sales_order_lines": (
        f"sales_order_item_id bigint, sales_order_id bigint, item_id bigint, qty {Q}, "
        f"delivered_qty {Q}, adjusted_qty {Q}, rate {M}, rate1 {M}, amount {M}, "
        f"vat_amount_1 {M}, vat_amount_2 {M}"
    ),
    "delivery_lines": (
        "challan_item_id bigint, challan_id bigint, challan_date timestamp_ntz, "
        "delivery_status string, company_id bigint, branch_id string, customer_id bigint, "
        "location_id bigint, sales_order_id bigint, sales_order_item_id bigint, "
        f"item_id bigint, qty {Q}, rate {M}, amount {M}, rate1 {M}, amount1 {M}, "
        f"vat_amount {M}"
    ),
    "invoice_lines": (
        "invoice_item_id bigint, sales_invoice_id bigint, invoice_no bigint, "
        "invoice_date timestamp_ntz, invoice_status string, company_id bigint, "
        "branch_id string, customer_id bigint, challan_id bigint, sales_order_id bigint, "
        f"sales_order_item_id bigint, item_id bigint, qty {Q}, rate {M}, amount {M}, "
        f"st_amount {M}, security_rate {M}, security_amount {M}, susp_rate {M}"
    ),
    "cylinder_lots": (
        "reference_id bigint, company_id bigint, branch_id string, customer_id bigint, "
        f"vendor_no bigint, item_id bigint, challan_id bigint, qty {Q}, received_qty {Q}, "
        "adjusted_qty decimal(18,3), status string, is_updated string, "
        "created_at timestamp_ntz"
    ),
    "cylinder_returns": (
        "return_line_id bigint, loan_rec_id bigint, loan_rec_no bigint, company_id bigint, "
        "branch_id string, vendor_id bigint, location_id bigint, item_id bigint, "
        f"received_qty {Q}, received_buffer_qty {Q}, our_fault_qty {Q}, "
        f"customer_fault_qty {Q}, leakage_qty {Q}, loan_rec_status string, "
        "received_at timestamp_ntz, rigp_id bigint"
    ),
    # Generic star-schema and event tables some jobs derive their inputs from.
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
        "c_mktsegment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a raw table."""
    return StructType.fromDDL(DDL[name])


# The stock key: a store (location) and an item within a tenant.
STOCK_KEY = ["company_id", "branch_id", "location_id", "item_id"]
TENANT = ["company_id", "branch_id"]
