"""Raw table schemas and readers."""

from gasledger.sources.schemas import DDL, STOCK_KEY, TENANT, schema_of
from gasledger.sources.tables import blank_to_null, latest_balances, ledger, read_table, table_path

__all__ = ["DDL", "STOCK_KEY", "TENANT", "blank_to_null", "latest_balances", "ledger",
           "read_table", "schema_of", "table_path"]
