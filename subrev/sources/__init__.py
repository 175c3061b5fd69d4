"""Reading billing tables and writing report tables."""

from subrev.sources.tables import BILLING_TABLES, read_table
from subrev.sources.store import load_table, save_table, table_exists, table_location

__all__ = ["BILLING_TABLES", "load_table", "read_table", "save_table", "table_exists",
           "table_location"]
