"""Reading tables and writing results."""

from hearth.sources.tables import read_csv, read_table, register_view, run_sql
from hearth.sources.sinks import write_table

__all__ = ["read_csv", "read_table", "register_view", "run_sql", "write_table"]
