"""Sinks: catalog tables, partitioned snapshot folders and landed files."""

from statstar.sinks.tables import (
    EmptyInputError, refuse_empty, ensure_namespace, compact, write_table,
    overwrite_table, append_table, partitioned_snapshot_write, snapshot_stamp,
    run_date_stamp, store_table,
)

__all__ = [
    "EmptyInputError", "refuse_empty", "ensure_namespace", "compact", "write_table",
    "overwrite_table", "append_table", "partitioned_snapshot_write", "snapshot_stamp",
    "run_date_stamp", "store_table",
]
