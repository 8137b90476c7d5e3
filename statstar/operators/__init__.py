"""Reusable relational steps over landed and harmonized observations."""

from statstar.operators.dedup import distinct_rows, distinct_projection, data_rows
from statstar.operators.cells import current_cells, latest_rows, LATEST_ROW_ORDER
from statstar.operators.history import run_values, value_changes, run_labels, scd2_versions
from statstar.operators.members import used_members, member_pairs
from statstar.operators.typed import typed_projection, typed_column, apply_schema

__all__ = [
    "distinct_rows", "distinct_projection", "data_rows",
    "current_cells", "latest_rows", "LATEST_ROW_ORDER",
    "run_values", "value_changes", "run_labels", "scd2_versions",
    "used_members", "member_pairs", "typed_projection", "typed_column", "apply_schema",
]
