"""Reusable relational operators over DataFrames."""

from .relational import (
    describe_schema,
    derive_columns,
    filter_equals,
    filter_exclude_values,
    filter_not_equals,
    filter_not_null,
    left_join_row_count,
    lookup,
    preview_rows,
    project_columns,
    rename_columns,
    row_count,
    split_by_predicate,
)
from .records import current_records, distinct_rows
from .sizing import broadcast_checked, materialize, store_columns
from .ids import stable_row_ids

__all__ = [
    "broadcast_checked",
    "current_records",
    "describe_schema",
    "derive_columns",
    "distinct_rows",
    "filter_equals",
    "filter_exclude_values",
    "filter_not_equals",
    "filter_not_null",
    "left_join_row_count",
    "lookup",
    "materialize",
    "preview_rows",
    "project_columns",
    "rename_columns",
    "row_count",
    "split_by_predicate",
    "stable_row_ids",
    "store_columns",
]
