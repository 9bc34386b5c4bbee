"""Generic DataFrame operators: column shaping, dedup, lineage, metrics, skew-safe joins."""

from plenary.operators.columns import (
    drop_by_prefix,
    ensure_columns,
    flatten_structs,
    lift_struct_fields,
    rename_columns,
    select_existing,
)
from plenary.operators.dedup import dedup_keep_last, ingest_order

__all__ = [
    "drop_by_prefix",
    "ensure_columns",
    "flatten_structs",
    "lift_struct_fields",
    "rename_columns",
    "select_existing",
    "dedup_keep_last",
    "ingest_order",
]
