"""Readers for the flow export and the shop tables, and where written tables live."""

from flowmart.sources.flows import (
    FLOW_COLUMNS,
    MISSING_TOKENS,
    RAW_FLOW_SCHEMA,
    infer_column_types,
    null_missing_tokens,
    read_raw_flows,
)
from flowmart.sources.store import (
    ensure_checkpoint_dir,
    new_run_dir,
    read_input,
    storage_root,
    stored,
    table_path,
    write_table,
)

__all__ = [
    "FLOW_COLUMNS",
    "MISSING_TOKENS",
    "RAW_FLOW_SCHEMA",
    "ensure_checkpoint_dir",
    "infer_column_types",
    "new_run_dir",
    "null_missing_tokens",
    "read_input",
    "read_raw_flows",
    "storage_root",
    "stored",
    "table_path",
    "write_table",
]
