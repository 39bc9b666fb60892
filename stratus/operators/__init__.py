"""Generic DataFrame operators, free of weather column names."""

from stratus.operators.latest import latest_per_key, row_fingerprint, top_n_per_key, version_order
from stratus.operators.merge import (
    MergeConflict,
    PreparedMerge,
    SchemaDrift,
    assert_same_schema,
    finish_replacement,
    keyed_merge,
    materialize,
    month_of,
    path_exists,
    prepare_merge,
    read_stored,
    read_table,
    replace_partitions,
    table_exists,
    write_table,
)
from stratus.operators.references import validate_references

__all__ = [
    "MergeConflict", "PreparedMerge", "SchemaDrift", "prepare_merge", "assert_same_schema", "finish_replacement",
    "keyed_merge", "latest_per_key", "read_stored", "replace_partitions",
    "materialize", "month_of", "path_exists", "read_table", "row_fingerprint", "table_exists", "top_n_per_key",
    "validate_references", "version_order", "write_table",
]
