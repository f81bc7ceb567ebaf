"""Raw shop extracts and the layered table store."""

from marginwatch.sources.raw import (
    DECLARED_SCHEMAS,
    RAW_TABLES,
    REQUIRED_COLUMNS,
    SchemaError,
    check_schema,
    raw_path,
    read_all_raw,
    read_raw,
    schema_report,
)
from marginwatch.sources.store import ReleaseStore, TableStore, dataset_root, shared_dir, warehouse_root

__all__ = [
    "DECLARED_SCHEMAS",
    "RAW_TABLES",
    "REQUIRED_COLUMNS",
    "ReleaseStore",
    "SchemaError",
    "TableStore",
    "check_schema",
    "dataset_root",
    "raw_path",
    "read_all_raw",
    "read_raw",
    "schema_report",
    "shared_dir",
    "warehouse_root",
]
