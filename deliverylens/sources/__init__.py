"""Reading raw sources and writing named tables."""

from .reader import Sources, SourceSchemaError, read_source, source_path
from .schemas import EVENT_SOURCE_KEYS, SOURCE_DDL, SOURCE_NAMES, source_schema
from .tables import TableStore, warehouse_for_sources, warehouse_root

__all__ = [
    "EVENT_SOURCE_KEYS",
    "SOURCE_DDL",
    "SOURCE_NAMES",
    "SourceSchemaError",
    "Sources",
    "TableStore",
    "read_source",
    "source_path",
    "source_schema",
    "warehouse_for_sources",
    "warehouse_root",
]
