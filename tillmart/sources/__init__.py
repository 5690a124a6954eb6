"""Read warehouse tables and publish results."""

from tillmart.sources.published import PublishedTable, open_target
from tillmart.sources.schemas import LOOKUP_TABLES, SCHEMAS, SchemaError
from tillmart.sources.tables import Source, catalog_source, read_table, read_tables
from tillmart.sources.workspace import materialize

__all__ = [
    "LOOKUP_TABLES",
    "SCHEMAS",
    "PublishedTable",
    "SchemaError",
    "Source",
    "catalog_source",
    "materialize",
    "open_target",
    "read_table",
    "read_tables",
]
