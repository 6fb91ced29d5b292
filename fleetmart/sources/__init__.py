"""Raw sources: declared schemas, strict readers, loaders and table publishing."""

from fleetmart.sources.publish import publish_table, published_path, read_published
from fleetmart.sources.schemas import SOURCE_DDL, SOURCE_NAMES, source_schema
from fleetmart.sources.tables import (
    EmptySource,
    SchemaMismatch,
    load_sources,
    read_source,
    read_sources,
    source_key_checks,
)

__all__ = [
    "EmptySource",
    "SOURCE_DDL",
    "SOURCE_NAMES",
    "SchemaMismatch",
    "load_sources",
    "publish_table",
    "published_path",
    "read_published",
    "read_source",
    "read_sources",
    "source_key_checks",
    "source_schema",
]
