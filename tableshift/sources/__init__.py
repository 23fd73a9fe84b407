"""Readers and writers: source catalogs, Parquet and JDBC targets, staging."""

from tableshift.sources.catalog import DOMAIN_SOURCES, SourceCatalog
from tableshift.sources.jdbc import (
    JdbcConnection,
    JdbcTarget,
    Split,
    append_keep_ids,
    jdbc_append,
    jdbc_catalog,
    jdbc_query_scan,
    jdbc_table_scan,
)
from tableshift.sources.schemas import SOURCE_COLUMNS, SourceSchemaError, check_sources
from tableshift.sources.staging import stage_tables
from tableshift.sources.targets import Load, ParquetTarget, TargetTable

__all__ = [
    "DOMAIN_SOURCES",
    "JdbcConnection",
    "JdbcTarget",
    "Split",
    "append_keep_ids",
    "jdbc_append",
    "jdbc_catalog",
    "jdbc_query_scan",
    "jdbc_table_scan",
    "SOURCE_COLUMNS",
    "Load",
    "ParquetTarget",
    "SourceCatalog",
    "SourceSchemaError",
    "TargetTable",
    "check_sources",
    "stage_tables",
]
