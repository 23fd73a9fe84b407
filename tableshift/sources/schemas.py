"""Columns and types that the jobs expect of each source table.

Schemas are open: a source may carry more columns, which pass through the
jobs untouched. The listed columns must exist with a compatible type, and
this is checked before any target is cleared.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Type names as Spark prints them; "timestamp" also accepts timestamp_ntz.
SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "tickets": {
        "id": "bigint", "name": "string", "status": "string", "district": "string",
        "report_id": "string", "lat": "double", "lng": "double", "created_at": "timestamp",
    },
    "ticket_comments": {
        "id": "bigint", "ticket_id": "bigint", "note": "string", "created_at": "timestamp",
    },
    "ticket_images": {
        "id": "bigint", "ticket_id": "bigint", "path": "string", "created_at": "timestamp",
    },
    "report_types": {
        "id": "bigint", "name": "string", "name_english": "string", "agent_id": "bigint",
        "sla": "int",
    },
    "departments": {"id": "bigint", "name": "string"},
    "news": {
        "id": "bigint", "title": "string", "content": "string", "category_id": "bigint",
        "published": "boolean", "created_at": "timestamp",
    },
    "news_media": {"id": "bigint", "news_id": "bigint", "path": "string"},
    "news_categories": {"id": "bigint", "name": "string"},
    "event_categories": {"id": "bigint", "name": "string"},
    "work_types": {"id": "bigint", "name": "string"},
    "agenda_events": {
        "id": "bigint", "name": "string", "category_id": "bigint", "start": "timestamp",
        "lat": "double", "lng": "double", "main_image": "string", "created_at": "timestamp",
    },
    "public_works": {
        "id": "bigint", "name": "string", "type_id": "bigint", "district_id": "int",
        "lat": "double", "lng": "double", "start": "timestamp", "end": "timestamp",
        "created_at": "timestamp",
    },
    "work_images": {"id": "bigint", "construction_id": "bigint", "path": "string"},
    "agents": {"id": "bigint", "name": "string"},
    "roles": {"id": "bigint", "name": "string", "can_admin": "boolean"},
    "users": {"id": "bigint", "username": "string", "status": "int"},
}

# Integer widths that can stand in for one another in a key column.
_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}


class SourceSchemaError(ValueError):
    """A source table lacks a column the jobs need, or has the wrong type."""


def _compatible(expected: str, actual: str) -> bool:
    if expected == actual:
        return True
    if expected == "timestamp":
        return actual in ("timestamp", "timestamp_ntz")
    if expected in _INTEGRAL:
        return actual in _INTEGRAL or actual.startswith("decimal")
    return False


def schema_problems(name: str, df: DataFrame,
                    expected: Mapping[str, str] | None = None) -> list[str]:
    """Human-readable mismatches between ``df`` and what the jobs expect."""
    wanted = SOURCE_COLUMNS.get(name, {}) if expected is None else expected
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for column, kind in wanted.items():
        if column not in actual:
            problems.append(f"{name}.{column} is missing")
        elif not _compatible(kind, actual[column]):
            problems.append(f"{name}.{column} is {actual[column]}, expected {kind}")
    return problems


def check_sources(tables: Mapping[str, DataFrame], names: Iterable[str] | None = None) -> None:
    """Raise :class:`SourceSchemaError` listing every problem in ``tables``."""
    problems = []
    for name in names if names is not None else tables:
        problems.extend(schema_problems(name, tables[name]))
    if problems:
        raise SourceSchemaError("; ".join(problems))
