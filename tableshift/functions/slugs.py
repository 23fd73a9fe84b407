"""Slugs for migrated entities.

A keyed slug is the RFC 4122 version 5 UUID of a scope and a source id, so the
same row gets the same slug in every run and on every task retry. A random
slug (version 4) is available for callers who want the old behaviour.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableshift.functions.expressions import ColumnOrName, _col

# RFC 4122 name-space for URLs, the name-space of every keyed slug.
URL_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")

# Scopes of the three slugged entities.
NEWS_SCOPE = "news"
EVENT_SCOPE = "event"
CONSTRUCTION_SCOPE = "construction"


def _format_uuid5(sha1_hex: Column) -> Column:
    """Turn the hex SHA-1 of namespace + name into a version 5 UUID string."""
    version = F.lit("5")
    # The variant digit keeps its low two bits and gets the high bits 10.
    variant = F.translate(F.substring(sha1_hex, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(sha1_hex, 1, 8), F.lit("-"),
        F.substring(sha1_hex, 9, 4), F.lit("-"),
        version, F.substring(sha1_hex, 14, 3), F.lit("-"),
        variant, F.substring(sha1_hex, 18, 3), F.lit("-"),
        F.substring(sha1_hex, 21, 12),
    )


def keyed_uuid(scope: str, key: ColumnOrName, namespace: uuid.UUID = URL_NAMESPACE) -> Column:
    """Version 5 UUID of the UTF-8 name ``scope:key`` (key in decimal text)."""
    name = F.concat(F.lit(f"{scope}:"), _col(key).cast("string"))
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.bytes.hex())), F.encode(name, "UTF-8")))
    return _format_uuid5(digest)


def uuid_slug(scope: str | None = None, key: ColumnOrName | None = None) -> Column:
    """A 36-character slug per row.

    With a ``scope`` and ``key`` the slug is repeatable (version 5); without
    them it is a random version 4 UUID, different in every run.
    """
    if scope is None or key is None:
        return F.expr("uuid()")
    return keyed_uuid(scope, key)
