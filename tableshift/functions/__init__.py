"""Column expressions: recodes, lenient casts, path and slug derivations."""

from tableshift.functions.expressions import (
    LENIENT_INT_PATTERN,
    fill_null,
    join_text,
    lenient_int,
    load_date,
    next_day_date,
    recode,
    scale_by,
    trim_text,
)
from tableshift.functions.paths import media_columns, path_basename, rebase_path
from tableshift.functions.slugs import keyed_uuid, uuid_slug

__all__ = [
    "LENIENT_INT_PATTERN",
    "fill_null",
    "join_text",
    "keyed_uuid",
    "lenient_int",
    "load_date",
    "media_columns",
    "next_day_date",
    "path_basename",
    "rebase_path",
    "recode",
    "scale_by",
    "trim_text",
    "uuid_slug",
]
