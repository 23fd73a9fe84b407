"""Scalar column expressions used by the migration jobs.

Every function returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors and
never calls back into Python.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType

ColumnOrName = Column | str

# Text that a lenient integer cast accepts: optional outer spaces, an optional
# sign, digits, and an optional fractional part that is truncated away.
LENIENT_INT_PATTERN = r"^ *([+-]?[0-9]+)([.][0-9]*)? *\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_null(c: ColumnOrName, default) -> Column:
    """Replace NULL with ``default``; an empty string is kept as it is."""
    return F.coalesce(_col(c), F.lit(default))


def lenient_int(c: ColumnOrName, source_type: DataType | None = None) -> Column:
    """Cast to int the forgiving way: unparseable text becomes NULL.

    Text such as ``' 12 '``, ``'+5'`` or ``'3.7'`` gives its truncated integer
    part (12, 5, 3); anything else, and values out of the int range, give
    NULL. Non-text input (pass its ``source_type``) is cast with ``try_cast``.
    """
    col = _col(c)
    if source_type is not None and not isinstance(source_type, StringType):
        return col.try_cast(IntegerType())
    digits = F.regexp_extract(col.cast(StringType()), LENIENT_INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(IntegerType()))


def recode(c: ColumnOrName, mapping: Mapping, value_type: DataType = IntegerType(),
           fallback: str = "lenient") -> Column:
    """Dictionary lookup where a miss keeps its own value.

    The dictionary is a literal map inside the plan, so the lookup is a hash
    probe per row with no join. On a miss the input is converted to
    ``value_type``: ``fallback="lenient"`` uses :func:`lenient_int` (text that
    is not a number becomes NULL), ``fallback="cast"`` uses ``try_cast``.
    """
    col = _col(c)
    if not mapping:
        looked_up = F.lit(None).cast(value_type)
    else:
        pairs = []
        for key, value in mapping.items():
            pairs.extend([F.lit(key), F.lit(value).cast(value_type)])
        looked_up = F.try_element_at(F.create_map(*pairs), col)
    if fallback == "lenient" and isinstance(value_type, IntegerType):
        missed = lenient_int(col)
    else:
        missed = col.try_cast(value_type)
    return F.coalesce(looked_up, missed)


def trim_text(c: ColumnOrName) -> Column:
    """Strip U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def next_day_date(c: ColumnOrName) -> Column:
    """The calendar date after the wall-clock date of ``c``.

    Midnight advances as well, so this is not a ceiling. NULL stays NULL.
    """
    return F.date_add(F.to_date(_col(c)), 1)


def load_date(as_of: _dt.date | str | None = None) -> Column:
    """The date of the run, or a fixed ``as_of`` date for repeatable loads."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


def join_text(sep: str, *cols: ColumnOrName) -> Column:
    """Join text parts with ``sep``, skipping NULL parts and their separator."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def scale_by(c: ColumnOrName, factor) -> Column:
    """Multiply by a constant; NULL stays NULL."""
    return _col(c) * F.lit(factor)
