"""Media metadata derived from a stored file path.

No file bytes move: the target only learns new names and locations, and the
files themselves are copied by a separate process (see the media manifest).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableshift.functions.expressions import ColumnOrName, _col

# Defaults that the target application expects for every migrated image:
# its public URL folder, its storage folder, and fixed type and encoding.
DEFAULT_URL_PREFIX = "ticket-images/"
DEFAULT_PATH_PREFIX = "media/ticket-images/"
DEFAULT_MIME_TYPE = "image/jpeg"
DEFAULT_ENCODING = "7bit"


def path_basename(c: ColumnOrName) -> Column:
    """Text after the last ``/``.

    A path without ``/`` gives itself, a trailing ``/`` gives ``''``, a query
    string stays part of the name, and NULL stays NULL.
    """
    return F.substring_index(_col(c), "/", -1)


def rebase_path(c: ColumnOrName, prefix: str) -> Column:
    """``prefix`` followed by the base name of ``c`` (NULL when ``c`` is)."""
    return F.concat(F.lit(prefix), path_basename(c))


def media_columns(c: ColumnOrName, url_prefix: str = DEFAULT_URL_PREFIX,
                  path_prefix: str = DEFAULT_PATH_PREFIX,
                  mime_type: str = DEFAULT_MIME_TYPE,
                  encoding: str = DEFAULT_ENCODING) -> dict[str, Column]:
    """The seven media columns of a target image row, keyed by name.

    The base name is computed once and shared by the derived columns, so the
    whole set is one projection.
    """
    base = path_basename(c)
    return {
        "path": F.concat(F.lit(path_prefix), base),
        "cdn_id": base,
        "file_name": base,
        "url_external_cdn": base,
        "url": F.concat(F.lit(url_prefix), base),
        "mime_type": F.lit(mime_type),
        "encoding": F.lit(encoding),
    }
