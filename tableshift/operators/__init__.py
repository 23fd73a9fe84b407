"""DataFrame operators composed by the migration jobs."""

from tableshift.operators.columns import (
    copy_columns,
    drop_columns,
    rename_columns,
    set_constants,
    split_child_table,
)
from tableshift.operators.dedupe import clean_lookup, dedupe_by_key, dedupe_copies, survivor_map
from tableshift.operators.filters import exclude_value, require_non_empty, since_cutoff
from tableshift.operators.joins import (
    filter_by_parent,
    fits_broadcast,
    hot_keys,
    keyed_join,
    link_table,
)
from tableshift.operators.numbering import sequence_number
from tableshift.operators.preview import preview_rows

__all__ = [
    "clean_lookup",
    "copy_columns",
    "dedupe_by_key",
    "dedupe_copies",
    "drop_columns",
    "exclude_value",
    "filter_by_parent",
    "fits_broadcast",
    "hot_keys",
    "keyed_join",
    "link_table",
    "preview_rows",
    "rename_columns",
    "require_non_empty",
    "sequence_number",
    "set_constants",
    "since_cutoff",
    "split_child_table",
    "survivor_map",
]
