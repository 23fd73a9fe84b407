"""A small copy of the source tables in which references still hold.

Trial migrations need little data that behaves like all of it. Parents are drawn
by a hash of their id and take their children along, so a reference that holds in
the source holds in the copy, and a broken one stays broken.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.operators import filter_by_parent, keyed_join

# Ids whose hash starts with this digit are drawn: one in 16.
DRAWN_DIGIT = "0"
LOOKUPS = ("report_types", "news_categories", "event_categories", "work_types")
PARENTS = ("tickets", "news", "agenda_events", "public_works")
# Child table: its foreign key and parent.
CHILDREN = {
    "ticket_comments": ("ticket_id", "tickets"),
    "ticket_images": ("ticket_id", "tickets"),
    "news_media": ("news_id", "news"),
    "work_images": ("construction_id", "public_works"),
}


def drawn(table: str, key: str = "id") -> Column:
    """Whether a row of ``table`` with this key is drawn; the same in every run."""
    return F.sha2(F.concat(F.lit(f"{table}:"), F.col(key).cast("string")), 256).startswith(DRAWN_DIGIT)


def trial_tables(src: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The copied rows of every source table, all columns unchanged.

    Lookups are copied whole. Children come with a drawn parent; those whose
    parent is missing are drawn by their own id. Drawing comes before the joins,
    so they see one row in 16.
    """
    tables = {name: src[name] for name in LOOKUPS} | {name: src[name].where(drawn(name)) for name in PARENTS}
    for name, (key, parent) in CHILDREN.items():
        child, ids = src[name], src[parent].select("id")
        with_parent = filter_by_parent(child.where(F.coalesce(drawn(parent, key), F.lit(False))), ids.where(drawn(parent)), key)
        tables[name] = with_parent.unionByName(keyed_join(child.where(drawn(name)), ids, key, "id", "left_anti"))
    return tables


def _copied_sql(name: str) -> str:
    def draw(table: str, key: str) -> str:
        return f"sha256('{table}:' || CAST({key} AS VARCHAR)) LIKE '{DRAWN_DIGIT}%'"

    if name in LOOKUPS:
        rule = "true"
    elif name in PARENTS:
        rule = draw(name, "id")
    else:
        key, parent = CHILDREN[name]
        known = f"coalesce({key} IN (SELECT id FROM {parent}), false)"
        rule = f"CASE WHEN {known} THEN {draw(parent, key)} ELSE {draw(name, 'id')} END"
    return f"SELECT '{name}' AS table_name, id, count(*) AS rows FROM {name} WHERE {rule} GROUP BY id"


TRIAL_ROWS_SQL = "\nUNION ALL\n".join(map(_copied_sql, (*LOOKUPS, *PARENTS, *CHILDREN)))
