"""Account jobs: agents, roles and users.

Unlike the four domains these jobs append without clearing, so running one
twice loads its rows twice; use a refresh when that is not wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.functions.expressions import join_text, scale_by
from tableshift.operators import drop_columns, rename_columns, set_constants
from tableshift.plans.constants import SYSTEM_USER

# Login secrets, addresses and keys that never reach the target user table.
USER_SECRET_COLUMNS = ("id", "auth_key", "role_id", "access_token", "logged_in_ip",
                       "logged_in_at", "created_ip")
# Placeholder for the name parts the source does not have.
NAME_PLACEHOLDER = " "
# Audit id the target uses for rows loaded by the system itself.
LOADER_USER = 0


def migrate_agents(agents: DataFrame) -> DataFrame:
    """Agents without their key, department and contact numbers."""
    return drop_columns(agents, "id", "department_id", "phone_number", "extension")


def migrate_roles(roles: DataFrame) -> DataFrame:
    """Roles without their key; ``can_admin`` becomes ``is_admin``."""
    out = rename_columns(drop_columns(roles, "id"), {"can_admin": "is_admin"})
    return set_constants(out, {"created_by": SYSTEM_USER})


def migrate_users(users: DataFrame) -> DataFrame:
    """Users without secrets or keys, with placeholder names.

    ``status`` becomes ``is_active`` with its value and type unchanged;
    both audit ids are the loader's id, 0.
    """
    out = rename_columns(drop_columns(users, *USER_SECRET_COLUMNS), {"status": "is_active"})
    return set_constants(out, {
        "first_name": NAME_PLACEHOLDER, "last_name": NAME_PLACEHOLDER,
        "created_by": LOADER_USER, "updated_by": LOADER_USER})


def user_display_names(people: DataFrame, steps_per_floor: int) -> DataFrame:
    """A display name from two name parts and a step count from the floor.

    A NULL name part is skipped with its space; ``steps_to_desk`` is NULL
    when the floor is unknown.
    """
    return people.select(
        "id",
        join_text(" ", "first_name", "second_name").alias("name"),
        scale_by(F.col("floor"), steps_per_floor).cast("int").alias("steps_to_desk"))
