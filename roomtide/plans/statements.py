"""Reference implementations of the plans in plain DuckDB SQL, not designed to scale.

The statements expect the data directory's tables as views. ``{{name}}`` inlines ``name.sql`` as a
subquery, and ``{{name of rows}}`` also substitutes ``rows`` for its ``$source`` placeholder.
"""

import re
from importlib.resources import files

INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: of (\w+))?\}\}")


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return files(__package__).joinpath("sql", f"{name}.sql").is_file()


def load_plain_sql(name: str, source: str | None = None) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    sql = files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    if source:
        sql = sql.replace("$source", source)
    return INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_plain_sql(*match.groups())})", sql
    )
