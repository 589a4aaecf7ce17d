"""DuckDB reference queries for expected job output, over views named after the input tables.

The queries favour simplicity over speed, for example by enumerating all candidate pairs, and serve
as an independent check on small datasets. `$name` includes `name.sql` as a subquery.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load `<name>.sql` and expand its includes."""
    return expand_includes(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Recursively replace each `$name` with the contents of `name.sql` as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)
