"""DuckDB reference queries for the parts of the corpus reports that SQL can express.

They run by brute force over views named after the tables, and are used to test the operators.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Return the contents of `<name>.sql`."""
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
