"""Reference implementations of the named queries in plain DuckDB SQL.

These statements favor clarity over speed, and the tests compare every exact query against one.
They expect the input tables to be registered as views. The library itself never runs them.
"""

from importlib.resources import files


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_shared_views(statement: str) -> str:
    """Wrap `statement` in a query that defines the CTEs in `shared_views.sql`."""
    return f"WITH {_read_sql_file('shared_views')}\nSELECT * FROM (\n{statement}\n)"


def load_expected_sql(name: str) -> str:
    """Load the statement in `<name>.sql` and prepend the shared CTEs."""
    return with_shared_views(_read_sql_file(name))
