"""Load the DuckDB SQL statements in ``sql/`` that define each query's expected result.

Statements read the input tables by name. ``${name}`` expands to another statement or a shared
fragment.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries whose expected result is defined in SQL."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_expected_sql(name: str) -> str:
    """Load a query's SQL statement and expand its placeholders recursively."""
    statement = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"\n{load_expected_sql(match[1])}", statement
    )
