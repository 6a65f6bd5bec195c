"""Tests that the documentation stays in sync with the code."""

from pathlib import Path

from liftworks.cli.main import COMMANDS
from liftworks.queries.catalog import QUERIES

ROOT = Path(__file__).parents[1]


def test_docs_list_every_query_with_its_docstring():
    query_docs = (ROOT / "docs" / "queries.md").read_text()
    expected_rows = [
        f"| `{name}` | {query.__doc__} |" for name, query in QUERIES.items()
    ]
    assert [row for row in expected_rows if row not in query_docs] == []


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text()
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []
