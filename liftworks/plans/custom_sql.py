"""Run user-defined SQL models and tests on top of the standard models.

A project is a directory with ``models/*.sql`` and ``tests/*.sql``, one Spark SQL query per file.
Models run in order of their numeric filename prefix, and each becomes a table and a view:
``10_plan_revenue.sql`` creates ``plan_revenue``. A test selects failing rows and passes if its
result is empty.
"""

import re
from functools import reduce
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

from liftworks.functions.expressions import to_aliased_columns, text
from liftworks.plans.marts import build_models
from liftworks.plans.outputs import publish

EXAMPLE_PROJECT = files(__package__) / "example_project"

_FILE_NAME_PATTERN = re.compile(
    r"(?:(?P<number>\d+)_)?(?P<name>[A-Za-z]\w*)\.sql", re.ASCII
)


def run_project(events: DataFrame, project: Traversable, output: str) -> DataFrame:
    """Build the standard models, then run the project's models and tests.

    Returns one result row per project model and test. Models are written to
    ``output/custom_models`` and failing test rows to ``output/test_failures``.
    """
    spark = events.sparkSession
    models = _read_statements(project / "models")
    tests = _read_statements(project / "tests")
    if not models and not tests:
        raise FileNotFoundError(f"no models/*.sql or tests/*.sql in {project}")
    if conflicts := models.keys() & build_models(events, output).keys():
        raise ValueError(
            f"these names belong to standard models: {', '.join(sorted(conflicts))}"
        )

    results = []
    for name, statement in models.items():
        df = publish(spark.sql(statement), f"{output}/custom_models", name)
        df.createOrReplaceTempView(name)
        results.append(_build_result_row(df, "model", name, passed="true"))
    for name, statement in tests.items():
        df = publish(spark.sql(statement), f"{output}/test_failures", name)
        results.append(_build_result_row(df, "test", name, passed="count(*) = 0"))
    return reduce(DataFrame.union, results)


def _read_statements(directory: Traversable) -> dict[str, str]:
    """Read a directory's SQL statements, keyed by name in execution order."""
    sql_files = []
    for entry in directory.iterdir() if directory.is_dir() else ():
        if match := _FILE_NAME_PATTERN.fullmatch(entry.name):
            sql_files.append(
                (int(match["number"] or 0), match["name"], entry.read_text("utf-8"))
            )
        elif entry.name.endswith(".sql"):
            raise ValueError(f"{entry} does not give a valid table name")
    statements = {name.lower(): statement for _, name, statement in sorted(sql_files)}
    if len(statements) < len(sql_files):
        raise ValueError(f"two files in {directory} give the same name")
    return statements


def _build_result_row(df: DataFrame, kind: str, name: str, passed: str) -> DataFrame:
    return df.agg(
        *to_aliased_columns(
            kind=text(kind), name=text(name), row_count="count(*)", passed=passed
        )
    )
