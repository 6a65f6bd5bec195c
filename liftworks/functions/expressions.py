"""Helpers for building SQL expression strings and applying them to DataFrames."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def sql_string_list(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(text(value) for value in values)


def double(value: float) -> str:
    """Return a SQL double literal. Without the ``D`` suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Concatenate the names whose conditions are true, in order and separated by commas."""
    names = (
        f"if({condition}, {text(name)}, NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(names)})"


def to_aliased_columns(**exprs: str) -> list[Column]:
    """Return one aliased column per SQL expression, for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def derive_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns. An expression may reference new columns listed before it."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def derive_column_without_pushdown(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add an expensive column and prevent filters on it from being pushed down.

    Catalyst inlines a projected expression into every predicate it pushes below the projection.
    Predicates on generator output are not pushed down, so a single-element ``explode`` ensures
    the expression is evaluated only once per row.
    """
    return df.selectExpr("*", f"explode(array({expr})) AS `{name}`")
