"""Column-level data quality checks for constraints that Parquet does not enforce."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

from liftworks.functions.expressions import (
    derive_columns,
    to_aliased_columns,
    text,
    sql_string_list,
)


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its ``null_rows`` count, computed in a single scan."""
    count_exprs = ", ".join(
        f"named_struct('column_name', {text(name)}, 'null_rows', count_if({name} IS NULL))"
        for name in columns
    )
    totals = rows.selectExpr(
        f"array({count_exprs}) AS counts", "count(*) AS total_rows"
    )
    return derive_columns(
        totals.selectExpr("inline(counts)", "total_rows"), passed="null_rows = 0"
    )


def repeated_values(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their occurrence counts."""
    return _count_by_value(rows.filter(f"{column} IS NOT NULL"), column).filter(
        "occurrences > 1"
    )


def unaccepted_values(
    rows: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return non-null values that are not in ``accepted``, with their occurrence counts."""
    return _count_by_value(
        rows.filter(f"{column} NOT IN ({sql_string_list(accepted)})"), column
    )


def rising_steps(rows: DataFrame, column: str, position: str) -> DataFrame:
    """Return rows where ``column`` exceeds its value at the previous ``position``."""
    lagged = rows.selectExpr(
        f"{position} + 1 AS {position}", f"{column} AS value_before"
    )
    return rows.join(lagged, position).filter(f"{column} > value_before")


def _count_by_value(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).agg(*to_aliased_columns(occurrences="count(*)"))


@dataclass(frozen=True)
class Expectations:
    """Column constraints for a single model.

    ``accepted_values`` maps a column to its allowed values. ``monotonic`` maps a column that must
    be non-increasing to the position column that orders the rows.
    """

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    monotonic: Mapping[str, str] = field(default_factory=dict)


def check_model(rows: DataFrame, expectations: Expectations) -> DataFrame:
    """Run a model's checks and count ``failures`` per ``check_name`` and ``column_name``."""

    def run_check(
        name: str, check_fn: Callable[..., DataFrame], column: str, *args
    ) -> DataFrame:
        return check_fn(rows, column, *args).select(
            *to_aliased_columns(
                check_name=text(name), column_name=text(column), failures="count(*)"
            )
        )

    results = [
        run_check("unique", repeated_values, column) for column in expectations.unique
    ]
    results += [
        run_check("accepted_values", unaccepted_values, *item)
        for item in expectations.accepted_values.items()
    ]
    results += [
        run_check("monotonic", rising_steps, *item)
        for item in expectations.monotonic.items()
    ]
    if expectations.not_null:
        null_counts = count_nulls(rows, expectations.not_null)
        results.append(
            null_counts.selectExpr(
                "'not_null' AS check_name", "column_name", "null_rows AS failures"
            )
        )
    return reduce(DataFrame.unionByName, results)


def check_models(
    models: Mapping[str, DataFrame], expectations: Mapping[str, Expectations]
) -> DataFrame:
    """Apply ``check_model`` to several models in one query plan whose branches run in parallel."""
    results = (
        check_model(models[name], model_expectations).selectExpr(
            f"{text(name)} AS model", "*", "failures = 0 AS passed"
        )
        for name, model_expectations in expectations.items()
    )
    return reduce(DataFrame.unionByName, results)
