"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftworks.functions.expressions import double, to_aliased_columns
from liftworks.operators.common.running import RunningSum, with_running_aggregates
from liftworks.session import materialize


def exact_quantiles(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, **levels: float
) -> DataFrame:
    """Compute each group's ``count``, ``mean`` and one linearly interpolated quantile per level.

    Spark's ``percentile`` collects a whole group in one task. Instead, this computes the rank range
    of each distinct value and interpolates between the values at the two ranks around the quantile.
    """
    value_counts = materialize(
        rows.groupBy(*group_cols, value_col).agg(*to_aliased_columns(copies="count(*)"))
    )
    ranked = with_running_aggregates(
        value_counts,
        group_cols,
        [value_col],
        below=RunningSum("copies"),
        above=RunningSum("copies", after=True),
    )

    def quantile_expr(level: float) -> str:
        position = f"{double(level)} * (below + copies + above - 1)"
        distance = f"greatest(below - {position}, {position} - (below + copies - 1), 0)"
        return f"sum({value_col} * greatest(1 - {distance}, 0))"

    return ranked.groupBy(*group_cols).agg(
        *to_aliased_columns(
            count="sum(copies)",
            mean=f"sum({value_col} * copies) / sum(copies)",
            **{name: quantile_expr(level) for name, level in levels.items()},
        )
    )
