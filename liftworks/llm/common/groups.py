"""Add group-level aggregates to rows, even when groups are heavily skewed."""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import to_aliased_columns


def with_group_aggregates(
    df: DataFrame, key: str, having: str = "true", **aggregates: str
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, keeping only groups that satisfy ``having``.

    A window would send all rows of a hot key to one task, so this uses partial aggregation and
    joins the result back. Adaptive query execution splits a skewed join only if it shuffles both
    sides itself, so the key is passed through an aggregate function to hide the aggregated side's
    existing partitioning from the planner.
    """
    aggregated_df = df.groupBy(*to_aliased_columns(_group=key)).agg(
        *to_aliased_columns(**{key: f"max({key})"}, **aggregates)
    )
    return df.join(aggregated_df.drop("_group").filter(having), key)
