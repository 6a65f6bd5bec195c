"""Validation of experiment definitions."""

from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, double

WEIGHT_TOLERANCE = 0.001


def _with_validation_status(definitions: DataFrame) -> DataFrame:
    is_incomplete = (
        "variants IS NULL OR exists(variants, v -> v.name IS NULL OR v.weight IS NULL)"
    )
    return derive_columns(
        definitions,
        target_metric="coalesce(target_metric, 'purchase')",
        variant_count="coalesce(array_size(variants), 0)",
        weight_sum=f"if({is_incomplete}, NULL, {weight_sum_expr('variants')})",
        status=f"""
            CASE WHEN weight_sum IS NULL THEN 'incomplete'
                 WHEN abs(weight_sum - 1) > {double(WEIGHT_TOLERANCE)} THEN 'bad_weights'
                 WHEN variant_count < 2 THEN 'too_few_variants'
                 WHEN size(array_distinct(variants.name)) < variant_count THEN 'repeated_name'
                 ELSE 'valid' END""",
    )


def weight_sum_expr(variants: str) -> str:
    """Return a SQL expression that sums variant weights in array order."""
    return f"aggregate({variants}, 0D, (total, v) -> total + v.weight)"


def validate_definitions(definitions: DataFrame) -> DataFrame:
    """Report each definition's first validation failure, if any. Weights are not checked for sign."""
    return _with_validation_status(definitions).select(
        "experiment_id", "target_metric", "variant_count", "weight_sum", "status"
    )


def get_valid_definitions(definitions: DataFrame) -> DataFrame:
    """Return the ``experiment_id`` and ``variants`` of definitions that pass validation."""
    return (
        _with_validation_status(definitions)
        .filter("status = 'valid'")
        .select("experiment_id", "variants")
    )


def explode_variants(definitions: DataFrame) -> DataFrame:
    """Explode valid definitions into one row per ``variant``, with its ``weight``."""
    return get_valid_definitions(definitions).selectExpr(
        "experiment_id", "inline(variants) AS (variant, weight)"
    )
