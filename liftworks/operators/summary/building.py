"""Build the JSON summary document displayed by dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json

from liftworks.functions.expressions import to_aliased_columns, text
from liftworks.functions.formatting import format_template
from liftworks.operators.experiments.significance import (
    HAS_BOTH_ARMS,
    DEFAULT_RULES,
    DecisionRules,
    round_statistics,
    pivot_arms,
    run_z_test,
)
from liftworks.operators.experiments.wording import with_reason
from liftworks.sources import schemas

_DOCUMENT_TEMPLATE = """\
{{
  "funnel": [{funnel}
  ],
  "experiments": [{experiments}
  ],
  "event_summary": [{event_summary}
  ]
}}"""

# Keys of the value fields, excluding identifiers. _TEXT_KEYS lists the non-numeric ones.
_STEP_KEYS = ("step_order", "users", "conversion_rate_pct", "step_conversion_rate_pct")
_TYPE_KEYS = ("count", "unique_users")
_VARIANT_KEYS = ("users", "conversions", "conversion_rate")
_TEXT_KEYS = ("is_significant", "decision", "reason")


def nest_experiments(
    arms: DataFrame, rules: DecisionRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per experiment with its ``variants``, sorted by name, and its ``analysis``.

    ``analysis`` is null if the control or treatment arm is missing.
    """
    variant_expr = (
        "struct(variant AS name, users, conversions, conversion_rate) AS entry"
    )
    sorted_variants = f"sort_array(collect_list(struct(variant IS NULL AS is_last, {variant_expr}))).entry"
    test_results = round_statistics(
        with_reason(
            run_z_test(pivot_arms(arms, rules=rules, variants=sorted_variants), rules)
        )
    )
    analysis_expr = f"if({HAS_BOTH_ARMS}, struct({', '.join(schemas.ANALYSIS_KEYS)}), NULL) AS analysis"
    return test_results.selectExpr("experiment_id", "variants", analysis_expr)


def build_summary_document(
    funnel: DataFrame, experiments: DataFrame, event_summary: DataFrame
) -> DataFrame:
    """Return one row whose JSON ``body`` has an entry per funnel step, experiment and event type.

    Null names are serialized as ``null``, while a missing analysis is omitted.
    """

    def json_expr(*fields: str) -> str:
        return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"

    def select_entries(
        df: DataFrame, section: str, rank: str, name: str, entry: str
    ) -> DataFrame:
        return df.select(
            *to_aliased_columns(
                section=text(section), rank=f"bigint({rank})", name=name, entry=entry
            )
        )

    experiment_json = f"""if(analysis IS NULL, {json_expr("experiment_id", "variants")},
                        {json_expr("experiment_id", "variants", "analysis")})"""
    event_type_json = json_expr("event_type", "event_count AS count", "unique_users")
    nulls_last = "experiment_id IS NULL"
    all_entries = (
        select_entries(
            funnel, "funnel", "step_order", "step", json_expr(*funnel.columns)
        )
        .union(
            select_entries(
                experiments, "experiments", nulls_last, "experiment_id", experiment_json
            )
        )
        .union(
            select_entries(
                event_summary,
                "event_summary",
                "-event_count",
                "event_type",
                event_type_json,
            )
        )
    )

    def section_expr(section: str) -> str:
        line_expr = r"concat('\n    ', entry) AS line"
        entries_expr = f"collect_list(struct(rank, name, {line_expr})) FILTER (WHERE section = {text(section)})"
        return f"array_join(sort_array({entries_expr}).line, ',')"

    body_expr = format_template(
        _DOCUMENT_TEMPLATE,
        **{section: section_expr(section) for section in schemas.SUMMARY_SECTIONS},
    )
    return all_entries.selectExpr(f"{body_expr} AS body")


def flatten_summary_documents(documents: DataFrame) -> DataFrame:
    """Parse well-formed exports with the summary schema and flatten them to one row per value."""
    step_expr = _value_rows_expr("funnel", "e.step", "e", _STEP_KEYS)
    event_type_expr = _value_rows_expr("event_summary", "e.event_type", "e", _TYPE_KEYS)
    variant_expr = _value_rows_expr(
        "variants", "e.experiment_id", "v", _VARIANT_KEYS, variant="v.name"
    )
    analysis_expr = _value_rows_expr(
        "analysis", "e.experiment_id", "e.analysis", schemas.ANALYSIS_KEYS
    )
    parsed = documents.select(from_json("body", schemas.SUMMARY).alias("summary"))
    return parsed.select("summary.*").selectExpr(
        f"""inline(flatten(concat(
            transform(funnel, e -> {step_expr}),
            transform(event_summary, e -> {event_type_expr}),
            transform(experiments, e -> flatten(transform(e.variants, v -> {variant_expr}))),
            transform(filter(experiments, e -> e.analysis IS NOT NULL), e -> {analysis_expr}))))"""
    )


def _value_rows_expr(
    section: str, item: str, entry: str, keys: Sequence[str], variant: str = "NULL"
) -> str:
    """Build a SQL array with one ``flatten_summary_documents`` row for each key of an entry."""

    def row_expr(key: str) -> str:
        value = f"{entry}.{key}"
        number_value, text_value = (
            ("NULL", value) if key in _TEXT_KEYS else (value, "NULL")
        )
        return f"""named_struct(
            'section', '{section}', 'item', {item}, 'variant', string({variant}), 'field', '{key}',
            'number_value', double({number_value}), 'text_value', string({text_value}))"""

    return f"array({', '.join(map(row_expr, keys))})"
