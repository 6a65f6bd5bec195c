"""Tests for scalar SQL expressions, using Python's standard library as the reference."""

import hashlib
import json
import math
from datetime import UTC, date, datetime
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from liftworks.functions import distributions, formatting, hashing, json_values, utc
from liftworks.functions.expressions import text
from tests.building import make_df
from tests.row_by_row import parse_strict_json


def evaluate_sql_expression(spark, expression, sql_type, values):
    df = make_df(spark, f"x {sql_type}", [(value,) for value in values])
    return df.selectExpr(expression).toArrow().column(0).to_pylist()


def test_string_literals_escape_quotes_and_variable_substitution(spark):
    raw_value = "it's \\ ${spark.app.name}\n%_"
    assert spark.sql(f"SELECT {text(raw_value)}").first()[0] == raw_value


def test_two_sided_p_value(spark):
    z_scores = [step / 50 for step in range(-500, 2500)]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    actual = evaluate_sql_expression(
        spark, distributions.two_sided_p_value("x"), "double", z_scores
    )
    assert actual == pytest.approx(expected, abs=1e-14)
    assert actual == pytest.approx(expected, rel=1e-7, abs=1e-300)


def test_normal_quantile(spark):
    confidence_levels = [step / 200 for step in range(1, 200)] + [
        1 - 10**-power for power in range(3, 16)
    ]
    expected = [-NormalDist().inv_cdf((1 - level) / 2) for level in confidence_levels]
    actual = evaluate_sql_expression(
        spark, distributions.critical_z("x"), "double", confidence_levels
    )
    assert actual == pytest.approx(expected, rel=1e-13)


@pytest.mark.parametrize(
    ("degrees", "statistic", "tail"),
    [
        (1, 3.841459, 0.05),
        (2, 5.991465, 0.05),
        (3, 16.266236, 0.001),
        (4, 9.487729, 0.05),
        (7, 18.475307, 0.01),
        (100, 124.342113, 0.05),
        (4000, 3999.333353, 0.5),
        (3, 0.0, 1.0),
        (2, 1e9, 0.0),
    ],
)
def test_chi_square_sf_matches_tabulated_values(spark, degrees, statistic, tail):
    expression = distributions.chi_square_sf("x", str(degrees))
    assert evaluate_sql_expression(spark, expression, "double", [statistic]) == [
        pytest.approx(tail, abs=1e-7)
    ]


def test_assignment_bucket_uses_unsigned_sha256_prefix(spark):
    user_ids = [f"user_{i}" for i in range(5000)] + ["", " ", "größe🙂"]
    digests = [
        hashlib.sha256(f"按钮:{user_id}".encode()).digest() for user_id in user_ids
    ]
    actual = evaluate_sql_expression(
        spark, hashing.assignment_bucket("'按钮'", "x"), "string", user_ids
    )
    assert actual == [int.from_bytes(digest[:8]) / 2**64 for digest in digests]


def test_formatting_rounds_half_away_from_zero_and_preserves_sign(spark):
    values = [0.00125, -0.00125, -0.00001, 0.0, -0.0, 0.1235, 0.0145]
    assert evaluate_sql_expression(
        spark, formatting.format_signed_fixed("x", 4), "double", values
    ) == [
        "+0.0013",
        "-0.0013",
        "-0.0000",
        "+0.0000",
        "+0.0000",
        "+0.1235",
        "+0.0145",
    ]
    assert evaluate_sql_expression(
        spark, formatting.format_signed_percent("x", 1), "double", values + [1e9]
    ) == [
        "+0.1%",
        "-0.1%",
        "-0.0%",
        "+0.0%",
        "+0.0%",
        "+12.4%",
        "+1.5%",
        "+100000000000.0%",
    ]


def test_utc_functions_ignore_session_time_zone(spark, distant_time_zone):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 3, 3, tzinfo=UTC),
    ]
    assert evaluate_sql_expression(
        spark, utc.utc_date("x"), "timestamp", timestamps
    ) == [t.date() for t in timestamps]
    assert evaluate_sql_expression(
        spark, utc.utc_week("x"), "timestamp", timestamps
    ) == [
        date(1969, 12, 29),
        date(2025, 3, 3),
    ]
    assert evaluate_sql_expression(
        spark, utc.utc_hour("x"), "timestamp", timestamps
    ) == [
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        timestamps[1],
    ]


_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-999, 999)
    | st.text('ab}{"\\\n é', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from("ab"), children),
    max_leaves=4,
)


@st.composite
def _corrupted_json(draw):
    """Generate a synthetic JSON object string with a small mutation that may make it invalid."""
    valid_json = json.dumps(
        draw(st.dictionaries(st.sampled_from("abc"), _JSON_VALUES, min_size=1))
    )
    start = draw(st.integers(0, len(valid_json)))
    replacement = draw(
        st.sampled_from(
            ["", " ", "\t", ",", "}", "]", "{}", "'", '"', "0", "NaN", "\\"]
        )
    )
    return (
        valid_json[:start] + replacement + valid_json[start + draw(st.integers(0, 1)) :]
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_corrupted_json(), min_size=60, max_size=60))
def test_json_parsing_matches_strict_python_parser(spark, texts):
    def get_expected_field(document):
        value = document.get("a") if isinstance(document, dict) else None
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    documents = [parse_strict_json(raw_json) for raw_json in texts]
    json_values.allow_duplicate_keys(spark)
    is_object = evaluate_sql_expression(
        spark, f"{json_values.parse_strict_object('x')} IS NOT NULL", "string", texts
    )
    assert is_object == [isinstance(document, dict) for document in documents]
    for expression in (
        json_values.extract_field("x", "a"),
        json_values.extract_fields("x", "a", "b"),
    ):
        assert evaluate_sql_expression(spark, expression, "string", texts) == list(
            map(get_expected_field, documents)
        )


def test_extracts_field_from_large_json(spark):
    large_json = json.dumps(
        {"trace": 'a "line"\n' * 200_000, "list": ["x"] * 200_000, "a": "end"}
    )
    assert evaluate_sql_expression(
        spark, json_values.extract_field("x", "a"), "string", [large_json]
    ) == ["end"]
