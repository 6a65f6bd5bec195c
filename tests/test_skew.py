"""Check that skew-handling operators return the same results as their naive equivalents."""

from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from liftworks.operators.common import keys, skew
from liftworks.operators.common.quantiles import exact_quantiles
from liftworks.operators.common.running import (
    NearestNonNull,
    RunningSum,
    with_running_aggregates,
)
from tests.building import make_df, collect_sorted_rows

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def rows():
    """Generate rows with two hot keys (one null), many rare keys and long runs of null values."""
    rng = Random(1)
    hot_keys = ["hot"] * 3 + [None, None]
    return [
        (
            rng.choice(hot_keys) if rng.random() < 0.6 else f"k{rng.randrange(100)}",
            position,
            (
                rng.randrange(50)
                if position < 100 or position > 1100 or position % 400 == 0
                else None
            ),
        )
        for position in range(1200)
    ]


def test_find_heavy_hitters_detects_frequent_keys(spark, rows):
    df = make_df(spark, SCHEMA, rows)
    heavy_hitters = skew.find_heavy_hitters(df, ["key"], share=0.1)
    assert heavy_hitters.total_rows == len(rows)
    assert collect_sorted_rows(
        df.filter(heavy_hitters.predicate).select("key").distinct()
    ) == [("hot",), (None,)]
    assert not skew.find_hot_keys(df, ["key"])


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_match_sequential_scan_per_key(spark, rows, split, request):
    if split:
        request.getfixturevalue("as_if_large")
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        group_rows = list(group)
        for index, row in enumerate(group_rows):
            before = [other[2] for other in group_rows[:index] if other[2] is not None]
            after = [
                other[2] for other in group_rows[index + 1 :] if other[2] is not None
            ]
            nearest = before[-1] if before else None, after[0] if after else None
            expected.append((*row, *nearest, sum(before), sum(after), index))

    result_df = with_running_aggregates(
        make_df(spark, SCHEMA, rows),
        ["key"],
        ["place"],
        previous=NearestNonNull("value"),
        following=NearestNonNull("value", after=True),
        sum_before=RunningSum("value"),
        sum_after=RunningSum("value", after=True),
        rank=RunningSum("1"),
    )
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def test_salted_join_matches_unsalted_join_on_hot_keys(spark, rows, as_if_large):
    left_df = make_df(spark, SCHEMA, rows)
    right_df = make_df(
        spark, "key string, label string", [("hot", "h"), ("k1", "one"), ("other", "o")]
    )
    salted_df = skew.salted_join(left_df, right_df, ["key"], spread_by="place")
    assert "_salt" in salted_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key", "left")
    )


def test_key_prefilter_has_no_false_negatives_and_few_false_positives_under_load(
    spark, monkeypatch
):
    keys_per_word = 10_000_000 / keys.FILTER_WORDS
    monkeypatch.setattr(keys, "FILTER_WORDS", 4096)
    batch_df = spark.range(int(4096 * keys_per_word))
    stored_df = spark.range(200_000)
    filtered_df = keys.prefilter_by_batch_keys(stored_df, batch_df, ["id"])
    assert batch_df.subtract(filtered_df).isEmpty()
    assert filtered_df.subtract(batch_df).count() < 0.01 * stored_df.count()


def test_quantiles_are_exact_for_split_groups(spark, as_if_large):
    rng = Random(2)
    groups = {
        "spread": [rng.expovariate(0.01) for _ in range(700)],
        "ties": [float(rng.randrange(4)) for _ in range(301)],
        "pair": [1.0, 2.0],
        None: [5.0],
    }
    df = make_df(
        spark, "key string, x double", [(k, x) for k, xs in groups.items() for x in xs]
    )
    actual = collect_sorted_rows(
        exact_quantiles(df, ["key"], "x", low=0.0, middle=0.5, high=0.9, top=1.0)
    )
    assert len(actual) == len(groups)
    for key, *summary in actual:
        values = groups[key]
        assert summary == pytest.approx(
            [len(values), np.mean(values), *np.quantile(values, [0, 0.5, 0.9, 1])]
        )
