"""Tests that approximate aggregations are within tolerance of exact results."""

import math
from liftworks.queries import behavior
from tests.building import collect_sorted_rows
from tests.comparison import connect


def is_within_tolerance(estimate, exact, rel_tolerance):
    return abs(estimate - exact) <= max(rel_tolerance * exact, 2)


def test_approx_users_per_event_type(spark, data_dir):
    exact_rows = (
        connect(data_dir)
        .sql("""SELECT event_type, count(*), count(DISTINCT user_id) FROM raw_events
           GROUP BY ROLLUP (event_type) ORDER BY event_type""")
        .fetchall()
    )
    approx_rows = collect_sorted_rows(behavior.approx_event_summary(spark, data_dir))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert all(
        is_within_tolerance(approx_row[2], exact_row[2], 0.03)
        for approx_row, exact_row in zip(approx_rows, exact_rows)
    )


def test_approx_rolling_users(spark, data_dir):
    exact_rows = (
        connect(data_dir)
        .sql(
            """WITH dated AS (SELECT event_type, event_ts::DATE AS day, user_id FROM raw_events)
           SELECT event_type, ending.day, count(*) FILTER (e.day = ending.day),
                  count(DISTINCT user_id) FILTER (e.day = ending.day),
                  count(DISTINCT user_id) FILTER (e.day > ending.day - 7), count(DISTINCT user_id)
           FROM (SELECT DISTINCT event_type, day FROM dated) ending JOIN dated e USING (event_type)
           WHERE e.day BETWEEN ending.day - 27 AND ending.day GROUP BY ALL ORDER BY ALL"""
        )
        .fetchall()
    )
    approx_rows = collect_sorted_rows(behavior.approx_rolling_users(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert all(
            is_within_tolerance(*pair, 0.05)
            for pair in zip(approx_row[3:], exact_row[3:])
        )


def test_approx_ingest_lag(spark, data_dir):
    exact_rows = (
        connect(data_dir)
        .sql("""SELECT ingested_at::DATE,
                  list_sort(list((epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6))
           FROM raw_events WHERE ingested_at IS NOT NULL GROUP BY ALL ORDER BY ALL""")
        .fetchall()
    )
    approx_rows = collect_sorted_rows(behavior.approx_ingest_lag(spark, data_dir))
    for row, (day, lags) in zip(approx_rows, exact_rows, strict=True):
        assert row[:3] == (day, len(lags), sum(lag > 3600 for lag in lags))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            assert (
                lags[min_rank - 1]
                <= estimate
                <= lags[math.ceil((quantile + 0.005) * len(lags)) - 1]
            )
