"""Compare query results with their reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from liftworks.queries.catalog import QUERIES
from liftworks.queries.expected import load_expected_sql, list_sql_queries
from tests.comparison import assert_same_tables, connect, get_executed_plan

# These queries publish views under fixed names, so they must not run concurrently with each other.
VIEW_PUBLISHING_QUERIES = {
    "build_marts",
    "check_models",
    "collect_transform_export",
    "custom_models_and_tests",
}


class TestStatedQueries:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, spark, data_dir, request):
        """Run the selected queries concurrently, since each is too small to use all cores."""

        def run_query(name):
            result_df = QUERIES[name](spark, data_dir)
            return get_executed_plan(result_df), result_df.toArrow()

        names = {
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        }
        with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(
            1
        ) as serial_pool:
            yield {
                name: (
                    serial_pool if name in VIEW_PUBLISHING_QUERIES else parallel_pool
                ).submit(run_query, name)
                for name in sorted(names)
            }

    @pytest.mark.parametrize("name", list_sql_queries())
    def test_query_matches_reference_sql(self, runs, data_dir, name):
        plan, actual = runs[name].result()
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        assert_same_tables(
            actual, connect(data_dir).sql(load_expected_sql(name)).to_arrow_table()
        )


@pytest.mark.parametrize(
    "name",
    [
        "funnel_mart",
        "funnel_export",
        "event_summary",
        "event_breakdown",
        "variant_counts",
    ],
)
def test_row_order_matches_reference_sql(spark, sample_dir, name):
    expected = connect(sample_dir).sql(load_expected_sql(name)).fetchall()
    assert [
        tuple(row) for row in QUERIES[name](spark, sample_dir).collect()
    ] == expected
