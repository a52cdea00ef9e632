"""Test every SQL-expressible query against its SQL specification on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from billdock import specification
from billdock.catalog import named_queries
from tests.comparison import assert_matches_spec, fetch_spec_rows

QUERIES = named_queries()
QUERIES_WITH_SPECS = {
    name: query for name, query in QUERIES.items() if name in specification.names()
} | {
    # Drop columns the SQL cannot reproduce: arbitrarily ordered line IDs, run timestamps and learned segments.
    "loaded_lines": lambda spark, data_dir: QUERIES["bill_line_load"](
        spark, data_dir
    ).drop("id"),
    "loaded_notes": lambda spark, data_dir: QUERIES["bill_note_load"](
        spark, data_dir
    ).drop("noted_at"),
    "billing_profiles": lambda spark, data_dir: QUERIES["provider_billing_segments"](
        spark, data_dir
    ).drop("segment"),
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one dataset, keyed by query name.

    The comparisons run concurrently because they spend most of their time waiting on small Spark jobs.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare_to_spec(name: str) -> None:
        assert_matches_spec(QUERIES_WITH_SPECS[name](spark, data_dir), data_dir, name)

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare_to_spec, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_spec(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_sql_spec_returns_rows_for_edge_case_tables(awkward_dir, name):
    assert fetch_spec_rows(awkward_dir, name)
