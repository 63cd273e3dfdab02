"""Test that each query with a plain SQL equivalent returns the same schema and rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage.catalog import discover_queries
from patronage.plain_sql import render_sql, list_statement_names
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    run_sql,
    session_settings,
)

QUERIES = discover_queries()
STATEMENTS = {name: name for name in QUERIES if name in list_statement_names()} | {
    "stream_cohort_retention": "cohort_retention",
    "stream_ledger_upsert": "ledger_upsert",
}
SETTINGS = {"sample_dir": {}, "awkward_dir": CLUSTER_LIKE_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="module", params=SETTINGS)
def runs(request, spark):
    """Yield a data directory and a future per selected query. Small queries mostly wait, so run them concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df.dtypes, df.collect()

    with session_settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        query_names = [
            params["name"]
            for params in selected_params
            if params["runs"] == request.param
        ]
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(runs, name):
    data_dir, futures = runs
    dtypes, rows = futures[name].result()
    expected_dtypes, expected_rows = run_sql(data_dir, render_sql(STATEMENTS[name]))
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)
