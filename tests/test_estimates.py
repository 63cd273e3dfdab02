"""Tests that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations
from math import floor

import pytest

from patronage.plain_sql import render_sql
from patronage.plans import estimates
from patronage.sources.schemas import SOURCE_TAGS
from tests.support import assert_matches_sql, assert_same_rows, run_sql, fetch_sql_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_activity(data_dir, sql):
    return run_sql(
        data_dir, f"WITH activity AS ({render_sql('unified_activity')}) {sql}"
    )[1]


def test_approx_active_customers_within_tolerance(spark, data_dir):
    exact = query_activity(
        data_dir,
        """SELECT kind, date_trunc(kind, activity_date)::DATE, label, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([source, 'all']) AS label FROM activity),
            unnest(['month', 'quarter', 'year']) AS kinds(kind)
        GROUP BY ALL""",
    )
    actual = sorted(estimates.approx_active_customers(spark, data_dir).collect())
    assert actual == [
        (*row, pytest.approx(customers, rel=0.05, abs=2))
        for *row, customers in sorted(exact)
    ]


@pytest.mark.parametrize("size", [estimates.THETA_SIZE, 13])
def test_approx_source_overlap_within_tolerance(spark, data_dir, monkeypatch, size):
    # At the smaller size, the sample data fills the theta sketches and forces them into estimation mode.
    monkeypatch.setattr(estimates, "THETA_SIZE", size)
    ids = dict(
        query_activity(
            data_dir,
            "SELECT source, list(DISTINCT customer_id) FROM activity GROUP BY ALL",
        )
    )
    actual = sorted(estimates.approx_source_overlap(spark, data_dir).collect())
    assert [row[:2] for row in actual] == list(combinations(SOURCE_TAGS, 2))
    for row in actual:
        ids_a = set(ids.get(row.source_a, []))
        ids_b = set(ids.get(row.source_b, []))
        tolerance = max(2, 0.03 * len(ids_a | ids_b))
        assert abs(row.approx_either - len(ids_a | ids_b)) <= tolerance
        assert abs(row.approx_both - len(ids_a & ids_b)) <= tolerance
        assert 0 <= row.approx_both <= row.approx_either


def test_approx_heavy_customers_with_more_ids_than_buckets(spark, large_dir):
    assert_matches_sql(
        estimates.approx_heavy_customers(spark, large_dir),
        large_dir,
        "approx_heavy_customers",
    )


def test_approx_spend_quantiles_within_rank_error(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT product_category, date_trunc('month', transaction_date)::DATE, list(amount::DOUBLE ORDER BY amount)
        FROM customer_transactions WHERE amount > 0 GROUP BY ALL""",
    )
    actual = sorted(estimates.approx_spend_quantiles(spark, data_dir).collect())
    for row, (*key, amounts) in zip(actual, sorted(groups), strict=True):
        assert row[:3] == (*key, len(amounts))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) / len(amounts) <= quantile + 0.005
            assert bisect_right(amounts, estimate) / len(amounts) >= quantile - 0.005


def test_approx_rfm_scores_within_rank_error(spark, data_dir):
    actual = estimates.approx_rfm_scores(spark, data_dir).collect()
    exact = fetch_sql_rows(
        data_dir,
        "ltv_scores",
        "customer_id, recency_days, frequency_months, monetary_6mo_inr",
    )
    assert_same_rows([row[:4] for row in actual], exact)
    metrics = [
        [
            (-1 if row.recency_days is None else row.recency_days, 6 - row.r_score)
            for row in actual
        ],
        [(row.frequency_months, row.f_score) for row in actual],
        [(row.monetary_6mo_inr, row.m_score) for row in actual],
    ]
    for pairs in metrics:
        values, distinct_pairs = sorted(value for value, _ in pairs), sorted(set(pairs))
        assert len(distinct_pairs) == len(set(values))
        assert [quintile for _, quintile in distinct_pairs] == sorted(
            quintile for _, quintile in distinct_pairs
        )
        for value, quintile in distinct_pairs:
            rank = bisect_left(values, value) / len(values)
            tolerance = 0.01 + 1 / len(values)
            assert (
                max(1, 1 + floor(5 * (rank - tolerance)))
                <= quintile
                <= min(5, 1 + floor(5 * (rank + tolerance)))
            )
