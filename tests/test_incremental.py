"""Tests that incremental updates match a full recompute regardless of batching, failures or reruns."""

from datetime import timedelta

import pytest

from patronage.incremental.hub import crm_upsert
from patronage.incremental.retention import incremental_retention
from patronage.incremental.rollup import daily_rollup_merge
from patronage.incremental.scores import (
    incremental_churn_upsert,
    incremental_ltv_upsert,
)
from patronage.sources.schemas import CUSTOMERS, EVENTS, INBOUND, TRANSACTIONS
from patronage.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    customer,
    day,
    event,
    make_purchase,
    make_inbound_record,
    run_sql,
    stop_at_commit,
    write_tables,
)


@pytest.mark.usefixtures("with_tight_limits")
@pytest.mark.parametrize(
    "query",
    [
        daily_rollup_merge,
        incremental_retention,
        incremental_churn_upsert,
        incremental_ltv_upsert,
    ],
)
def test_failed_update_can_be_retried_with_different_batching(
    spark, awkward_dir, output_dir, query
):
    with stop_at_commit(3):
        query(spark, awkward_dir, output_dir, increments=2)
    assert_matches_sql(
        query(spark, awkward_dir, output_dir, increments=3), awkward_dir, query.__name__
    )


def test_new_customer_backfills_activity_and_brings_cohort_to_minimum_size(
    spark, tmp_path
):
    tables = {
        CUSTOMERS: [customer(f"c{i}") for i in range(4)],
        EVENTS: [event("c0", "2025-01-05"), event("fifth", "2025-02-05")],
        INBOUND: [
            make_inbound_record(
                1, EVENTS, ["again", "c0", "login", "2025-01-20T10:00:00"]
            ),
            make_inbound_record(
                2, CUSTOMERS, ["fifth", "2025-01-31", "smb", "North", "organic"]
            ),
            make_inbound_record(
                3, EVENTS, ["late", "fifth", "login", "2025-03-20T10:00:00"]
            ),
        ],
    }
    retention_rows = sorted(
        incremental_retention(spark, write_tables(tmp_path, tables)).collect()
    )
    assert [row.retained_customers for row in retention_rows] == [1, 1, 1] + [0] * 10
    assert {row.change_kind for row in retention_rows} == {"inserted"}


def test_expired_days_reenter_window_when_window_start_moves_back(spark, tmp_path):
    tables = {
        CUSTOMERS: [customer("c")],
        TRANSACTIONS: [
            make_purchase("c", date)
            for date in ("2025-02-28", "2025-03-01", "2025-03-02", "2025-08-31")
        ],
        INBOUND: [
            make_inbound_record(
                1, EVENTS, ["next", "c", "login", "2025-09-01T10:00:00"]
            )
        ],
    }
    [score] = incremental_ltv_upsert(
        spark, write_tables(tmp_path, tables), increments=1
    ).collect()
    assert score.monetary_6mo_inr == 300


def test_late_arriving_rows_rescore_only_affected_customers(
    spark, tmp_path, output_dir
):
    tables = {
        CUSTOMERS: [customer(customer_id) for customer_id in "abc"],
        EVENTS: [event("a", "2025-12-31"), event("b", "2025-01-05")],
        INBOUND: [
            make_inbound_record(
                1, EVENTS, ["late", "b", "login", "2025-12-01T10:00:00"]
            )
        ],
    }
    data_dir = write_tables(tmp_path / "input", tables)
    scores_df = incremental_churn_upsert(spark, data_dir, output_dir, increments=1)
    assert_matches_sql(scores_df, data_dir, "incremental_churn_upsert")
    rewritten = run_sql(
        data_dir,
        f"SELECT customer_id FROM '{output_dir}/churn_risk_scores/v2-*/*.parquet'",
    )
    assert rewritten[1] == [("b",)]


def test_totals_stay_exact_across_small_and_large_date_advances(spark, tmp_path):
    purchase_dates = [day("2025-08-29") - timedelta(3 * offset) for offset in range(80)]
    event_dates = [
        "2025-08-30",
        "2025-08-31",
        "2025-09-01",
        "2025-09-20",
        "2025-12-31",
        "2026-02-10",
    ]
    tables = {
        CUSTOMERS: [customer(f"c{i}") for i in range(12)],
        TRANSACTIONS: [
            make_purchase(f"c{i % 13}", str(date))
            for i, date in enumerate(purchase_dates)
        ],
    }
    for count in 2, 4, 6:
        records = [
            make_inbound_record(i, EVENTS, [date, "c0", "login", f"{date}T10:00:00"])
            for i, date in enumerate(event_dates[:count])
        ]
        data_dir = write_tables(tmp_path / str(count), tables | {INBOUND: records})
        for query in incremental_churn_upsert, incremental_ltv_upsert:
            scores_df = query(
                spark, data_dir, str(tmp_path / query.__name__), increments=2
            )
            assert_matches_sql(scores_df, data_dir, query.__name__)


def test_increments_set_and_preserve_as_of_date_when_stored_dates_are_null(
    spark, tmp_path
):
    purchases = [("a", "2025-12-01"), ("b", "2025-12-01"), ("b", "2025-07-04")]
    records = [
        make_inbound_record(i, TRANSACTIONS, [f"k{i}", *row, "10", "home", "web"])
        for i, row in enumerate(purchases)
    ]
    tables = {
        CUSTOMERS: [customer(customer_id) for customer_id in "abcd"],
        # Synthetic events with null timestamps; the second also has a null customer ID.
        EVENTS: [("undated", "c", "login", None), ("nameless", None, "login", None)],
        INBOUND: 2 * records,
    }
    scores_df = incremental_ltv_upsert(spark, write_tables(tmp_path, tables))
    metrics_df = scores_df.select(
        "customer_id", "recency_days", "monetary_6mo_inr", "source_diversity", "r_score"
    )
    expected = [
        ("a", 0, 10, 1, 3),
        ("b", 0, 20, 1, 2),
        ("c", None, 0, 1, 5),
        ("d", None, 0, 0, 4),
    ]
    assert sorted(metrics_df.collect()) == expected


def test_crm_upsert_merges_successive_deliveries(spark, tmp_path, output_dir):
    def upsert_changes(dir_name, *changes):
        records = [
            make_inbound_record(
                record_id, CUSTOMERS, [key, "2025-01-01", segment, "North", "organic"]
            )
            for record_id, key, segment in changes
        ]
        data_dir = write_tables(
            tmp_path / dir_name, {CUSTOMERS: [customer("c")], INBOUND: records}
        )
        merged_df = crm_upsert(spark, data_dir, output_dir)
        return sorted(
            merged_df.select("customer_id", "segment", "change_kind").collect()
        )

    upsert_changes("first", (5, "n1", "smb"), (6, "c", "enterprise"))
    with stop_at_commit(2):
        upsert_changes("stopped", (7, "n2", "smb"))
    expected = [
        ("c", "enterprise", "unchanged"),
        ("n1", "smb", "unchanged"),
        ("n2", "smb", "inserted"),
    ]
    assert upsert_changes("second", (7, "n2", "smb"), (4, "c", "outdated")) == expected
    assert Store(spark, output_dir).read(CUSTOMERS.name).count() == 3


def test_crm_upsert_is_idempotent(spark, awkward_dir, tmp_path, output_dir):
    crm_upsert(spark, awkward_dir, output_dir)
    customers = Store(spark, output_dir).read(CUSTOMERS.name).collect()
    _, records = run_sql(awkward_dir, "FROM inbound_records")
    merged_dir = write_tables(
        tmp_path / "merged", {CUSTOMERS: customers, INBOUND: records}
    )
    assert_same_rows(
        crm_upsert(spark, merged_dir).collect(),
        [(*row, "unchanged") for row in customers],
    )
