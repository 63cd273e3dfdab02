"""Test scores, score history and cohort retention on hand-computed cases, and how they are published."""

from collections import Counter
from datetime import date
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.functions.rules import TIERS, Rules
from patronage.operators.cohorts import Cohorts
from patronage.operators.tenure import CUSTOMER_PROFILES
from patronage.plans.activity import monthly_activity
from patronage.plans.history import churn_tier_history
from patronage.plans.quality import check_stored_constraints
from patronage.plans.retention import cohort_retention
from patronage.plans.scores import churn_risk_scores, ltv_scores, scores_as_of
from patronage.plans.tenure import assign_weighted_groups, project_activity_decay
from patronage.sources.schemas import CUSTOMERS, EVENTS, TRANSACTIONS
from patronage.sources.store import Store
from tests.support import (
    assert_same_rows,
    customer,
    day,
    event,
    make_purchase,
    run_sql,
    fetch_sql_rows,
    write_tables,
)


def read_rows_in_file_order(df):
    """Read a published table's rows from its Parquet files, in file path order."""
    return [
        row
        for path in sorted(df.inputFiles())
        for row in pq.read_table(path).to_pylist()
    ]


@pytest.mark.parametrize(
    ("size", "retained", "percentages", "changes"),
    [
        (6, [4, 2, 0], [66.7, 33.3, 0.0], [None, -33.4, -33.3]),
        (16, [2, 1, 4], [12.5, 6.3, 25.0], [None, -6.3, 18.7]),
        (5, [0, 0, 0], [0.0, 0.0, 0.0], [None, 0.0, 0.0]),
        (4, [4, 4, 4], [], []),
    ],
)
def test_retention_change_is_exact_pct_minus_previous_rounded_pct(
    spark, tmp_path, size, retained, percentages, changes
):
    events = [
        event(f"c{n}", f"2025-0{month}-02")
        for month, count in enumerate(retained, 1)
        for n in range(count)
    ]
    write_tables(
        tmp_path,
        {
            CUSTOMERS: [customer(f"c{n}", "2025-01-20") for n in range(size)],
            EVENTS: events,
        },
    )
    rows = read_rows_in_file_order(
        cohort_retention(spark, tmp_path, cohorts=Cohorts(max_offset=2))
    )
    assert [row["retention_pct"] for row in rows] == percentages
    assert [row["pct_point_change_vs_prev_month"] for row in rows] == changes


def test_orphan_event_sets_scoring_date_and_boundary_counts_in_both_periods(
    spark, tmp_path
):
    events = [event("known", "2025-10-01T23:59:59"), event("unknown", "2025-12-31")]
    write_tables(
        tmp_path, {CUSTOMERS: [customer("known"), customer("never")], EVENTS: events}
    )
    expected = [
        ("known", 91, 1, 1, 0.0, "CRITICAL"),
        ("never", None, 0, 0, None, "HEALTHY"),
    ]
    assert_same_rows(churn_risk_scores(spark, tmp_path).collect(), expected)
    rules = Rules(
        critical_silence_days=120, disjoint_periods=True, never_active_worst=True
    )
    expected = [
        ("known", 91, 1, 0, None, "AT_RISK"),
        ("never", None, 0, 0, None, "CRITICAL"),
    ]
    assert_same_rows(
        churn_risk_scores(spark, tmp_path, rules=rules).collect(), expected
    )


def test_six_month_window_can_span_seven_calendar_months(spark, tmp_path):
    purchases = [
        make_purchase("c", f"2025-{month:02}-15") for month in range(5, 13)
    ] + [make_purchase("c", "2025-06-14")]
    write_tables(tmp_path, {CUSTOMERS: [customer("c")], TRANSACTIONS: purchases})
    assert ltv_scores(spark, tmp_path).collect() == [
        ("c", 0, 7, 700.0, 1, 5, 1, 1, 7, "Developing", 700.0)
    ]


def test_customers_without_activity_are_scored(spark, tmp_path):
    write_tables(tmp_path, {CUSTOMERS: [customer(f"c{i}") for i in range(7)]})
    scores = sorted(ltv_scores(spark, tmp_path).collect())
    assert [row.f_score for row in scores] == [1, 1, 2, 2, 3, 4, 5]
    assert [row.r_score for row in scores] == [5, 5, 4, 4, 3, 2, 1]


def test_spend_ranking_preserves_decimal_precision_for_large_totals(spark, tmp_path):
    purchases = [
        make_purchase(customer_id, "2025-12-01", "9999999999999999.99")
        for customer_id in "ab" * 20
    ]
    purchases.append(make_purchase("a", "2025-12-01", "0.01"))
    write_tables(
        tmp_path, {CUSTOMERS: [customer("a"), customer("b")], TRANSACTIONS: purchases}
    )
    assert {
        row.customer_id: row.m_score for row in ltv_scores(spark, tmp_path).collect()
    } == {"a": 2, "b": 1}


@pytest.mark.usefixtures("as_on_a_cluster")
def test_published_tables_are_sorted_and_record_row_count(
    spark, sample_dir, output_dir
):
    values = [
        row["estimated_ltv_inr"]
        for row in read_rows_in_file_order(ltv_scores(spark, sample_dir, output_dir))
    ]
    assert values == sorted(values, reverse=True)
    risk_sort_keys = [
        (
            TIERS.index(row["churn_risk_tier"]),
            1 if row["recency_days"] is None else -row["recency_days"],
        )
        for row in read_rows_in_file_order(
            churn_risk_scores(spark, sample_dir, output_dir)
        )
    ]
    assert risk_sort_keys == sorted(risk_sort_keys)
    assert Store(spark, output_dir).marks["ltv_scores_rows_published"] == len(values)


def test_monthly_activity_registers_sql_views(spark, sample_dir):
    monthly_activity(spark, sample_dir)
    views = {
        "customer_activity_unified": "unified_activity",
        "customer_monthly_activity": "monthly_activity",
    }
    for view, statement in views.items():
        assert spark.sql(f"SELECT count(*) FROM {view}").collect() == fetch_sql_rows(
            sample_dir, statement, "count(*)"
        )


@pytest.mark.parametrize(
    "rules", [Rules(trend_months=1), Rules(trend_months=5, disjoint_periods=True)]
)
def test_history_matches_as_of_scores_with_custom_rules(spark, awkward_dir, rules):
    columns = "customer_id", "recency_days", "activity_change_pct", "churn_risk_tier"
    history_df = churn_tier_history(spark, awkward_dir, rules=rules)
    for month_end in map(day, ["2025-02-28", "2025-03-31", "2025-07-31"]):
        expected = (
            scores_as_of(spark, awkward_dir, month_end, rules)
            .select(*columns)
            .collect()
        )
        assert_same_rows(
            history_df.filter(F.col("month_end") == month_end)
            .select(*columns)
            .collect(),
            expected,
        )


def test_single_month_end_snapshot_can_be_overwritten(spark, tmp_path, output_dir):
    customers = [customer("c")]
    events = [event("c", "2025-01-05"), event("c", "2025-03-31")]
    first_dir = write_tables(tmp_path / "first", {CUSTOMERS: customers, EVENTS: events})
    second_dir = write_tables(
        tmp_path / "second",
        {CUSTOMERS: customers, EVENTS: [*events, event("c", "2025-01-25")]},
    )
    churn_tier_history(spark, first_dir, output_dir)
    history_df = churn_tier_history(
        spark, second_dir, output_dir, month_end=date(2025, 2, 28)
    )
    assert [row.recency_days for row in sorted(history_df.collect())] == [26, 34, 0]
    with pytest.raises(ValueError, match="last day"):
        churn_tier_history(spark, second_dir, output_dir, month_end=date(2025, 2, 27))


def test_full_backfill_drops_month_ends_after_scoring_date(spark, tmp_path, output_dir):
    customers = [customer("c")]
    events = [event("c", "2025-03-31"), event("c", "2025-09-30")]
    churn_tier_history(
        spark,
        write_tables(tmp_path / "misdated", {CUSTOMERS: customers, EVENTS: events}),
        output_dir,
    )
    corrected_dir = write_tables(
        tmp_path / "mended", {CUSTOMERS: customers, EVENTS: events[:1]}
    )
    assert churn_tier_history(spark, corrected_dir, output_dir).count() == 3


def test_stored_constraint_violations_are_counted(spark, tmp_path):
    orphan_event = event("stranger", "2025-01-01")
    write_tables(
        tmp_path,
        {
            CUSTOMERS: [customer("c", segment=None)],
            EVENTS: [orphan_event, orphan_event],
        },
    )
    violations = [
        row
        for row in check_stored_constraints(spark, tmp_path).collect()
        if row.violating_rows
    ]
    expected = [
        (CUSTOMERS.name, "not_null", 1),
        (EVENTS.name, "primary_key", 2),
        (EVENTS.name, "foreign_key", 2),
    ]
    assert_same_rows(violations, expected)


def test_group_assignment_follows_weights_and_depends_only_on_customer_id(
    spark, sample_dir, tmp_path
):
    groups = dict(assign_weighted_groups(spark, sample_dir).collect())
    cohorts = run_sql(
        sample_dir,
        "SELECT list(customer_id) FROM crm_customers GROUP BY ROLLUP (last_day(signup_date))",
    )
    for (members,) in cohorts[1]:
        sizes = Counter(groups[member] for member in members)
        for name, weight, *_ in CUSTOMER_PROFILES:
            assert abs(sizes[name] - len(members) * weight) <= 1 + 5 * sqrt(
                len(members) * weight * (1 - weight)
            )

    subset_ids = sorted(groups, reverse=True)[::7]
    write_tables(tmp_path, {CUSTOMERS: list(map(customer, subset_ids))})
    assert dict(assign_weighted_groups(spark, tmp_path).collect()) == {
        member: groups[member] for member in subset_ids
    }


def test_decay_is_projected_over_every_tenure_month(spark, awkward_dir):
    groups = dict(assign_weighted_groups(spark, awkward_dir).collect())
    expected = [
        (customer_id, month, month_index, name, rate * (1 - decay) ** month_index)
        for customer_id, month, month_index, _ in fetch_sql_rows(
            awkward_dir, "tenure_months"
        )
        for name, _, rate, decay in CUSTOMER_PROFILES
        if name == groups[customer_id]
    ]
    assert_same_rows(project_activity_decay(spark, awkward_dir).collect(), expected)
