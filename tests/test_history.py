"""Tests that activity and month-end rows per task stay bounded as the customer count grows."""

import re

import pytest
from pyspark.sql import functions as F

from patronage.functions.dates import date_literal
from patronage.models.forecast import tier_forecast
from patronage.operators import history
from patronage.operators.customer_base import CustomerBase
from patronage.sources.schemas import CUSTOMERS, EVENTS
from patronage.sources.tables import read_tables
from tests.plans import capture_actions
from tests.support import customer, day, event, write_tables

ACTIVITIES_PER_TASK = 200
MONTHS_PER_TASK = 600


@pytest.fixture
def a_year_of(tmp_path, monkeypatch):
    """Return a factory that writes customers with twelve month-ends each, plus orphan IDs with one event each."""
    monkeypatch.setattr(history, "_MONTHS_PER_TASK", MONTHS_PER_TASK)

    def write_inputs(num_customers, num_orphans=0):
        customers = [customer(f"c{i}") for i in range(num_customers)]
        events = [
            event("c0", "2025-12-31"),
            *[event(f"s{i}", "2025-01-15") for i in range(num_orphans)],
        ]
        return write_tables(tmp_path, {CUSTOMERS: customers, EVENTS: events})

    return write_inputs


def scores_of(spark, data_dir):
    base = CustomerBase(read_tables(spark, data_dir))
    return history.compute_month_end_scores(base.customers, base.activity, base.today)


@pytest.mark.parametrize("customers", [200, 2_000])
def test_month_end_partition_size_is_bounded(spark, a_year_of, customers):
    sizes = dict(
        scores_of(spark, a_year_of(customers))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ).values()
    assert sum(sizes) == 12 * customers
    assert max(sizes) <= 2 * MONTHS_PER_TASK


def test_partition_count_accounts_for_orphan_ids(spark, a_year_of):
    scores_df = scores_of(spark, a_year_of(1, num_orphans=3_000))
    assert scores_df.rdd.getNumPartitions() >= 7 * 3_000 / MONTHS_PER_TASK


def test_forecast_repartitions_and_sorts_month_ends_once(spark, a_year_of, monkeypatch):
    plans = capture_actions(
        monkeypatch, lambda df: df._jdf.queryExecution().executedPlan().toString()
    )
    forecast = (
        tier_forecast(spark, a_year_of(2_000)).filter("months_ahead = 12").collect()
    )
    assert sum(row.expected_customers for row in forecast) == pytest.approx(2_000)
    [transitions_plan] = [plan for plan in plans if "Window" in plan]
    [num_partitions] = re.findall(
        r"hashpartitioning\(customer_id#\d+, (\d+)\)", transitions_plan
    )
    assert int(num_partitions) >= 12 * 2_000 / MONTHS_PER_TASK
    assert transitions_plan.count("Sort [") == 1


@pytest.mark.parametrize("visits", [2_000, 6_000])
def test_forecast_shuffle_partitions_scale_with_activity(
    spark, a_year_of, monkeypatch, visits
):
    monkeypatch.setattr(history, "_ACTIVITIES_PER_TASK", ACTIVITIES_PER_TASK)
    plans = capture_actions(
        monkeypatch, lambda df: df._jdf.queryExecution().executedPlan().toString()
    )
    tier_forecast(spark, a_year_of(1, num_orphans=visits))
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#.*, (\d+)\)", "".join(plans)
    )
    assert min(map(int, partition_counts)) >= visits / ACTIVITIES_PER_TASK


def test_skewed_customer_day_is_preaggregated_across_partitions_and_summed(spark):
    hot_key_rows = [("busy", day("2025-01-15"))]
    activity_df = spark.createDataFrame(
        hot_key_rows * 4_000, "customer_id string, activity_date date"
    ).repartition(40)
    totals_df = (
        history._preaggregate_by_month_part(activity_df, 4_000)
        .groupBy(F.spark_partition_id())
        .sum("activity_rows")
    )
    assert max(dict(totals_df.collect()).values()) <= 3_000

    customers_df = spark.createDataFrame(
        hot_key_rows, "customer_id string, signup_date date"
    )
    scores_df = history.compute_month_end_scores(
        customers_df, activity_df, date_literal("2025-04-30")
    )
    counts = scores_df.select(
        "recency_days", "last_3mo_activity", "prior_3mo_activity"
    ).collect()
    assert sorted(counts) == [
        (16, 4_000, 0),
        (44, 4_000, 0),
        (75, 4_000, 0),
        (105, 0, 4_000),
    ]
