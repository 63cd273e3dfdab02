"""Test the physical plan properties that determine whether a query scales to large tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from patronage.catalog import discover_queries
from patronage.incremental.rollup import daily_rollup_merge
from patronage.incremental.scores import (
    incremental_churn_upsert,
    incremental_ltv_upsert,
)
from patronage.jobs.load import load_batch_gate
from patronage.jobs.refresh import load_then_refresh, refresh_results
from patronage.operators import lookup
from patronage.operators.skew import clear_partitioning_info
from patronage.operators.validation import (
    flag_duplicate_keys,
    screen_once,
    get_existing_keys,
)
from patronage.plans.activity import last_touch_attribution
from patronage.plans.quality import check_double_submissions
from patronage.plans.reports import segment_spend_rollup
from patronage.plans.scores import churn_risk_scores
from patronage.sources.schemas import CUSTOMERS, EVENTS, INBOUND, TRANSACTIONS
from patronage.sources.store import Store
from patronage.sources.tables import read_tables
from patronage.streaming.carts import CartConversion
from patronage.streaming.results import ScoreStream
from patronage.streaming.sessions import EventSessions
from tests.plans import capture_actions, unsplittable_joins
from tests.support import (
    customer,
    event,
    make_purchase,
    make_inbound_record,
    session_settings,
    write_table,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame materialized, collected or written during the test."""
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield capture_actions(monkeypatch, plan_of)


def test_queries_avoid_cross_joins_global_windows_and_python_udfs(
    spark, awkward_dir, plans
):
    with ThreadPoolExecutor(6) as pool:
        plans += list(
            pool.map(
                lambda query: plan_of(query(spark, awkward_dir)),
                discover_queries().values(),
            )
        )
    for plan in plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
        ), plan
        assert not re.search(
            r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
        ), plan


def test_churn_scores_prune_columns_and_aggregate_once_without_joins(
    spark, awkward_dir, plans
):
    churn_risk_scores(spark, awkward_dir)
    max_date_plan, scores_plan = plans
    assert {
        schema.count(":") for schema in re.findall("ReadSchema: (.*)", max_date_plan)
    } == {1}
    assert {
        schema.count(":") for schema in re.findall("ReadSchema: (.*)", scores_plan)
    } == {2}
    assert scores_plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Join|SortAggregate|ObjectHashAggregate", scores_plan)


def test_refresh_scans_recent_activity_customer_ids_once(spark, awkward_dir, plans):
    refresh_results(spark, awkward_dir)
    filters = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<customer_id:string,session_date",
        "".join(plans),
    )
    assert len(filters) == 2
    assert filters[0] == ""
    assert "LessThan(session_date,2016-" in filters[1]


def test_load_then_refresh_scans_loaded_activity_once(spark, tmp_path, a_year, plans):
    load_then_refresh(
        spark, write_tables(tmp_path, a_year | {CUSTOMERS: [*map(customer, "abcde")]})
    )
    scans = re.findall(
        rf"FileScan .*/{EVENTS.name}/v1-.*ReadSchema: struct<(.*)>", "".join(plans)
    )
    columns = [re.findall(r"(\w+):", scan) for scan in scans]
    assert columns == [
        ["event_id"],
        ["event_timestamp"],
        ["customer_id", "event_timestamp"],
    ]


def test_value_window_filter_is_pushed_down(spark, awkward_dir):
    assert "GreaterThanOrEqual(transaction_date" in plan_of(
        segment_spend_rollup(spark, awkward_dir)
    )


def test_inbound_records_are_scanned_and_validated_once(spark, awkward_dir, plans):
    tables = read_tables(spark, awkward_dir)
    flag_duplicate_keys(
        screen_once(tables[INBOUND]), get_existing_keys(tables)
    ).collect()
    assert [plan.count(f"{INBOUND.name}.parquet") for plan in plans] == [1, 0]
    assert "RLIKE" not in plans[1]


def get_scanned_partitions(plans, table_pattern):
    """Return the month partitions scanned for a stored table, asserting that every scan has a partition filter."""
    filters = re.findall(
        rf"/{table_pattern}/write=.*PartitionFilters: \[(.*?)\], PushedFilters",
        "".join(plans),
    )
    assert filters and all(filters)
    return {int(month) for month in re.findall(r"[0-9a-f]/(\d+)", "".join(filters))}


@pytest.fixture
def a_year(monkeypatch):
    """Build one cart event and purchase per month. Saturate the Bloom filter so that only partitioning can prune."""
    monkeypatch.setattr(lookup, "_WORD_INDEX_BITS", 1)
    days = [f"2025-{month:02}-15" for month in range(1, 13)]
    return {
        EVENTS: [event("c", day, "add_to_cart") for day in days],
        TRANSACTIONS: [make_purchase("c", day) for day in days],
    }


def test_incremental_rollup_scans_only_affected_date(spark, tmp_path, a_year, plans):
    late_record = make_inbound_record(
        1, EVENTS, ["late", "c", "login", "2025-03-15T10:00:00"]
    )
    daily_rollup_merge(
        spark, write_tables(tmp_path, a_year | {INBOUND: [late_record]}), increments=1
    )
    assert get_scanned_partitions(plans, "daily_rollup") == {202503}
    assert "GreaterThanOrEqual(activity_date,2025-03-15)" in "".join(plans)


def test_new_scoring_date_scans_only_window_boundary_partitions(
    spark, tmp_path, a_year, plans
):
    next_day_record = make_inbound_record(
        1, EVENTS, ["next", "c", "login", "2025-12-16T10:00:00"]
    )
    incremental_churn_upsert(
        spark,
        write_tables(tmp_path, a_year | {INBOUND: [next_day_record]}),
        increments=1,
    )
    assert get_scanned_partitions(plans, "churn_risk_scores_days") == {202506, 202509}


def test_incremental_ltv_searches_for_max_date_only_after_scoring_date(
    spark, tmp_path, a_year, plans
):
    late_record = make_inbound_record(
        1, EVENTS, ["late", "c", "login", "2025-11-15T10:00:00"]
    )
    data_dir = write_tables(
        tmp_path, a_year | {CUSTOMERS: [*map(customer, "abc")], INBOUND: [late_record]}
    )
    incremental_ltv_upsert(spark, data_dir, increments=1)
    [max_date_plan] = [
        plan
        for plan in plans
        if "max(activity_date" in plan and "/ltv_scores_applied/" in plan
    ]
    assert "GreaterThan(activity_date,2025-12-15)" in max_date_plan
    assert (
        sum("/ltv_scores_totals/" in plan and "LeftAnti" in plan for plan in plans) == 1
    )


@pytest.mark.parametrize("job_type", [EventSessions, CartConversion])
def test_micro_batch_scans_only_affected_month(
    spark, tmp_path, output_dir, a_year, plans, job_type
):
    history = read_tables(spark, write_tables(tmp_path / "history", a_year))
    late_batch = {
        EVENTS: [event("c", "2025-03-15T00:10", "add_to_cart")],
        TRANSACTIONS: [make_purchase("c", "2025-03-16")],
    }
    job = job_type(Store(spark, output_dir), history)
    job.prepare()
    job.apply(job.transform(history))
    plans.clear()
    job.apply(
        job.transform(read_tables(spark, write_tables(tmp_path / "late", late_batch)))
    )
    assert get_scanned_partitions(plans, rf"{job.name}\w*") == {202503}


def test_late_batch_is_aggregated_once_and_merged_once_for_ranking(
    spark, tmp_path, output_dir, a_year, plans
):
    history = read_tables(
        spark,
        write_tables(
            tmp_path / "history", a_year | {CUSTOMERS: [*map(customer, "abc")]}
        ),
    )
    late_batch = read_tables(
        spark, write_tables(tmp_path / "late", {EVENTS: [event("c", "2025-11-15")]})
    )
    job = ScoreStream(Store(spark, output_dir), history)
    job.table().build(job.transform(history), history)
    plans.clear()
    job.table().update(job.transform(late_batch), history[CUSTOMERS].limit(0))
    plan_text = "".join(plans)
    max_date_scan, *aggregate_scans = re.findall(
        rf"/late/{EVENTS.name}\.parquet.*ReadSchema: (.*)", plan_text
    )
    assert "customer_id" not in max_date_scan
    assert len(aggregate_scans) == 2
    assert plan_text.count("LeftAnti") == 1


def test_attribution_splits_skewed_join_on_single_customer_and_date(spark, tmp_path):
    write_tables(
        tmp_path,
        {EVENTS: [event(f"c{i}", "2025-01-01") for i in range(50)]},
        skip=TRANSACTIONS,
    )
    for part in range(4):
        purchases = [
            make_purchase(f"c{max(0, i - 2000)}", "2025-01-02") for i in range(2050)
        ]
        write_table(
            tmp_path / f"{TRANSACTIONS.name}.parquet" / f"{part}.parquet",
            TRANSACTIONS,
            purchases,
        )
    with session_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        attributed_df = last_touch_attribution(spark, tmp_path)
        assert {row.days_before for row in attributed_df.collect()} == {1}
    assert "skew=true" in plan_of(attributed_df)


@pytest.mark.parametrize(
    ("before", "after"), [(True, True), (True, False), (False, True)]
)
def test_skewed_join_is_split_only_if_partitioning_is_not_shared_with_aggregates(
    spark, before, after
):
    df = spark.range(0, 20_000, 1, 4).select(
        F.greatest("id", F.lit(19_900)).alias("key"), "id"
    )
    counts_df = df.groupBy("key").count()
    joined_df = df.join(
        clear_partitioning_info(counts_df, "key") if before else counts_df, "key"
    )
    sums_df = (
        (clear_partitioning_info(joined_df, "key") if after else joined_df)
        .groupBy("key", "count")
        .agg(F.sum("id"))
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        assert unsplittable_joins(sums_df) == ([] if before and after else ["key"])
        assert min(sums_df.collect()) == (19_900, 19_901, sum(range(19_901)))
    assert ("skew=true" in plan_of(sums_df)) == (before and after)


@pytest.mark.parametrize(
    ("query", "unique_keys"),
    [(check_double_submissions, set()), (load_batch_gate, {"batch_id"})],
)
def test_joins_on_potentially_skewed_keys_are_splittable(
    spark, awkward_dir, monkeypatch, query, unique_keys
):
    unsplittable_keys = capture_actions(monkeypatch, unsplittable_joins)
    query(spark, awkward_dir).collect()
    assert set().union(*unsplittable_keys) == unique_keys
