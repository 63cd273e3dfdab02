"""Test the refresh job's output tables, ledger, run log and recovery from an interruption at any point."""

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronage.jobs.journal import Journal
from patronage.jobs.load import ROW_COUNTS_TABLE, table_row_counts
from patronage.jobs.refresh import (
    RefreshJob,
    RefreshResults,
    load_then_refresh,
    refresh_results,
)
from patronage.operators.activity import MONTHLY_VIEW
from patronage.operators.ledger import STEP_NAMES
from patronage.plans.runs import ledger_log_reconcile, pending_steps, step_reliability
from patronage.sources.schemas import CUSTOMERS, EVENTS, INBOUND, TRANSACTIONS
from patronage.sources.store import Store
from patronage.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    customer,
    event,
    make_inbound_record,
    write_tables,
)

STATEMENTS = {
    "cohort_retention_results": "cohort_retention",
    "ltv_scores": "ltv_scores",
    "churn_risk_scores": "churn_risk_scores",
}


class FailingValueScores(RefreshResults):
    def value(self):
        return (
            super()
            .value()
            .withColumn("rfm_total", F.raise_error("made-up fault").cast("int"))
        )


@pytest.fixture
def reopen(spark, awkward_dir, output_dir):
    """Return a factory that creates a RefreshJob from persisted state only."""
    return lambda results=RefreshResults: RefreshJob(
        results(read_tables(spark, awkward_dir)), Store(spark, output_dir)
    )


def read_log_entries(output_dir):
    return [
        json.loads(path.read_text())
        for path in sorted(Path(output_dir, "log").glob("*.jsonl"))
    ]


def steps(job, run_id):
    return sorted(job.status(run_id).collect(), key=lambda row: row.step_order)


def assert_results_match_sql(store, data_dir):
    for table, statement in STATEMENTS.items():
        assert_matches_sql(store.read(table), data_dir, statement)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_refresh_writes_result_tables_and_records_each_step(
    spark, request, tables, output_dir
):
    data_dir = request.getfixturevalue(tables)
    ledger = sorted(
        refresh_results(spark, data_dir, output_dir).collect(),
        key=lambda row: row.step_order,
    )
    store = Store(spark, output_dir)
    assert_results_match_sql(store, data_dir)

    [run_id] = {row.run_id for row in ledger}
    assert re.match(r"run_\d{8}T\d{6}", run_id)
    assert [(row.step_name, row.status) for row in ledger] == [
        (name, "COMPLETED") for name in STEP_NAMES
    ]
    expected_outputs = [
        (None, None),
        *[(table, store.read(table).count()) for table in STATEMENTS],
    ]
    assert [(row.result_table, row.row_count) for row in ledger] == expected_outputs
    expected_events = [
        "pipeline_started",
        *["step_started", "step_completed"] * 4,
        "pipeline_completed",
    ]
    assert [
        entry["event_type"] for entry in read_log_entries(output_dir)
    ] == expected_events


def test_step_failure_halts_run_and_keeps_previous_tables_readable(
    reopen, awkward_dir, output_dir
):
    first_run_id = reopen().run()
    with pytest.raises(Exception, match="made-up fault"):
        reopen(FailingValueScores).run()

    job = reopen()
    failed_run_id = job.incomplete_run()
    ledger = steps(job, failed_run_id)
    assert failed_run_id != first_run_id
    assert [row.status for row in ledger] == [
        "COMPLETED",
        "COMPLETED",
        "FAILED",
        "PENDING",
    ]
    assert "made-up fault" in ledger[2].error_message
    assert ledger[2].completed_at > ledger[2].started_at
    assert read_log_entries(output_dir)[-1]["event_type"] == "step_failed"
    assert_results_match_sql(job.store, awkward_dir)
    assert (
        dict(job.readable_rows().collect())["ltv_scoring"]
        == job.store.read("ltv_scores").count()
    )


def test_run_monitoring_queries_read_journal(spark, reopen, output_dir):
    with pytest.raises(Exception, match="made-up fault"):
        reopen(FailingValueScores).run()
    remaining_steps = sorted(
        row[2:] for row in pending_steps(spark, output_dir).collect()
    )
    assert remaining_steps == [(3, "FAILED", True), (4, "PENDING", False)]
    assert [
        row.step_name
        for row in step_reliability(spark, output_dir).collect()
        if row.failed
    ] == ["ltv_scoring"]
    assert ledger_log_reconcile(spark, output_dir).select(
        "step_name", "finding"
    ).collect() == [("churn_risk_score", "not_in_log")]


def test_resume_skips_completed_steps(spark, reopen, awkward_dir, output_dir):
    with pytest.raises(Exception, match="made-up fault"):
        reopen(FailingValueScores).run()
    spark.catalog.dropTempView(MONTHLY_VIEW)
    job = reopen()
    failed_run_id = job.incomplete_run()
    original_files = job.store.read("cohort_retention_results").inputFiles()

    assert job.run(resume=True) == failed_run_id
    assert {(row.status, row.error_message) for row in steps(job, failed_run_id)} == {
        ("COMPLETED", None)
    }
    expected = zip(STEP_NAMES, [1, 1, 2, 1], [True, True, False, False], strict=True)
    assert sorted(job.attempts(failed_run_id).collect()) == sorted(expected)
    assert "resume_started" in [
        entry["event_type"] for entry in read_log_entries(output_dir)
    ]
    assert job.store.read("cohort_retention_results").inputFiles() == original_files
    assert spark.catalog.tableExists(MONTHLY_VIEW)
    assert_results_match_sql(job.store, awkward_dir)


@pytest.mark.parametrize(
    ("killed_before", "left"),
    [("step_started", "PENDING"), ("step_completed", "RUNNING")],
)
def test_killed_run_can_be_resumed(reopen, monkeypatch, killed_before, left):
    original_method = getattr(Journal, killed_before)

    def record_or_interrupt(journal, run_id, step, *args):
        if step == "cohort_retention":
            raise KeyboardInterrupt
        original_method(journal, run_id, step, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, killed_before, record_or_interrupt)
        reopen().run()
    job = reopen()
    run_id = job.incomplete_run()
    assert [row.status for row in steps(job, run_id)] == [
        "COMPLETED",
        left,
        "PENDING",
        "PENDING",
    ]
    assert job.run(resume=True) == run_id
    assert job.incomplete_run() is None


def test_resume_without_incomplete_run_starts_new_run(spark, empty_dir, output_dir):
    ledger = refresh_results(spark, empty_dir, output_dir, resume=True).collect()
    assert [row.status for row in ledger] == ["COMPLETED"] * 4
    assert read_log_entries(output_dir)[0]["event_type"] == "resume_noop"


def test_load_then_refresh_is_idempotent(spark, awkward_dir, output_dir):
    load_then_refresh(spark, awkward_dir, output_dir)
    assert_matches_sql(
        load_then_refresh(spark, awkward_dir, output_dir),
        awkward_dir,
        "load_then_refresh",
    )


def test_tables_are_queryable_by_name_after_repeated_or_failed_refresh(
    spark, reopen, awkward_dir, output_dir
):
    for _ in range(2):
        reopen().run()
    assert_matches_sql(spark.table("ltv_scores"), awkward_dir, "ltv_scores")
    spark.catalog.dropTempView("ltv_scores")
    with pytest.raises(Exception, match="made-up fault"):
        reopen(FailingValueScores).run()
    assert_matches_sql(spark.table("ltv_scores"), awkward_dir, "ltv_scores")


def test_step_reliability_excludes_steps_that_never_started(spark, reopen, output_dir):
    with pytest.raises(Exception, match="made-up fault"):
        reopen(FailingValueScores).run()
    assert {
        row.step_name for row in step_reliability(spark, output_dir).collect()
    } == set(STEP_NAMES[:3])


@pytest.mark.parametrize(
    "sent_days", [[], ["2026-01-10"], ["2026-01-10", "2010-03-04"]]
)
def test_refresh_using_dates_from_load_matches_standalone_refresh(
    spark, tmp_path, output_dir, sent_days
):
    inbound = [
        make_inbound_record(i, TRANSACTIONS, [day, "a", day, "10", "home", "web"])
        for i, day in enumerate(sent_days)
    ]
    # Synthetic events with a null timestamp or customer ID, duplicated below.
    events = [
        ("undated", "b", "login", None),
        *[event(None, "2026-01-20") for _ in sent_days],
    ]
    tables = {
        CUSTOMERS: [customer(name, "2010-01-01") for name in "abcde"],
        EVENTS: 2 * events,
        INBOUND: 2 * inbound,
    }
    load_then_refresh(spark, write_tables(tmp_path / "input", tables), output_dir)
    refresh_results(spark, output_dir, str(tmp_path / "separate"))

    combined_store = Store(spark, output_dir)
    standalone_store = Store(spark, str(tmp_path / "separate"))
    for table in STATEMENTS:
        assert_same_rows(
            combined_store.read(table).collect(), standalone_store.read(table).collect()
        )
    retained_count = sum(
        row.retained_customers
        for row in combined_store.read("cohort_retention_results").collect()
    )
    assert retained_count == sent_days.count("2010-03-04")
    assert_same_rows(
        combined_store.read(ROW_COUNTS_TABLE).collect(),
        table_row_counts(spark, output_dir).collect(),
    )
