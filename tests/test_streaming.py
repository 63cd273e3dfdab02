"""Tests for streaming jobs with out-of-order data, failures and restarts."""

import random
from itertools import count

import pytest
from pyspark.sql import functions as F

from patronage.catalog import discover_stream_jobs
from patronage.sources.schemas import (
    CUSTOMERS,
    EVENTS,
    INBOUND,
    LEDGER_WRITES,
    TRANSACTIONS,
)
from patronage.sources.store import Store
from patronage.sources.tables import read_tables
from patronage.streaming.activity import InboundActivity
from patronage.streaming.carts import CartConversion
from patronage.streaming.results import RetentionStream, ScoreStream
from patronage.streaming.runner import follow
from patronage.streaming.runs import LedgerStream
from patronage.streaming.sessions import EventSessions, stream_event_sessions
from patronage.streaming.winback import WinbackAlerts
from tests.support import (
    assert_matches_sql,
    customer,
    day,
    event,
    moment,
    make_purchase,
    make_inbound_record,
    run_sql,
    stop_at_commit,
    write_table,
    write_tables,
)

STATEMENTS = {
    "inbound_activity": "stream_inbound_activity",
    "monthly_activity": "stream_monthly_activity",
    "cart_conversion": "stream_cart_conversion",
    "cohort_retention_results": "cohort_retention",
    "customer_scores": "stream_customer_scores",
    "run_ledger": "ledger_upsert",
    "run_states": "stream_run_monitor",
    "event_sessions": "stream_event_sessions",
    "winback_alerts": "stream_winback_alerts",
}


@pytest.fixture
def deliver(spark, tmp_path, output_dir):
    """Return a helper that writes landing files, processes them with a new job instance and reads its output."""
    file_ids = count()

    def write_and_run(job_type, static_dir, rows_by_table):
        for table, rows in rows_by_table.items():
            write_table(
                tmp_path / "landing" / table.name / f"{next(file_ids)}.parquet",
                table,
                rows,
            )
        job = job_type(Store(spark, output_dir), read_tables(spark, static_dir))
        follow(job, str(tmp_path / "landing"))
        return job.read()

    return write_and_run


@pytest.mark.usefixtures("with_tight_limits")
@pytest.mark.parametrize("name", discover_stream_jobs())
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    deliver, awkward_dir, name
):
    job_type = discover_stream_jobs()[name]
    input_rows = {
        table: run_sql(awkward_dir, f"FROM {table.name}")[1]
        for table in job_type.inputs
    }
    shuffled = {
        table: random.Random(1).sample(rows, len(rows))
        for table, rows in input_rows.items()
    }
    first_batch, second_batch = [
        {table: rows[offset::2] for table, rows in shuffled.items()}
        for offset in range(2)
    ]
    with stop_at_commit(2):
        deliver(job_type, awkward_dir, first_batch)
    with stop_at_commit(3, just_after=True):
        deliver(job_type, awkward_dir, second_batch)
    assert_matches_sql(
        deliver(job_type, awkward_dir, {}), awkward_dir, STATEMENTS[name]
    )


def test_interrupted_replay_resumes_from_checkpoint(spark, awkward_dir, output_dir):
    with stop_at_commit(3):
        stream_event_sessions(spark, awkward_dir, output_dir)
    assert_matches_sql(
        stream_event_sessions(spark, awkward_dir, output_dir),
        awkward_dir,
        "stream_event_sessions",
    )
    assert Store(spark, output_dir).marks["event_sessions_batches"] == 3


def test_replays_partitioned_table_with_multiple_files(
    spark, awkward_dir, tmp_path, output_dir
):
    events = read_tables(spark, awkward_dir)[EVENTS]
    event_type = F.when(F.col("event_type") == "add_to_cart", "add_to_cart").otherwise(
        "login"
    )
    table_dir = tmp_path / "input" / f"{EVENTS.name}.parquet"
    events.withColumn("event_type", event_type).repartition(3).write.partitionBy(
        "event_type"
    ).parquet(str(table_dir))
    sessions = stream_event_sessions(spark, tmp_path / "input", output_dir)
    assert_matches_sql(sessions, awkward_dir, "stream_event_sessions")
    assert Store(spark, output_dir).marks["event_sessions_batches"] == 3


@pytest.mark.parametrize("files", [1, 2, 3])
def test_file_added_between_replays_is_processed_once(
    spark, tmp_path, output_dir, files
):
    data_dir = tmp_path / "in put"

    def add_file(file_id):
        path = data_dir / f"{EVENTS.name}.parquet" / f"{file_id}.parquet"
        write_table(path, EVENTS, [event(f"c{file_id}", "2025-01-01")])

    for file_id in range(files):
        add_file(file_id)
    stream_event_sessions(spark, data_dir, output_dir)
    add_file(files)
    for _ in range(2):
        sessions = stream_event_sessions(spark, data_dir, output_dir).collect()
        assert [row.event_count for row in sessions] == [1] * (files + 1)


def test_stream_continues_from_landing_directory_after_backfill(
    spark, deliver, tmp_path, output_dir
):
    history_dir = write_tables(
        tmp_path / "history",
        {EVENTS: [event("c", f"2025-01-01T10:0{i}") for i in range(3)]},
    )
    stream_event_sessions(spark, history_dir, output_dir)
    sessions = deliver(
        EventSessions, history_dir, {EVENTS: [event("c", "2025-01-01T10:30")]}
    )
    assert sessions.collect() == [
        ("c", moment("2025-01-01T10:00"), moment("2025-01-01T10:30"), 4, 0)
    ]


def test_job_fails_to_start_when_checkpoint_is_missing(
    spark, deliver, empty_dir, output_dir
):
    store = Store(spark, output_dir)
    with store.commit():
        store.marks["event_sessions_batches"] = 1
    with pytest.raises(RuntimeError, match="count twice"):
        deliver(EventSessions, empty_dir, {})


def test_late_event_merges_two_sessions(deliver, empty_dir):
    def ingest_and_get_sessions(*times):
        events = [event("c", f"2025-01-01T{time}") for time in times]
        sessions = deliver(EventSessions, empty_dir, {EVENTS: events}).collect()
        return sorted(
            (f"{row.session_start:%H:%M}", row.event_count) for row in sessions
        )

    assert ingest_and_get_sessions("10:00", "11:00", "11:30:00.000001") == [
        ("10:00", 1),
        ("11:00", 1),
        ("11:30", 1),
    ]
    assert ingest_and_get_sessions("10:30") == [("10:00", 3), ("11:30", 1)]
    assert ingest_and_get_sessions("09:45", "11:15") == [("09:45", 6)]


def test_sessions_merge_and_extend_across_month_boundary(deliver, empty_dir):
    def ingest_and_get_sessions(*times):
        sessions = deliver(
            EventSessions,
            empty_dir,
            {EVENTS: [event("c", f"2025-{time}") for time in times]},
        ).collect()
        return sorted(
            (f"{row.session_end:%m-%dT%H:%M}", row.event_count) for row in sessions
        )

    assert ingest_and_get_sessions("01-31T23:40", "02-01T00:30") == [
        ("01-31T23:40", 1),
        ("02-01T00:30", 1),
    ]
    assert ingest_and_get_sessions("02-01T00:10") == [("02-01T00:30", 3)]
    assert ingest_and_get_sessions("02-01T00:20") == [("02-01T00:30", 4)]
    assert ingest_and_get_sessions("02-01T01:00") == [("02-01T01:00", 5)]


def test_late_events_update_then_retract_winback_alert(deliver, tmp_path):
    static_dir = write_tables(tmp_path / "static", {CUSTOMERS: [customer("c")]})

    def ingest_and_get_inactive_days(*dates):
        alerts = deliver(
            WinbackAlerts, static_dir, {EVENTS: [event("c", date) for date in dates]}
        )
        return [alert.silent_days for alert in alerts.collect()]

    assert ingest_and_get_inactive_days("2025-01-01", "2025-06-01") == [151]
    assert ingest_and_get_inactive_days("2025-03-02") == [91]
    assert ingest_and_get_inactive_days("2025-03-03") == []


def test_cart_matches_earliest_purchase_regardless_of_arrival_order(deliver, empty_dir):
    def ingest_and_get_dates(rows_by_table):
        return [
            row.purchase_date
            for row in deliver(CartConversion, empty_dir, rows_by_table).collect()
        ]

    assert (
        ingest_and_get_dates(
            {
                TRANSACTIONS: [
                    make_purchase("c", "2025-01-17"),
                    make_purchase("c", "2025-01-09"),
                ]
            }
        )
        == []
    )
    assert ingest_and_get_dates(
        {EVENTS: [event("c", "2025-01-10T12:00", "add_to_cart")]}
    ) == [day("2025-01-17")]
    late_transactions = [
        make_purchase("c", "2025-01-10", "-5.00"),
        make_purchase("c", "2025-01-11"),
    ]
    assert ingest_and_get_dates({TRANSACTIONS: late_transactions}) == [
        day("2025-01-11")
    ]


def test_ledger_defers_completion_until_start_record_arrives(deliver, empty_dir):
    def ingest_and_get_statuses(write_id, status):
        ledger_write = write_id, "run", "step", status, moment("2025-01-01"), None, None
        return [
            row.status
            for row in deliver(
                LedgerStream, empty_dir, {LEDGER_WRITES: [ledger_write]}
            ).collect()
        ]

    assert ingest_and_get_statuses(3, "COMPLETED") == []
    assert ingest_and_get_statuses(1, "RUNNING") == ["COMPLETED"]
    assert ingest_and_get_statuses(2, "FAILED") == ["COMPLETED"]


def test_keeps_lowest_record_id_per_key_and_quarantines_malformed_record_once(
    spark, deliver, empty_dir, output_dir
):
    # Synthetic record that is deliberately malformed.
    malformed_record = make_inbound_record(9, EVENTS, ["too short"])
    for record_id in 2, 1, 3:
        valid_record = make_inbound_record(
            record_id, EVENTS, ["key", f"c{record_id}", "login", "2026-01-01T10:00:00"]
        )
        activity = deliver(
            InboundActivity, empty_dir, {INBOUND: [valid_record, malformed_record]}
        )
    assert activity.collect() == [("event", "key", 1, "c1", day("2026-01-01"))]
    assert Store(spark, output_dir).read(InboundActivity.quarantine).collect() == [
        (*malformed_record, "wrong_length")
    ]


def test_retention_grid_is_complete_after_every_batch(deliver, tmp_path):
    static_dir = write_tables(
        tmp_path / "static", {CUSTOMERS: [customer(f"c{i}") for i in range(5)]}
    )

    def ingest_and_get_retained_counts(rows_by_table):
        return [
            row.retained_customers
            for row in sorted(
                deliver(RetentionStream, static_dir, rows_by_table).collect()
            )
        ]

    assert ingest_and_get_retained_counts({EVENTS: []}) == [0] * 13
    assert (
        ingest_and_get_retained_counts({EVENTS: [event("c0", "2025-02-01")]})
        == [0, 1] + [0] * 11
    )
    assert (
        ingest_and_get_retained_counts(
            {TRANSACTIONS: [make_purchase("c0", "2025-02-09")]}
        )
        == [0, 1] + [0] * 11
    )


def test_scores_match_sql_after_late_batches_with_nulls_duplicates_or_no_rows(
    deliver, tmp_path
):
    static_tables = {CUSTOMERS: [customer(f"c{i}") for i in range(7)]}
    static_dir = write_tables(tmp_path / "static", static_tables)
    duplicate_row = make_purchase("c2", "2025-11-02", "70.00")
    # Synthetic rows with a null customer ID, date and amount, respectively.
    rows_with_nulls = [
        make_purchase(None, "2025-12-01"),
        ("undated", "c3", None, *duplicate_row[3:]),
        ("unpriced", "c4", day("2025-08-01"), None, "home", "web"),
    ]
    batches = [
        [
            make_purchase("c0", "2025-12-31"),
            make_purchase("c1", "2025-08-10"),
            duplicate_row,
        ],
        [
            duplicate_row,
            duplicate_row,
            make_purchase("stranger", "2025-12-02"),
            *rows_with_nulls,
        ],
        [],
        [
            make_purchase("c1", "2024-02-29"),
            make_purchase("c2", "2025-07-01", "-5.00"),
            *rows_with_nulls,
        ],
    ]
    for batch in batches:
        scores = deliver(ScoreStream, static_dir, {TRANSACTIONS: batch})
    full_data_dir = write_tables(
        tmp_path / "everything",
        static_tables | {TRANSACTIONS: [row for rows in batches for row in rows]},
    )
    assert_matches_sql(scores, full_data_dir, "stream_customer_scores")
