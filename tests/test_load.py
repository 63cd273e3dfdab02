"""Tests for load and batch gate output, including load atomicity and idempotency."""

from decimal import Decimal

import pytest

from patronage.jobs.load import (
    OUTCOMES_TABLE,
    QUARANTINE_TABLE,
    append_rows,
    load_batch_gate,
    load_source_tables,
)
from patronage.plans.scores import churn_risk_scores
from patronage.sources.literals import create_literal_df
from patronage.sources.schemas import (
    CUSTOMERS,
    EVENTS,
    INBOUND,
    LOADABLE,
    SUPPORT,
    TRANSACTIONS,
)
from patronage.sources.store import Store
from tests.support import (
    assert_same_rows,
    customer,
    day,
    moment,
    make_inbound_record,
    fetch_sql_rows,
    stop_at_commit,
    write_tables,
)

# Synthetic mix of valid and invalid records.
RECORDS = [
    make_inbound_record(1, CUSTOMERS, ["new", "2026-01-02", "", " North", "unlisted"]),
    make_inbound_record(
        2, TRANSACTIONS, ["t1", "new", "2026-02-30", "1.00", "home", "web"], batch_id=2
    ),
    make_inbound_record(
        3, TRANSACTIONS, ["t1", "new", "2026-01-03", "-249.5", "home", "web"]
    ),
    make_inbound_record(
        3, TRANSACTIONS, ["t1", "new", "2026-01-03", "-249.5", "home", "web"]
    ),
    make_inbound_record(
        4, TRANSACTIONS, ["t1", "new", "2026-01-04", "5", "home", "web"], batch_id=3
    ),
    make_inbound_record(
        5, EVENTS, ["t1", "stranger", "login", "2025-03-09T02:30:00"], batch_id=2
    ),
    make_inbound_record(6, SUPPORT, ["s1", "old", "2026-01-05", "chat", "1", None]),
    make_inbound_record(
        7, CUSTOMERS, ["old", "2026-01-02", "smb", "North", "organic"], batch_id=2
    ),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "input", {CUSTOMERS: [customer("old")], INBOUND: RECORDS}
    )


def collect_stored_tables(spark, output_dir):
    store = Store(spark, output_dir)
    return {name: sorted(store.read(name).collect()) for name in store}


def test_loads_valid_records_and_quarantines_invalid_records(
    spark, data_dir, output_dir
):
    load_source_tables(spark, data_dir, output_dir)
    tables = collect_stored_tables(spark, output_dir)
    assert tables[CUSTOMERS.name] == [
        ("new", day("2026-01-02"), "", " North", "unlisted"),
        customer("old"),
    ]
    assert tables[TRANSACTIONS.name] == [
        ("t1", "new", day("2026-01-03"), Decimal("-249.50"), "home", "web")
    ]
    assert tables[EVENTS.name] == [
        ("t1", "stranger", "login", moment("2025-03-09T02:30:00"))
    ]
    assert tables[SUPPORT.name] == [("s1", "old", day("2026-01-05"), "chat", 1, None)]
    rejection_reasons = {1: "bad_value", 4: "duplicate_key", 7: "duplicate_key"}
    assert tables[QUARANTINE_TABLE] == [
        (*RECORDS[index], reason) for index, reason in rejection_reasons.items()
    ]
    for table in LOADABLE:
        assert (
            Store(spark, output_dir).read(table.name).schema
            == table.schema.toNullable()
        )


def test_load_is_atomic_and_idempotent(spark, data_dir, output_dir):
    with stop_at_commit(2):
        load_source_tables(spark, data_dir, output_dir)
    assert collect_stored_tables(spark, output_dir) == {
        table.name: [] for table in LOADABLE
    } | {CUSTOMERS.name: [customer("old")]}

    outcomes = load_source_tables(spark, data_dir, output_dir).collect()
    assert_same_rows(outcomes, fetch_sql_rows(data_dir, "load_source_tables"))
    loaded_tables = collect_stored_tables(spark, output_dir)
    load_source_tables(spark, data_dir, output_dir)
    assert collect_stored_tables(spark, output_dir) == loaded_tables


def test_detects_duplicate_keys_across_loads(spark, data_dir, tmp_path, output_dir):
    load_source_tables(spark, data_dir, output_dir)
    next_records = [
        RECORDS[0],
        make_inbound_record(
            8, CUSTOMERS, ["new", "2026-01-09", "smb", "North", "organic"]
        ),
        make_inbound_record(
            9, CUSTOMERS, ["newer", "2026-01-09", "smb", "North", "organic"]
        ),
    ]
    load_source_tables(
        spark, write_tables(tmp_path / "later", {INBOUND: next_records}), output_dir
    )
    outcomes = [
        row.outcome
        for row in collect_stored_tables(spark, output_dir)[OUTCOMES_TABLE]
        if row.record_id in (1, 8, 9)
    ]
    assert outcomes == ["loaded", "duplicate_key", "loaded"]
    assert {
        row.customer_id for row in churn_risk_scores(spark, output_dir).collect()
    } == {"old", "new", "newer"}


def test_append_rows_is_atomic(spark, output_dir):
    def append(*rows):
        append_rows(
            Store(spark, output_dir),
            CUSTOMERS,
            create_literal_df(spark, rows, CUSTOMERS.schema.toNullable()),
        )

    append(customer("a"))
    rejection_reasons = {
        customer("a"): "repeat",
        customer("b"): "repeat",
        customer("c", segment=None): "lack",
    }
    for invalid_row, reason in rejection_reasons.items():
        with pytest.raises(ValueError, match=reason):
            append(customer("b"), invalid_row)
    append(customer("b"))
    assert collect_stored_tables(spark, output_dir) == {
        CUSTOMERS.name: [customer("a"), customer("b")]
    }


def test_batch_gate_stages_only_accepted_batches_in_full(spark, data_dir, output_dir):
    assert sorted(load_batch_gate(spark, data_dir, output_dir).collect()) == [
        (1, 3, 0, None, 0, "accepted"),
        (2, 3, 2, "bad_value", 1, "refused"),
        (3, 1, 0, None, 1, "accepted"),
    ]
    tables = collect_stored_tables(spark, output_dir)
    staged = {
        table: [(row[0], row.batch_id) for row in tables[f"staged_{table.name}"]]
        for table in LOADABLE
    }
    expected = {
        CUSTOMERS: [("new", 1)],
        TRANSACTIONS: [("t1", 1), ("t1", 3)],
        SUPPORT: [("s1", 1)],
    }
    assert staged == dict.fromkeys(LOADABLE, []) | expected


def test_batch_gate_preserves_staged_batches_unless_redelivered(
    spark, tmp_path, output_dir
):
    def stage_events(dir_name, *events):
        records = [
            make_inbound_record(
                record_id, EVENTS, [f"k{record_id}", "c", "login", ts], batch_id
            )
            for record_id, batch_id, ts in events
        ]
        batch_status_df = load_batch_gate(
            spark, write_tables(tmp_path / dir_name, {INBOUND: records}), output_dir
        )
        staged_df = Store(spark, output_dir).read(f"staged_{EVENTS.name}")
        return batch_status_df.count(), sorted(
            row.event_id for row in staged_df.collect()
        )

    valid_ts = "2026-01-01T10:00:00"
    assert stage_events("first", (1, 1, valid_ts), (2, 2, valid_ts)) == (
        2,
        ["k1", "k2"],
    )
    with stop_at_commit(2):
        stage_events("stopped", (3, 3, valid_ts))
    assert stage_events("second", (3, 3, valid_ts)) == (3, ["k1", "k2", "k3"])
    assert stage_events(
        "resent", (3, 3, valid_ts), (2, 2, valid_ts), (4, 2, "made-up fault")
    ) == (3, ["k1", "k3"])
