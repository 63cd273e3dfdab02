"""Test reading and writing the JSON Lines run log. All log lines, valid or malformed, are synthetic."""

import json
import random
from pathlib import Path

import pytest

from patronage.operators.run_log import parse_lines
from patronage.plans.runs import (
    LOG_QUARANTINE_TABLE,
    STEP_LOG_FOLDER,
    ledger_upsert,
    run_log_read,
    run_log_write,
)
from patronage.sources.files import HadoopPath
from patronage.sources.literals import create_literal_df
from patronage.sources.schemas import LEDGER_WRITES, RUN_LOG
from patronage.sources.store import Store
from tests.support import (
    assert_matches_sql,
    moment,
    fetch_sql_rows,
    stop_at_commit,
    write_tables,
)

COMMON_LOG_FIELDS = '"timestamp": "2025-01-01T00:00:00Z", "event_type": "anything"'


def parse_and_collect(spark, lines):
    return sorted(
        parse_lines(
            create_literal_df(spark, enumerate(lines), RUN_LOG.schema)
        ).collect()
    )


def test_accepts_single_json_objects_and_quarantines_invalid_lines_unchanged(
    spark, tmp_path, output_dir
):
    line = f"{{{COMMON_LOG_FIELDS}}}"
    valid_lines = [
        line,
        f" \t{line} ",
        f'{{{COMMON_LOG_FIELDS}, "seal": "x", "extra": {{"a": [1]}}}}',
    ]
    invalid_lines = [
        *[
            None,
            "",
            "plain text",
            "null",
            line[:-1],
            f"[{line}]",
            line.replace('"', "'"),
        ],
        *[
            f"{line} tail",
            line * 2,
            f"{line},{line}",
            f"{line}]",
            f'{line},{{"seal":1}}]',
        ],
        *[
            f"{{{COMMON_LOG_FIELDS},}}",
            f'{{{COMMON_LOG_FIELDS}, "x": NaN}}',
            line.replace('"anything"', "7"),
            line.replace("Z", ""),
        ],
    ]
    write_tables(
        tmp_path, {RUN_LOG: list(enumerate([*invalid_lines, *valid_lines])) * 2}
    )
    events = sorted(run_log_read(spark, tmp_path, output_dir).collect())
    assert [event.is_valid for event in events] == [False] * len(invalid_lines) + [
        True
    ] * len(valid_lines)
    assert {value for event in events[: len(invalid_lines)] for value in event[2:]} == {
        None
    }
    assert sorted(
        Store(spark, output_dir).read(LOG_QUARANTINE_TABLE).collect()
    ) == list(enumerate(invalid_lines))


def test_fuzzed_line_validity_matches_json_parser(spark):
    rng = random.Random(1)
    suffix = ', "steps_to_skip": ["a", "b"], "error": "x\\ty", "row_count": 10, "resume": true, "extra": {"n": [1]}}'

    def generate_fuzzed_line():
        pos = rng.randrange(len(suffix))
        return (
            f"{{{COMMON_LOG_FIELDS}"
            + suffix[:pos]
            + rng.choice(["", *'{}[]",:\\0e \t'])
            + suffix[pos + rng.randrange(4) :]
        )

    def is_json(line):
        try:
            return bool(json.loads(line))
        except ValueError:
            return False

    lines = sorted({generate_fuzzed_line() for _ in range(20_000)})
    events = parse_and_collect(spark, lines)
    assert [
        line
        for line, event in zip(lines, events, strict=True)
        if event.is_valid != is_json(line)
    ] == []


def test_field_with_mismatched_type_parses_as_null(spark):
    cases = [
        ("run_id", '" \\u00e9\\n"', " é\n"),
        ("run_id", "7", None),
        ("run_id", '["a"]', None),
        ("error", '{"a": 1, "a": 2}', None),
        ("step", '"kept", "error": {"a": 1, "a": 2}', "kept"),
        ("row_count", "9223372036854775807", 2**63 - 1),
        ("row_count", "9223372036854775808", None),
        ("row_count", '"7"', None),
        ("row_count", "7.0", None),
        ("row_count", "true", None),
        ("resume", "false", False),
        ("resume", "0", None),
        ("steps_to_skip", "[]", []),
        ("steps_to_skip", '["b", "a"]', ["b", "a"]),
        ("steps_to_skip", '["a", null]', None),
        ("steps_to_skip", '["a", 1]', None),
    ]
    events = parse_and_collect(
        spark,
        [f'{{{COMMON_LOG_FIELDS}, "{key}": {raw_json}}}' for key, raw_json, _ in cases],
    )
    assert [
        (event.is_valid, event[key])
        for event, (key, *_) in zip(events, cases, strict=True)
    ] == [(True, expected) for *_, expected in cases]


def test_written_lines_are_valid_json_accepted_by_reader(
    spark, awkward_dir, output_dir
):
    run_log_write(spark, awkward_dir, output_dir)
    files = list(Path(output_dir, STEP_LOG_FOLDER).glob("*/part-*"))
    lines = [line.decode() for path in files for line in path.read_bytes().splitlines()]
    assert len(files) >= 2
    key_lists = sorted((",".join(sorted(json.loads(line))),) for line in lines)
    assert key_lists == sorted(
        fetch_sql_rows(awkward_dir, "run_log_write", "json_keys")
    )
    assert all(event.is_valid for event in parse_and_collect(spark, lines))


def create_ledger_writes_input(data_dir, *writes):
    rows = [
        (write_id, run_id, "step", status, moment("2025-01-01"), None, None)
        for write_id, run_id, status in writes
    ]
    return write_tables(data_dir, {LEDGER_WRITES: rows})


def test_interrupted_or_repeated_export_writes_each_line_exactly_once(
    spark, tmp_path, output_dir, monkeypatch
):
    writes = [(i, f"run {i}", "RUNNING") for i in range(6)]
    first_dir = create_ledger_writes_input(tmp_path / "first", *writes[:4])
    original_move = HadoopPath.move_to

    def fail_after_first_move(staging_path, target):
        if not target.uri.endswith("1"):
            raise OSError("made-up stop")
        original_move(staging_path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(HadoopPath, "move_to", fail_after_first_move)
        run_log_write(spark, first_dir, output_dir)
    for data_dir, count in (
        (first_dir, 4),
        (first_dir, 4),
        (create_ledger_writes_input(tmp_path / "second", *writes[3:]), 6),
    ):
        lines = run_log_write(spark, data_dir, output_dir).collect()
        assert sorted(line.run_id for line in lines) == [
            run_id for _, run_id, _ in writes[:count]
        ]


def test_ledger_upsert_merges_successive_batches(spark, tmp_path, output_dir):
    first_batch = [
        (1, "a", "RUNNING"),
        (2, "b", "RUNNING"),
        (3, "b", "COMPLETED"),
        (6, "c", "FAILED"),
    ]
    second_batch = [(2, "b", "RUNNING"), (5, "c", "RUNNING"), (7, "d", "RUNNING")]
    ledger_upsert(
        spark, create_ledger_writes_input(tmp_path / "first", *first_batch), output_dir
    )
    ledger_df = ledger_upsert(
        spark,
        create_ledger_writes_input(tmp_path / "second", *second_batch),
        output_dir,
    )
    assert [row.status for row in sorted(ledger_df.collect())] == [
        "RUNNING",
        "COMPLETED",
        "FAILED",
        "RUNNING",
    ]


def test_ledger_upsert_is_idempotent_after_interruption(spark, awkward_dir, output_dir):
    with stop_at_commit(1):
        ledger_upsert(spark, awkward_dir, output_dir)
    for _ in range(2):
        assert_matches_sql(
            ledger_upsert(spark, awkward_dir, output_dir), awkward_dir, "ledger_upsert"
        )
