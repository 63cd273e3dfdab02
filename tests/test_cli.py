"""Tests for the command-line interface."""

import pytest

from patronage import cli
from patronage.catalog import discover_queries
from patronage.sources.schemas import EVENTS
from patronage.sources.store import Store
from tests.support import assert_matches_sql, event, write_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_exports_refreshed_table_as_parquet(
    spark, awkward_dir, output_dir, tmp_path, capsys
):
    cli.main(
        ["refresh_results", "--input", awkward_dir, "--output", output_dir, "--resume"]
    )
    assert capsys.readouterr().out.count("COMPLETED") == 4
    cli.main(
        [
            "read",
            "ltv_scores",
            "--output",
            output_dir,
            "--export",
            str(tmp_path / "export"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "export")), awkward_dir, "ltv_scores"
    )
    with pytest.raises(SystemExit):
        cli.main(["read", "absent", "--output", output_dir])
    assert "churn_risk_scores" in capsys.readouterr().err


def test_sql_command_queries_inputs_views_and_results(
    spark, awkward_dir, output_dir, capsys
):
    Store(spark, output_dir).publish("chosen", spark.sql("SELECT 'c0' AS customer_id"))
    statement = """SELECT count(DISTINCT source) AS sources FROM chosen
        JOIN crm_customers USING (customer_id) JOIN customer_activity_unified USING (customer_id)"""
    cli.main(["sql", statement, "--input", awkward_dir, "--output", output_dir])
    assert "|      5|" in capsys.readouterr().out


def test_query_parameters_are_exposed_as_options(awkward_dir, capsys):
    cli.main(
        [
            "rolling_active_customers",
            "--input",
            awkward_dir,
            "--window-days",
            "7",
            "14",
            "--rows",
            "1",
        ]
    )
    assert "|activity_date|active_7d|active_14d|" in capsys.readouterr().out


def test_follow_streams_from_landing_directory(empty_dir, output_dir, tmp_path, capsys):
    write_table(
        tmp_path / EVENTS.name / "first.parquet",
        EVENTS,
        [event("visitor", "2025-01-01T10:00")],
    )
    cli.main(
        [
            "follow",
            "event_sessions",
            "--input",
            empty_dir,
            "--landing",
            str(tmp_path),
            "--output",
            output_dir,
        ]
    )
    cli.main(["read", "event_sessions", "--output", output_dir])
    assert "visitor" in capsys.readouterr().out


def test_duplicate_append_is_rejected_and_orphan_files_are_reported(
    spark, tmp_path, output_dir, capsys
):
    write_table(tmp_path / "new.parquet", EVENTS, [event("c", "2025-01-01")])
    append_args = [
        "append",
        EVENTS.name,
        "--from",
        str(tmp_path / "new.parquet"),
        "--output",
        output_dir,
    ]
    cli.main(append_args)
    with pytest.raises(ValueError, match="repeat"):
        cli.main(append_args)
    assert Store(spark, output_dir).read(EVENTS.name).count() == 1
    cli.main(["unused", "--output", output_dir])
    [orphan_dir] = capsys.readouterr().out.split()
    assert orphan_dir.startswith(f"{output_dir}/{EVENTS.name}/v2-")
