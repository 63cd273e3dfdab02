"""The run ledger and event log that a refresh stores alongside its result tables.

Both are directories of sequentially numbered, single-line JSON files. Each record is durable as soon as it is
appended. Writing needs no Spark job, so it still works after the session itself has failed.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.ledger import (
    COMPLETED,
    FAILED,
    PENDING,
    RUNNING,
    apply_writes,
    get_latest_incomplete_step,
)
from patronage.operators.run_log import STEP_EVENTS, parse_lines
from patronage.sources.files import HadoopPath, SequentialJsonLog
from patronage.sources.schemas import LEDGER, LEDGER_WRITES, RUN_LOG
from patronage.sources.tables import Tables, read_tables

log = logging.getLogger(__name__)


class Journal:
    """Manages the ``ledger`` and ``log`` directories under an output directory, creating them if missing."""

    def __init__(self, root: HadoopPath) -> None:
        self._spark = root.spark
        self._writes = SequentialJsonLog((root / "ledger").make_folder())
        self._lines = SequentialJsonLog((root / "log").make_folder())

    def step_planned(self, run_id: str, step: str) -> None:
        self._write(run_id, step, PENDING)

    def step_started(self, run_id: str, step: str) -> None:
        self._write(run_id, step, RUNNING)
        self.log(STEP_EVENTS[RUNNING], run_id=run_id, step=step)

    def step_completed(self, run_id: str, step: str, row_count: int | None) -> None:
        self._write(run_id, step, COMPLETED, row_count=row_count)
        self.log(STEP_EVENTS[COMPLETED], run_id=run_id, step=step, row_count=row_count)

    def step_failed(self, run_id: str, step: str, error: str) -> None:
        self._write(run_id, step, FAILED, error_message=error)
        self.log(STEP_EVENTS[FAILED], run_id=run_id, step=step, error=error)

    def log(self, event_type: str, **details: object) -> None:
        """Append an event to the log."""
        now = datetime.now(timezone.utc).isoformat()
        self._lines.add({"timestamp": now, "event_type": event_type} | details)
        log.info("%s %s", event_type, details)

    def ledger(self) -> DataFrame:
        """Return the current state of each step in each run. Pending steps have a null ``started_at``."""
        return self._ledger(pending_since=F.lit(None))

    def incomplete_run(self) -> str | None:
        """Return the run ID of the latest incomplete step, by start time or, if pending, by planning time."""
        incomplete_steps = get_latest_incomplete_step(
            self._ledger(pending_since=F.col("written_at"))
        ).collect()
        return incomplete_steps[0].run_id if incomplete_steps else None

    def events(self) -> DataFrame:
        """Parse the event log into a typed DataFrame."""
        return parse_lines(self._read_lines())

    def tables(self) -> Tables:
        """Expose the journal as the three run metadata tables."""
        readers = {
            LEDGER: self.ledger,
            LEDGER_WRITES: self._read_writes,
            RUN_LOG: self._read_lines,
        }
        return Tables(lambda table: readers[table]())

    def _ledger(self, pending_since: Column) -> DataFrame:
        writes_df = self._read_writes()
        pending_df = writes_df.filter(F.col("status") == PENDING).withColumns(
            {
                "started_at": pending_since.cast("timestamp_ntz"),
                "completed_at": F.lit(None).cast("timestamp_ntz"),
            }
        )
        return apply_writes(pending_df.select(*LEDGER.schema.names), writes_df)

    def _read_writes(self) -> DataFrame:
        return self._spark.read.schema(LEDGER_WRITES.schema).json(
            self._writes.folder.uri, mode="FAILFAST"
        )

    def _read_lines(self) -> DataFrame:
        line_id = (
            F.substring_index("_metadata.file_name", ".", 1)
            .cast("long")
            .alias("line_id")
        )
        return self._spark.read.text(self._lines.folder.uri).select(
            line_id, F.col("value").alias("log_line")
        )

    def _write(
        self, run_id: str, step: str, status: str, **details: int | str | None
    ) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
        status_update = {
            "run_id": run_id,
            "step_name": step,
            "status": status,
            "written_at": now,
        }
        self._writes.add({"write_id": self._writes.count + 1} | status_update | details)


def read_run_records(spark: SparkSession, directory: str) -> Tables:
    """Read the run metadata tables from a directory, using its journal if it is a refresh output directory."""
    root = HadoopPath(spark, directory)
    return (
        Journal(root).tables()
        if (root / "ledger").exists()
        else read_tables(spark, directory)
    )
