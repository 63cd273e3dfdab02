"""Streaming jobs that maintain the run ledger and run states from status writes and log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.ledger import STEP_KEY, apply_write_summary, summarize_writes
from patronage.operators.lookup import anti_join_table, lookup_candidate_rows
from patronage.operators.run_log import (
    aggregate_run_totals,
    parse_lines,
    events_to_run_totals,
)
from patronage.sources.layout import partition_by_hash, partition_by_range
from patronage.sources.literals import create_literal_df
from patronage.sources.schemas import LEDGER, LEDGER_WRITES, RUN_LOG
from patronage.sources.scratch import materialize
from patronage.sources.tables import Tables
from patronage.streaming.replay import replay
from patronage.streaming.runner import StreamJob

_LINES_PER_PARTITION = 2**28


class LedgerStream(StreamJob):
    """Applies the three writes that determine each step's status to its initial ledger row.

    These writes are kept in the state store, so a completion that arrives before its start takes effect
    once the start arrives.
    """

    name = "run_ledger"
    at_start = "run_ledger_at_start"
    inputs = (LEDGER_WRITES,)
    is_stateful = True

    def prepare(self) -> None:
        self.store.replace(
            self.name,
            self.static[LEDGER],
            partition_by_hash(self.store.spark, "run_id"),
        )
        self.store.snapshot(self.name, self.at_start)

    def transform(self, streams: Tables) -> DataFrame:
        return summarize_writes(streams[LEDGER_WRITES])

    def apply(self, batch: DataFrame) -> None:
        step_keys = batch.select(*STEP_KEY)
        initial_rows = lookup_candidate_rows(self.store, self.at_start, step_keys).join(
            step_keys, list(STEP_KEY), "left_semi"
        )
        self.store.upsert(self.name, apply_write_summary(initial_rows, batch), STEP_KEY)


class RunMonitor(StreamJob):
    """Deduplicates valid log lines and adds them to per-run totals. Stores line IDs rather than full lines."""

    name = "run_states"
    seen = "run_states_lines"
    inputs = (RUN_LOG,)

    def prepare(self) -> None:
        spark = self.store.spark
        empty_totals = aggregate_run_totals(
            events_to_run_totals(
                parse_lines(create_literal_df(spark, [], RUN_LOG.schema))
            )
        )
        self.store.declare(
            self.name, empty_totals.schema, partition_by_hash(spark, "run_id")
        )
        self.store.declare(
            self.seen,
            "line_id bigint",
            partition_by_range("line_id", _LINES_PER_PARTITION),
        )

    def transform(self, streams: Tables) -> DataFrame:
        events = parse_lines(streams[RUN_LOG]).filter(F.col("run_id").isNotNull())
        return events.select("line_id", "run_id", "event_type", "step", "logged_at")

    def apply(self, batch: DataFrame) -> None:
        events = materialize(batch.distinct())
        unseen_ids = anti_join_table(
            events.select("line_id"), self.store, self.seen, ["line_id"]
        )
        new_ids = self.store.append(self.seen, unseen_ids)
        stored_totals = lookup_candidate_rows(
            self.store, self.name, events.select("run_id")
        )
        self.store.upsert(
            self.name,
            aggregate_run_totals(
                events_to_run_totals(events.join(new_ids, "line_id")), stored_totals
            ),
            ["run_id"],
        )
        self.store.compact(self.seen)

    def read(self) -> DataFrame:
        return super().read().drop("completed_steps", "last_line")


def stream_ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the run ledger after upserting a stream of status writes, which may be duplicated or out of order."""
    return replay(LedgerStream, spark, data_dir, output_dir)


def stream_run_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the state of each refresh run (finished, failed or open) from the log stream."""
    return replay(RunMonitor, spark, data_dir, output_dir)
