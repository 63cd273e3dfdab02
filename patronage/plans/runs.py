"""Maintenance and reporting for the checkpoint ledger and the refresh run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import month_start, seconds_between
from patronage.functions.numbers import cast_decimals_to_double
from patronage.jobs.journal import read_run_records
from patronage.operators.ledger import (
    COMPLETED,
    FAILED,
    STEP_KEY,
    apply_write_summary,
    apply_writes,
    summarize_writes,
    get_latest_incomplete_step,
    merge_write_summaries,
    get_remaining_steps,
)
from patronage.operators.ranking import exact_percentiles, split_by_range
from patronage.operators.run_log import (
    format_step_events,
    get_logged_step_statuses,
    parse_lines,
)
from patronage.operators.sets import union_with_precedence
from patronage.sources.files import AtomicBatchFolder
from patronage.sources.schemas import LEDGER, LEDGER_WRITES, RUN_LOG
from patronage.sources.scratch import materialize
from patronage.sources.store import Store, publish

LOG_QUARANTINE_TABLE = "run_log_quarantine"
LEDGER_DIGEST_TABLE = "run_checkpoints_digest"
STEP_LOG_FOLDER = "step_log"
# Path within each step log batch that stores its exported write IDs. Hidden from log readers.
_EXPORTED_WRITE_IDS_PATH = "_exported/write_ids"


def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all pending status writes into the ledger and publish it.

    Writes apply in ``write_id`` order, since timestamps and delivery order are unreliable; duplicates apply once.
    Later runs build on the ledger in ``output_dir`` and a digest of the writes that determine each step's state.
    """
    tables = read_run_records(spark, data_dir)
    store = Store(spark, output_dir)
    ledger = tables[LEDGER]
    write_summary = summarize_writes(tables[LEDGER_WRITES])
    if LEDGER_DIGEST_TABLE in store:
        ledger = union_with_precedence(store.read(LEDGER.name), ledger, STEP_KEY)
        write_summary = merge_write_summaries(
            write_summary, store.read(LEDGER_DIGEST_TABLE)
        )
    with store.commit():
        store.replace(LEDGER_DIGEST_TABLE, write_summary)
        store.replace(
            LEDGER.name, apply_write_summary(ledger, store.read(LEDGER_DIGEST_TABLE))
        )
    return store.read(LEDGER.name)


def latest_incomplete_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run to resume and its incomplete step, or an empty DataFrame if there is none.

    Selects the most recently started step whose status is not exactly COMPLETED, even if a newer run has
    since finished.
    """
    return get_latest_incomplete_step(read_run_records(spark, data_dir)[LEDGER])


def pending_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining steps for each run, including steps that never started.

    ``status`` is null for a step without a ledger row, and ``is_next`` marks where the run would resume.
    """
    return get_remaining_steps(read_run_records(spark, data_dir)[LEDGER])


def run_log_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the run log into one typed table for all event types, and quarantine malformed lines unchanged.

    Returns one row per line ID. Incomplete or undated events have ``is_valid`` set to false and null fields.
    """
    lines = (
        read_run_records(spark, data_dir)[RUN_LOG]
        .distinct()
        .withColumn("original", F.col("log_line"))
    )
    is_malformed = ~F.col("is_valid")
    events = materialize(
        parse_lines(lines).withColumn(
            "original", F.when(is_malformed, F.col("original"))
        )
    )
    quarantined = events.filter(is_malformed).select(
        "line_id", F.col("original").alias("log_line")
    )
    publish(quarantined, LOG_QUARANTINE_TABLE, output_dir)
    return events.drop("original")


def run_log_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Append status writes to a JSON Lines directory for a log collector, and return its full contents.

    Writes are exported oldest first in ``num_batches`` batches, so a collector can start before the export ends.
    Each batch is an atomically committed subdirectory, so a restart or rerun appends only the missing writes.
    """
    writes = read_run_records(spark, data_dir)[LEDGER_WRITES].distinct()
    batches = AtomicBatchFolder(Store(spark, output_dir).root / STEP_LOG_FOLDER)
    if exported_id_paths := [
        (batch_dir / _EXPORTED_WRITE_IDS_PATH).uri for batch_dir in batches
    ]:
        writes = writes.join(
            spark.read.parquet(*exported_id_paths), "write_id", "left_anti"
        )
    for batch in split_by_range(materialize(writes), "write_id", num_batches):
        if not exported_id_paths or not batch.isEmpty():
            with batches.add() as staging_dir:
                format_step_events(batch).write.text(staging_dir.uri)
                batch.select("write_id").write.parquet(
                    (staging_dir / _EXPORTED_WRITE_IDS_PATH).uri
                )
    event_schema = "timestamp string, event_type string, run_id string, step string, row_count bigint, error string"
    json_keys = F.array_join(F.sort_array(F.json_object_keys("value")), ",")
    return (
        spark.read.text(batches.pattern)
        .select(
            F.from_json("value", event_schema).alias("event"),
            json_keys.alias("json_keys"),
        )
        .select("event.*", "json_keys")
        .withColumnRenamed("timestamp", "timestamp_text")
    )


def step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate and exact median and 95th percentile durations per step and month.

    Steps are grouped by start month. Durations are in seconds and cover completed steps only.
    """
    group_cols = ["step_name", "run_month"]
    status = F.col("status")
    started_steps = (
        read_run_records(spark, data_dir)[LEDGER]
        .filter(F.col("started_at").isNotNull())
        .withColumn("run_month", month_start(F.col("started_at").cast("date")))
        .withColumn(
            "seconds", seconds_between(F.col("completed_at"), F.col("started_at"))
        )
    )
    outcomes = started_steps.groupBy(*group_cols).agg(
        F.count("*").alias("runs"),
        F.count_if(status == COMPLETED).alias("completed"),
        F.count_if(status == FAILED).alias("failed"),
        (F.count_if(status == FAILED) / F.count("*")).alias("failure_rate"),
    )
    completed_steps = started_steps.filter(
        (status == COMPLETED) & F.col("completed_at").isNotNull()
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    durations = exact_percentiles(
        completed_steps, group_cols, "seconds", percentiles, tie_break="run_id"
    )
    return cast_decimals_to_double(outcomes.join(durations, group_cols, "left"))


def ledger_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the up-to-date ledger and the run log, to be resolved before resuming a run.

    ``finding`` indicates which side is missing the step, or whether its status or row count differs.
    """
    tables = read_run_records(spark, data_dir)

    def select_with_prefix(steps: DataFrame, prefix: str) -> DataFrame:
        column_mapping = {"status": f"{prefix}_status", "row_count": f"{prefix}_rows"}
        return steps.select(*STEP_KEY, *column_mapping).withColumnsRenamed(
            column_mapping
        )

    ledger = select_with_prefix(
        apply_writes(tables[LEDGER], tables[LEDGER_WRITES]), "ledger"
    )
    log = select_with_prefix(
        get_logged_step_statuses(parse_lines(tables[RUN_LOG])), "log"
    )
    ledger_status = F.col("ledger_status")
    log_status = F.col("log_status")
    counts_differ = ~F.col("ledger_rows").eqNullSafe(F.col("log_rows"))
    finding = (
        F.when(ledger_status.isNull(), "not_in_ledger")
        .when(log_status.isNull(), "not_in_log")
        .when(ledger_status != log_status, "status_differs")
        .when((ledger_status == COMPLETED) & counts_differ, "row_count_differs")
    )
    return (
        ledger.join(log, list(STEP_KEY), "full")
        .select(*STEP_KEY, ledger_status, log_status, finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )
