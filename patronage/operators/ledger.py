"""The run ledger: the current status of each step of each refresh run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP_KEY = ("run_id", "step_name")

# Step statuses, and the refresh steps in execution order.
PENDING = "PENDING"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
STEP_NAMES = ("unification", "cohort_retention", "ltv_scoring", "churn_risk_score")


def summarize_writes(writes: DataFrame) -> DataFrame:
    """Reduce status writes to each step's latest ``start``, ``completion`` and ``failure`` by ``write_id``.

    These three determine the step's ledger row. Using ``max`` tolerates out-of-order and duplicate writes and
    allows partial aggregation before the shuffle, in both batch and streaming queries.
    """

    def get_latest_write(status: str, *fields: str) -> Column:
        return F.max(
            F.when(
                F.col("status") == status, F.struct("write_id", "written_at", *fields)
            )
        )

    return writes.groupBy(*STEP_KEY).agg(
        get_latest_write(RUNNING).alias("start"),
        get_latest_write(COMPLETED, "row_count").alias("completion"),
        get_latest_write(FAILED, "error_message").alias("failure"),
    )


def merge_write_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two write summaries, keeping each step's latest start, completion and failure."""
    latest_writes = [
        F.max(name).alias(name) for name in left.columns if name not in STEP_KEY
    ]
    return left.unionByName(right).groupBy(*STEP_KEY).agg(*latest_writes)


def apply_write_summary(ledger: DataFrame, summary: DataFrame) -> DataFrame:
    """Upsert a write summary into the ledger, as if its writes had been applied sequentially.

    A start replaces the row. A completion or failure after the latest start updates only its own columns, and
    is ignored if the step has neither a start nor an existing row.
    """
    has_start = F.col("start").isNotNull()

    def should_apply(event: str) -> Column:
        return F.col(event).isNotNull() & (
            ~has_start | (F.col(event).write_id > F.col("start.write_id"))
        )

    def get_existing_value(column: str) -> Column:
        return F.when(~has_start, F.col(column))

    def build_end_event(event: str, status: str) -> Column:
        fields = (
            F.col(f"{event}.write_id"),
            F.col(f"{event}.written_at"),
            F.lit(status).alias("status"),
        )
        return F.when(should_apply(event), F.struct(*fields))

    def merge_column(event: str, column: str) -> Column:
        return (
            F.when(should_apply(event), F.col(event)[column])
            .otherwise(get_existing_value(column))
            .alias(column)
        )

    latest_end_event = F.greatest(
        build_end_event("completion", COMPLETED), build_end_event("failure", FAILED)
    )
    return (
        ledger.join(summary, list(STEP_KEY), "full")
        .filter(has_start | F.col("status").isNotNull())
        .select(
            *STEP_KEY,
            F.coalesce(
                latest_end_event.status, get_existing_value("status"), F.lit(RUNNING)
            ).alias("status"),
            merge_column("completion", "row_count"),
            F.coalesce("start.written_at", "started_at").alias("started_at"),
            F.coalesce(
                latest_end_event.written_at, get_existing_value("completed_at")
            ).alias("completed_at"),
            merge_column("failure", "error_message"),
        )
    )


def apply_writes(ledger: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge status writes into a ledger, tolerating duplicate and out-of-order writes."""
    return apply_write_summary(ledger, summarize_writes(writes))


def get_latest_incomplete_step(ledger: DataFrame) -> DataFrame:
    """Return the most recently started incomplete step, if any."""
    return (
        ledger.filter(F.col("status") != COMPLETED)
        .select(*STEP_KEY, "status", "started_at")
        .orderBy(F.desc_nulls_last("started_at"), *STEP_KEY)
        .limit(1)
    )


def get_remaining_steps(
    ledger: DataFrame, steps: Sequence[str] = STEP_NAMES
) -> DataFrame:
    """Return each run's incomplete ``steps``. ``status`` is null for steps with no ledger row."""
    statuses = F.array(
        *[F.max(F.when(F.col("step_name") == step, F.col("status"))) for step in steps]
    )
    completed_flags = F.transform(
        "statuses", lambda status: status.eqNullSafe(COMPLETED)
    )
    step_order = F.col("index") + 1
    return (
        ledger.groupBy("run_id")
        .agg(statuses.alias("statuses"))
        .withColumn("next_order", F.array_position(completed_flags, False))
        .select(
            "run_id", "next_order", F.posexplode("statuses").alias("index", "status")
        )
        .filter(~F.col("status").eqNullSafe(COMPLETED))
        .select(
            "run_id",
            F.get(F.lit(list(steps)), "index").alias("step_name"),
            step_order.alias("step_order"),
            "status",
            (step_order == F.col("next_order")).alias("is_next"),
        )
    )
