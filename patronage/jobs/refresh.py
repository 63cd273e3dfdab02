"""Full refresh of the activity views and the three result tables, resumable from a run ledger.

Each table is published in its own commit. An interrupted run leaves every table consistent: either fully
updated or unchanged from the previous run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import date_literal
from patronage.functions.rules import DEFAULT_RULES, Rules
from patronage.jobs.journal import Journal
from patronage.jobs.load import load
from patronage.operators.activity import (
    get_latest_activity_date,
    register_views,
    unpack_months,
)
from patronage.operators.cohorts import Cohorts
from patronage.operators.customer_base import CustomerBase
from patronage.operators.features import (
    get_all_month_masks,
    churn_measures,
    recent_months,
    value_measures,
)
from patronage.operators.ledger import COMPLETED, RUNNING, STEP_NAMES
from patronage.operators.run_log import STEP_EVENTS
from patronage.operators.scoring import (
    format_churn_scores,
    format_ltv_scores,
    add_churn_scores,
    with_value_scores,
)
from patronage.plans.retention import RETENTION_TABLE
from patronage.plans.scores import CHURN_TABLE, LTV_TABLE
from patronage.sources.literals import create_literal_df
from patronage.sources.scratch import materialize
from patronage.sources.store import Store
from patronage.sources.tables import Tables, read_tables, get_stored_tables


class RefreshResults:
    """Builds the three result tables for one run from a single aggregation over the activity.

    ``date_bounds_df`` optionally holds each source's min and max ``activity_date`` from an earlier pass over
    these tables, which avoids rescanning the sources for them.
    """

    def __init__(
        self,
        tables: Tables,
        rules: Rules = DEFAULT_RULES,
        date_bounds_df: DataFrame | None = None,
    ) -> None:
        self._base = CustomerBase(tables, rules)
        self._rules = rules
        self._end_days = date_bounds_df

    @cached_property
    def _today(self) -> Column:
        return (
            self._base.today
            if self._end_days is None
            else date_literal(get_latest_activity_date(self._end_days))
        )

    @cached_property
    def _features(self) -> DataFrame:
        as_of_date = self._today
        measures = value_measures(as_of_date, self._rules) | churn_measures(
            as_of_date, self._rules
        )
        return materialize(
            self._base.measure(measures | {"recent_months": recent_months(as_of_date)})
        )

    def views(self) -> None:
        register_views(self._base.activity)

    def retention(self) -> DataFrame:
        cohorts = Cohorts()
        active_months_df = unpack_months(
            get_all_month_masks(
                self._features, self._base.activity, self._today, self._end_days
            )
        )
        retention_df = cohorts.retention_of(
            cohorts.members(self._features),
            cohorts.members(active_months_df, "activity_month"),
        )
        return cohorts.in_order(retention_df)

    def value(self) -> DataFrame:
        return format_ltv_scores(with_value_scores(self._features, self._rules))

    def churn(self) -> DataFrame:
        return format_churn_scores(add_churn_scores(self._features, self._rules))


@dataclass(frozen=True)
class _Step:
    name: str
    table: str | None
    build: Callable[[], DataFrame | None]


class RefreshJob:
    """Publishes ``results`` to a store and records its progress there."""

    def __init__(self, results: RefreshResults, store: Store) -> None:
        self.store = store
        self.journal = Journal(store.root)
        self._results = results
        tables = None, RETENTION_TABLE, LTV_TABLE, CHURN_TABLE
        builders = results.views, results.retention, results.value, results.churn
        self._steps = [
            _Step(*step) for step in zip(STEP_NAMES, tables, builders, strict=True)
        ]

    def run(self, resume: bool = False) -> str:
        """Run the steps in order and return the run ID. The first error aborts the run and is re-raised.

        With ``resume``, continue the latest incomplete run if there is one.
        """
        run_id, completed_steps = (self._reopen_run() if resume else None) or (
            self._open_run(),
            [],
        )
        self.journal.log(
            "pipeline_started",
            run_id=run_id,
            resume=resume,
            steps_to_skip=completed_steps,
        )
        for name in completed_steps:
            self.journal.log(
                "step_skipped",
                run_id=run_id,
                step=name,
                reason="finished before the stop",
            )
        if completed_steps:
            # Views are session-scoped, so they must be registered again even if their step completed.
            self._results.views()
        for step in self._steps:
            if step.table in self.store:
                self.store.register(step.table)
        for step in self._steps:
            if step.name not in completed_steps:
                self._run_step(run_id, step)
        self.journal.log("pipeline_completed", run_id=run_id)
        return run_id

    def incomplete_run(self) -> str | None:
        """Return the ID of the run that would be resumed, if any."""
        return self.journal.incomplete_run()

    def status(self, run_id: str) -> DataFrame:
        """Return the run's ledger rows with ``step_order`` and ``result_table`` added."""
        steps_df = create_literal_df(
            self.store.spark,
            [
                (step.name, order, step.table)
                for order, step in enumerate(self._steps, start=1)
            ],
            "step_name string, step_order int, result_table string",
        )
        return (
            self.journal.ledger()
            .filter(F.col("run_id") == run_id)
            .join(steps_df, "step_name")
        )

    def attempts(self, run_id: str) -> DataFrame:
        """Return each step's attempt count and whether it was skipped on resume, based on the event log."""
        event_type = F.col("event_type")
        return (
            self.journal.events()
            .filter((F.col("run_id") == run_id) & F.col("step").isNotNull())
            .groupBy(F.col("step").alias("step_name"))
            .agg(
                F.count_if(event_type == STEP_EVENTS[RUNNING]).alias("attempts"),
                F.bool_or(event_type == "step_skipped").alias("skipped_on_resume"),
            )
        )

    def readable_rows(self) -> DataFrame:
        """Count the rows currently visible in each step's table, regardless of which run wrote it."""
        published_dfs = {
            step.name: self.store.read(step.table)
            for step in self._steps
            if step.table in self.store
        }
        counts = [(name, df.count()) for name, df in published_dfs.items()]
        return create_literal_df(
            self.store.spark, counts, "step_name string, readable_rows bigint"
        )

    def _open_run(self) -> str:
        """Record all steps as pending, so a run interrupted between two steps can still be resumed."""
        run_id = f"run_{datetime.now(timezone.utc):%Y%m%dT%H%M%S}_{uuid4().hex[:8]}"
        for step in self._steps:
            self.journal.step_planned(run_id, step.name)
        return run_id

    def _reopen_run(self) -> tuple[str, list[str]] | None:
        run_id = self.incomplete_run()
        if run_id is None:
            self.journal.log(
                "resume_noop",
                detail="every recorded run is complete, so a new one begins",
            )
            return None
        self.journal.log("resume_started", run_id=run_id)
        completed_df = self.journal.ledger().filter(
            (F.col("run_id") == run_id) & (F.col("status") == COMPLETED)
        )
        completed_steps = {row.step_name for row in completed_df.collect()}
        return run_id, [
            step.name for step in self._steps if step.name in completed_steps
        ]

    def _run_step(self, run_id: str, step: _Step) -> None:
        self.journal.step_started(run_id, step.name)
        try:
            result_df = step.build()
            row_count = (
                self.store.publish(step.table, result_df) if step.table else None
            )
        except Exception as error:
            self.journal.step_failed(run_id, step.name, str(error) or repr(error))
            raise
        self.journal.step_completed(run_id, step.name, row_count)


def refresh_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the retention, lifetime-value and churn tables, and return the run's ledger rows.

    With ``resume``, the latest incomplete run continues under its original ID and skips its completed steps. If
    there is none, a new run starts.
    """
    job = RefreshJob(
        RefreshResults(read_tables(spark, data_dir), rules), Store(spark, output_dir)
    )
    status_df = job.status(job.run(resume)).orderBy("step_order")
    return status_df.select(
        "run_id", "step_name", "step_order", "status", "result_table", "row_count"
    )


def load_then_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the inbound records, refresh from the loaded tables, and return every customer's updated scores.

    Earlier activity of new customers is included, and late-arriving rows are attributed to their activity dates.
    """
    store = Store(spark, output_dir)
    table_stats_df = load(
        read_tables(spark, data_dir),
        store,
        ends=F.array(F.min("activity_date"), F.max("activity_date")),
    )
    date_bounds_df = table_stats_df.select(F.explode("ends").alias("activity_date"))
    RefreshJob(
        RefreshResults(get_stored_tables(store), rules, date_bounds_df), store
    ).run()
    ltv_df = store.read(LTV_TABLE).select(
        "customer_id",
        "recency_days",
        "monetary_6mo_inr",
        "rfm_segment",
        "estimated_ltv_inr",
    )
    churn_df = store.read(CHURN_TABLE).select(
        "customer_id", "activity_change_pct", "churn_risk_tier"
    )
    return ltv_df.join(churn_df, "customer_id")
