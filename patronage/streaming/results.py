"""Streaming jobs that update the retention grid and customer scores against a static customer table."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from patronage.incremental.base import IncrementalTable
from patronage.incremental.retention import RetentionGrid
from patronage.incremental.scores import CustomerScores
from patronage.operators.activity import unify_activity
from patronage.operators.scoring import CHURN_COLUMNS
from patronage.plans.retention import RETENTION_TABLE
from patronage.sources.schemas import CUSTOMERS, SOURCES
from patronage.sources.tables import Tables
from patronage.streaming.replay import replay
from patronage.streaming.runner import StreamJob


class _MaintenanceStream(StreamJob):
    """Builds an incremental table from the first batch of activity and updates it with each subsequent batch."""

    inputs = SOURCES

    @abstractmethod
    def table(self) -> IncrementalTable:
        """Return the incremental table that this job maintains."""

    def transform(self, streams: Tables) -> DataFrame:
        return unify_activity(streams, "amount")

    def apply(self, batch: DataFrame) -> None:
        if self.batches_applied:
            self.table().update(batch, newcomers=self.static[CUSTOMERS].limit(0))
        else:
            self.table().build(batch, self.static)


class RetentionStream(_MaintenanceStream):
    """Counts a customer in a retention grid cell when their first activity for that month arrives."""

    name = RETENTION_TABLE

    def table(self) -> IncrementalTable:
        return RetentionGrid(self.store, self.name)


class ScoreStream(_MaintenanceStream):
    """Rescores all customers after each batch, as of the latest activity date seen so far."""

    name = "customer_scores"

    def table(self) -> IncrementalTable:
        return CustomerScores(
            self.store, self.name, (*CHURN_COLUMNS, "rfm_segment", "estimated_ltv_inr")
        )


def stream_cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the cohort retention grid from the five source streams."""
    return replay(RetentionStream, spark, data_dir, output_dir)


def stream_customer_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's churn scores, RFM segment and estimated LTV from the five source streams."""
    return replay(ScoreStream, spark, data_dir, output_dir)
