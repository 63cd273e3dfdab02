"""Streaming jobs that maintain the activity log and monthly activity aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import month_start
from patronage.functions.numbers import count_distinct_bits
from patronage.operators.activity import source_bit, unify_activity
from patronage.operators.lookup import anti_join_table, lookup_candidate_rows
from patronage.operators.validation import (
    RECORD_KEY,
    validate_records,
    get_existing_keys,
    deduplicate_valid_records,
)
from patronage.sources.layout import partition_by_hash, partition_by_month
from patronage.sources.schemas import INBOUND, SOURCES
from patronage.sources.scratch import materialize
from patronage.sources.tables import Tables
from patronage.streaming.replay import replay
from patronage.streaming.runner import StreamJob


class InboundActivity(StreamJob):
    """Validates and deduplicates inbound records into an activity log with one row per source and key.

    Existing keys are copied once into sorted hash buckets, so micro-batches do not need to scan the source tables.
    """

    name = "inbound_activity"
    quarantine = "inbound_quarantine"
    taken_keys = "inbound_taken_keys"
    inputs = (INBOUND,)
    keys = ("source", "record_key")

    def prepare(self) -> None:
        hash_layout = partition_by_hash(self.store.spark, "record_key")
        self.store.declare(
            self.quarantine, f"{INBOUND.schema.toNullable().toDDL()}, fault string"
        )
        self.store.declare(
            self.name,
            "source string, record_key string, record_id bigint, customer_id string, activity_date date",
            hash_layout,
        )
        self.store.replace(
            self.taken_keys,
            get_existing_keys(self.static, SOURCES),
            hash_layout._replace(gather=True),
        )

    def transform(self, streams: Tables) -> DataFrame:
        return validate_records(streams[INBOUND])

    def apply(self, batch_df: DataFrame) -> None:
        invalid_df = (
            batch_df.filter(F.col("fault").isNotNull()).drop("record_key").distinct()
        )
        self.store.upsert(self.quarantine, invalid_df, ["record_id"])

        valid_df = materialize(deduplicate_valid_records(batch_df, SOURCES))
        existing_df = lookup_candidate_rows(
            self.store, self.name, valid_df.select(*self.keys)
        )
        incoming_df = anti_join_table(
            valid_df, self.store, self.taken_keys, RECORD_KEY
        ).select(*existing_df.columns)
        existing_ids_df = existing_df.select(
            *self.keys, F.col("record_id").alias("held_by")
        )
        # On a key conflict, keep the record sent first (lowest record_id), regardless of arrival order.
        should_upsert = F.col("held_by").isNull() | (
            F.col("record_id") < F.col("held_by")
        )
        upserts_df = (
            incoming_df.join(existing_ids_df, list(self.keys), "left")
            .filter(should_upsert)
            .drop("held_by")
        )
        self.store.upsert(self.name, upserts_df, self.keys)


class MonthlyActivity(StreamJob):
    """Counts rows and distinct sources per customer ID and month in the state store, and upserts changed months."""

    name = "monthly_activity"
    inputs = SOURCES
    is_stateful = True

    def prepare(self) -> None:
        self.store.declare(
            self.name,
            "customer_id string, activity_month date, activity_rows bigint, active_sources bigint, "
            "last_activity_date date",
            partition_by_month("activity_month"),
        )

    def transform(self, streams: Tables) -> DataFrame:
        return (
            unify_activity(streams)
            .groupBy(
                "customer_id", month_start("activity_date").alias("activity_month")
            )
            .agg(
                F.count("*").alias("activity_rows"),
                count_distinct_bits(source_bit(F.col("source"))).alias(
                    "active_sources"
                ),
                F.max("activity_date").alias("last_activity_date"),
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.store.upsert(self.name, batch_df, ["customer_id", "activity_month"])


def stream_inbound_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream inbound records and return the activity rows that a batch load would accept, each exactly once."""
    return replay(InboundActivity, spark, data_dir, output_dir)


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the five sources and return row count, source count and last activity date per customer ID and month."""
    return replay(MonthlyActivity, spark, data_dir, output_dir)
