"""Sessionization of the product event stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lookup import build_bloom_filter
from patronage.operators.timeline import get_time_bucket, sessionize_intervals
from patronage.sources.layout import PartitionLayout, month_partition_expr
from patronage.sources.schemas import CART_EVENT, EVENTS
from patronage.sources.scratch import materialize
from patronage.sources.tables import Tables
from patronage.streaming.replay import replay
from patronage.streaming.runner import StreamJob

_SESSION_KEY = ("customer_id", "session_start", "session_end")
# Sessions are partitioned by month. The few that cross a month boundary share one partition, whatever their length.
_CROSS_MONTH_PARTITION = 0
_START_MONTH = month_partition_expr("session_start")
_END_MONTH = month_partition_expr("session_end")
_LAYOUT = PartitionLayout(
    f"if({_START_MONTH} = {_END_MONTH}, {_START_MONTH}, {_CROSS_MONTH_PARTITION})",
    ["session_start"],
)


class EventSessions(StreamJob):
    """Merges each batch's events with any stored sessions within the inactivity gap.

    ``session_window`` is unsuitable: it requires a watermark or complete output mode, and it would shuffle
    all events of a high-volume account to one task. Instead, events are pre-aggregated into time buckets as
    wide as the gap. A bucket cannot span two sessions, and a customer has at most 48 buckets per day.
    """

    name = "event_sessions"
    inputs = (EVENTS,)
    max_gap = timedelta(minutes=30)

    def prepare(self) -> None:
        self.store.declare(
            self.name,
            "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "event_count bigint, cart_adds bigint",
            _LAYOUT,
        )

    def transform(self, streams: Tables) -> DataFrame:
        return streams[EVENTS].drop(EVENTS.key)

    def apply(self, batch: DataFrame) -> None:
        buckets = materialize(self._slots(batch))
        stored_sessions = self._sessions_near(buckets).withColumn(
            "is_new", F.lit(False)
        )
        intervals = buckets.withColumn("is_new", F.lit(True)).unionByName(
            stored_sessions
        )
        sessionized = sessionize_intervals(
            intervals, "session_start", "session_end", self.max_gap
        )
        self.store.upsert(
            self.name,
            _get_changed_sessions(sessionized),
            _SESSION_KEY,
            delete=F.col("event_count").isNull(),
        )

    def _sessions_near(self, buckets: DataFrame) -> DataFrame:
        """Read stored sessions that share a customer and date with a gap-padded bucket, pruning other months."""
        start_date = F.to_date("session_start")
        end_date = F.to_date("session_end")
        padded_bounds = F.array(
            F.col("session_start") - self.max_gap, F.col("session_end") + self.max_gap
        )
        lookup_keys = buckets.select(
            "customer_id", F.explode(padded_bounds.cast("array<date>")).alias("day")
        )
        months = {
            month
            for [month] in lookup_keys.selectExpr(month_partition_expr("day"))
            .distinct()
            .collect()
        }
        # Multi-day sessions get a null day, so they are matched on customer_id alone.
        bloom_filter = build_bloom_filter(
            lookup_keys.unionByName(
                buckets.select("customer_id"), allowMissingColumns=True
            )
        )

        def filter_candidates(sessions: DataFrame) -> DataFrame:
            return bloom_filter(
                sessions.withColumn("day", F.when(start_date == end_date, start_date))
            ).drop("day")

        return self.store.read(
            self.name, filter_candidates, months | {_CROSS_MONTH_PARTITION}
        )

    def _slots(self, events: DataFrame) -> DataFrame:
        event_time = F.col("event_timestamp")
        return (
            events.groupBy(
                "customer_id", get_time_bucket(event_time, self.max_gap).alias("slot")
            )
            .agg(
                F.min(event_time).alias("session_start"),
                F.max(event_time).alias("session_end"),
                F.count("*").alias("event_count"),
                F.count_if(F.col("event_type") == CART_EVENT).alias("cart_adds"),
            )
            .drop("slot")
        )


def _get_changed_sessions(sessionized: DataFrame) -> DataFrame:
    """Return sessions with new events, plus tombstones (null ``event_count``) for the sessions they replace."""
    interval = F.struct("session_start", "session_end")
    return (
        sessionized.groupBy("customer_id", "chain_start")
        .agg(
            F.bool_or("is_new").alias("has_changed"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("cart_adds").alias("cart_adds"),
            F.collect_list(F.when(~F.col("is_new"), interval)).alias("replaced"),
        )
        .filter("has_changed")
        .withColumnRenamed("chain_start", "session_start")
        .withColumn(
            "span",
            F.explode(F.array_append(F.array_remove("replaced", interval), interval)),
        )
        .withColumn(
            "event_count", F.when(F.col("span") == interval, F.col("event_count"))
        )
        .select("customer_id", "span.*", "event_count", "cart_adds")
    )


def stream_event_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize events per customer ID, splitting on gaps over 30 minutes. A late event may merge two sessions."""
    return replay(EventSessions, spark, data_dir, output_dir)
