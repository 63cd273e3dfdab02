"""Win-back alerts for customers who return after a long period of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.rules import CHURN_INACTIVITY_DAYS
from patronage.operators.activity import unify_activity
from patronage.operators.lookup import lookup_candidate_rows
from patronage.sources.layout import partition_by_hash
from patronage.sources.schemas import CUSTOMERS, SOURCES
from patronage.sources.tables import Tables
from patronage.streaming.replay import replay
from patronage.streaming.runner import StreamJob


class WinbackAlerts(StreamJob):
    """Keeps each customer ID's activity dates in the state store, bounded at one entry per calendar day.

    Alerts are recomputed from these dates for every customer in a batch, so a late row that falls within
    an inactivity gap updates or retracts that gap's alert.
    """

    name = "winback_alerts"
    members = "winback_members"
    inputs = SOURCES
    is_stateful = True
    silence_days = CHURN_INACTIVITY_DAYS

    def prepare(self) -> None:
        layout = partition_by_hash(self.store.spark, "customer_id")
        schema = (
            "customer_id string, return_date date, previous_date date, silent_days int"
        )
        self.store.declare(self.name, schema, layout)
        self.store.replace(
            self.members, self.static[CUSTOMERS].select("customer_id"), layout
        )

    def transform(self, streams: Tables) -> DataFrame:
        activity_dates = F.sort_array(F.collect_set("activity_date"))
        return (
            unify_activity(streams)
            .groupBy("customer_id")
            .agg(activity_dates.alias("days"))
        )

    def apply(self, batch: DataFrame) -> None:
        keys = ["customer_id", "return_date"]
        customer_ids = batch.select("customer_id")
        alerts = (
            batch.select(
                "customer_id",
                "days",
                F.posexplode("days").alias("index", "return_date"),
            )
            .select(*keys, F.get("days", F.col("index") - 1).alias("previous_date"))
            .withColumn("silent_days", F.datediff("return_date", "previous_date"))
            .filter(F.col("silent_days") > self.silence_days)
            .join(
                lookup_candidate_rows(self.store, self.members, customer_ids),
                "customer_id",
            )
        )
        stored_alerts = (
            lookup_candidate_rows(self.store, self.name, customer_ids)
            .join(customer_ids, "customer_id", "left_semi")
            .select(*keys)
        )
        is_retracted = F.col("silent_days").isNull()
        self.store.upsert(
            self.name,
            alerts.join(stored_alerts, keys, "full"),
            keys,
            delete=is_retracted,
        )


def stream_winback_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the dates on which customers in the customer table returned after more than 90 days of inactivity."""
    return replay(WinbackAlerts, spark, data_dir, output_dir)
