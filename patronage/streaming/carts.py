"""Streaming job that matches add-to-cart events to subsequent purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lookup import (
    build_bloom_filter,
    lookup_candidate_rows,
    read_pruned,
)
from patronage.operators.sets import union_all
from patronage.operators.timeline import asof_join_nearest_day
from patronage.sources.layout import partition_by_month
from patronage.sources.schemas import CART_EVENT, EVENTS, TRANSACTIONS
from patronage.sources.scratch import materialize
from patronage.sources.tables import Tables
from patronage.streaming.replay import replay
from patronage.streaming.runner import StreamJob


class CartConversion(StreamJob):
    """Matches new carts, and stored carts with a new purchase in their conversion window, to purchase dates.

    A stream-stream join would pair every cart of a high-volume account with each of its purchases that week,
    and could not report abandoned carts without dropping late rows. This job lets either side arrive first.
    """

    name = "cart_conversion"
    purchase_days = "cart_conversion_purchase_days"
    inputs = (EVENTS, TRANSACTIONS)
    reach_days = 7

    def prepare(self) -> None:
        self.store.declare(
            self.name,
            "event_id string, customer_id string, cart_date date, purchase_date date, converted boolean",
            partition_by_month("cart_date", "customer_id"),
        )
        self.store.declare(
            self.purchase_days,
            "customer_id string, match_date date",
            partition_by_month("match_date"),
        )

    def transform(self, streams: Tables) -> DataFrame:
        carts = streams[EVENTS].filter(F.col("event_type") == CART_EVENT)
        purchases = streams[TRANSACTIONS].filter(F.col("amount") > 0)
        return union_all(
            [
                carts.select(
                    "event_id",
                    "customer_id",
                    F.to_date("event_timestamp").alias("cart_date"),
                ),
                purchases.select(
                    "customer_id", F.col("transaction_date").alias("match_date")
                ),
            ]
        )

    def apply(self, batch: DataFrame) -> None:
        is_cart = F.col("event_id").isNotNull()
        new_purchase_dates = (
            batch.filter(~is_cart).select("customer_id", "match_date").distinct()
        )
        affected_carts = self._carts_in_reach(
            self.store.append(self.purchase_days, new_purchase_dates)
        )
        carts = materialize(
            union_all([batch.filter(is_cart), affected_carts]).drop("match_date")
        )

        window_dates = F.explode(
            F.sequence("cart_date", F.date_add("cart_date", self.reach_days))
        ).alias("match_date")
        customer_filter = build_bloom_filter(carts.select("customer_id"))
        purchase_dates = read_pruned(
            self.store, self.purchase_days, carts.select(window_dates), customer_filter
        )
        purchases = purchase_dates.withColumn("match_rank", F.lit(0))
        match_date = F.col("match_date")
        changed_carts = (
            asof_join_nearest_day(carts, "cart_date", purchases, self.reach_days)
            .filter(
                F.col("converted").isNull()
                | ~match_date.eqNullSafe(F.col("purchase_date"))
            )
            .withColumns(
                {"purchase_date": match_date, "converted": match_date.isNotNull()}
            )
        )
        # event_id alone is unique; customer_id and cart_date are in the upsert key to support lookups.
        keys = ["event_id", "customer_id", "cart_date"]
        self.store.upsert(
            self.name, changed_carts.select(*keys, "purchase_date", "converted"), keys
        )
        self.store.compact(self.purchase_days, DataFrame.distinct)

    def _carts_in_reach(self, purchase_dates: DataFrame) -> DataFrame:
        cart_dates = F.explode(
            F.sequence(F.date_sub("match_date", self.reach_days), "match_date")
        )
        lookup_keys = purchase_dates.select(
            "customer_id", cart_dates.alias("cart_date")
        )
        return lookup_candidate_rows(self.store, self.name, lookup_keys)


def stream_cart_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each add-to-cart event with the customer's first purchase within the next seven days, if any."""
    return replay(CartConversion, spark, data_dir, output_dir)
