"""A daily rollup of activity and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numbers import cast_decimals_to_double, total
from patronage.incremental.base import IncrementalTable
from patronage.operators.lookup import lookup_candidate_rows
from patronage.operators.sets import union_all
from patronage.sources.layout import partition_by_month
from patronage.sources.schemas import MONEY_SUM, SOURCES
from patronage.sources.store import Store
from patronage.sources.tables import Tables, read_tables

_ROLLUP_KEY = ("customer_id", "activity_date", "source")


def _merge_daily_totals(activity: DataFrame, *existing_totals: DataFrame) -> DataFrame:
    """Add ``activity`` to ``existing_totals`` and return the totals for the affected rollup keys only."""
    new_rows = activity.withColumns(
        {"activity_rows": F.lit(1), "spend_inr": F.col("amount"), "is_new": F.lit(True)}
    )
    return (
        union_all([new_rows, *existing_totals])
        .groupBy(*_ROLLUP_KEY)
        .agg(
            F.sum("activity_rows").alias("activity_rows"),
            total("spend_inr").cast(MONEY_SUM).alias("spend_inr"),
            F.bool_or("is_new").alias("has_changed"),
        )
        .filter("has_changed")
        .drop("has_changed")
    )


class DailyRollup(IncrementalTable):
    """Row counts and spend per customer, date and source.

    An update reads only the affected dates and upserts only the affected keys.
    """

    inputs = SOURCES

    def build(self, activity: DataFrame, tables: Tables) -> None:
        self.store.replace(
            self.name,
            _merge_daily_totals(activity),
            partition_by_month("activity_date", "customer_id"),
        )

    def update(self, activity: DataFrame, newcomers: DataFrame) -> None:
        existing_totals = lookup_candidate_rows(
            self.store, self.name, activity.select(*_ROLLUP_KEY)
        )
        self.store.upsert(
            self.name, _merge_daily_totals(activity, existing_totals), _ROLLUP_KEY
        )


def daily_rollup_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Merge loadable inbound activity into the daily rollup; late-arriving rows count toward their activity date."""
    rollup = DailyRollup(Store(spark, output_dir), "daily_rollup")
    rollup.catch_up(read_tables(spark, data_dir), increments)
    return cast_decimals_to_double(rollup.read())
