"""Incremental updates to the retention grid from new customers and new or late-arriving activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.incremental.base import IncrementalTable
from patronage.operators.activity import pack_months, unpack_months
from patronage.operators.cohorts import Cohorts
from patronage.operators.lookup import lookup_candidate_rows
from patronage.operators.sets import upsert_rows, union_all
from patronage.plans.retention import RETENTION_TABLE
from patronage.sources.layout import partition_by_hash
from patronage.sources.schemas import CUSTOMERS
from patronage.sources.store import Store
from patronage.sources.tables import Tables, read_tables


class RetentionGrid(IncrementalTable):
    """Retention grid backed by a counts table and a state table of hub customers and active-month bitmasks.

    Active months are also tracked for ids missing from the hub, since those customers may be added later.
    Counts are also kept for small cohorts, since they may later reach the minimum size.
    """

    keys = ("cohort_month", "month_offset")

    def __init__(
        self, store: Store, name: str = RETENTION_TABLE, cohorts: Cohorts = Cohorts()
    ) -> None:
        if cohorts.by:
            raise ValueError("a maintained grid has cohorts by signup month alone")
        super().__init__(store, name)
        self._cohorts = cohorts
        self._state = f"{name}_state"
        self._counts = f"{name}_counts"

    def build(self, activity: DataFrame, tables: Tables) -> None:
        layout = partition_by_hash(self.store.spark, "customer_id")
        self.store.replace(
            self._state, self._state_rows(activity, tables[CUSTOMERS]), layout
        )
        state = self.store.read(self._state)
        self._save_counts(*self._added_counts(state, known=state.limit(0)))
        self.store.replace(self.name, self._grid())

    def update(self, activity: DataFrame, newcomers: DataFrame) -> None:
        known = lookup_candidate_rows(
            self.store,
            self._state,
            union_all([activity, newcomers]).select("customer_id"),
        )
        new_state = self.store.append(
            self._state, self._state_rows(activity, newcomers)
        )
        self._save_counts(
            *self._added_counts(new_state, known), self.store.read(self._counts)
        )
        self.store.upsert(self.name, self._grid().exceptAll(self.read()), self.keys)
        self.store.compact(self._state, _merge_masks)

    def _state_rows(self, activity: DataFrame, customers: DataFrame) -> DataFrame:
        return union_all([self._cohorts.members(customers), pack_months(activity)])

    def _added_counts(
        self, new_state: DataFrame, known: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return cohort size and retained count deltas for ``new_state``, given its ids' ``known`` state rows."""
        cohort_sizes = self._cohorts.sizes(new_state.dropna(subset="cohort_month"))
        return cohort_sizes, self._cohorts.retained(
            unpack_months(_get_uncounted_months(new_state, known))
        )

    def _save_counts(self, *partial_counts: DataFrame) -> None:
        """Sum and save cohort sizes and retained counts. Sizes are stored in rows with a null ``month_offset``."""
        agg_exprs = [
            F.sum(name).alias(name) for name in ("cohort_size", "retained_customers")
        ]
        self.store.replace(
            self._counts, union_all(partial_counts).groupBy(*self.keys).agg(*agg_exprs)
        )

    def _grid(self) -> DataFrame:
        counts = self.store.read(self._counts)
        is_size_row = F.col("month_offset").isNull()
        cohort_sizes = counts.filter(is_size_row).select("cohort_month", "cohort_size")
        retained_counts = counts.filter(~is_size_row).drop("cohort_size")
        return self._cohorts.with_rates(
            self._cohorts.grid(cohort_sizes, retained_counts)
        )


def _get_uncounted_months(new_state: DataFrame, known: DataFrame) -> DataFrame:
    """Return bitmasks of uncounted active months: all months for new cohort members, new ones for existing members."""
    is_known = F.col("is_known")
    customer_window = Window.partitionBy("customer_id")
    was_member = F.bool_or(is_known & F.col("cohort_month").isNotNull()).over(
        customer_window
    )
    counted_mask = F.coalesce(
        F.bit_or(F.when(is_known & F.col("was_member"), F.col("month_mask"))), F.lit(0)
    )
    return (
        union_all([new_state, known.withColumn("is_known", F.lit(True))])
        .withColumns(
            {
                "was_member": was_member,
                "cohort_month": F.max("cohort_month").over(customer_window),
            }
        )
        .dropna(subset=["cohort_month", "month_block"])
        .groupBy("customer_id", "cohort_month", "month_block")
        .agg(
            F.bit_or("month_mask")
            .bitwiseAND(F.bitwise_not(counted_mask))
            .alias("month_mask")
        )
    )


def _merge_masks(state: DataFrame) -> DataFrame:
    return state.groupBy("customer_id", "cohort_month", "month_block").agg(
        F.bit_or("month_mask").alias("month_mask")
    )


def incremental_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Incrementally update the retention grid and compare each cell with the initial snapshot.

    The result matches a full rebuild over the existing and loadable rows. ``change_kind`` shows which
    published figures were restated.
    """
    grid = RetentionGrid(Store(spark, output_dir))
    grid.catch_up(read_tables(spark, data_dir), increments)
    return upsert_rows(grid.read_start(), grid.read(), grid.keys)
