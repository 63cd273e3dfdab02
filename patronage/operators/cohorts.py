"""Signup cohorts and the grid of cohort by months since signup."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from patronage.functions.dates import month_difference, month_start
from patronage.functions.numbers import per_mille, percent, rounded_ratio
from patronage.operators.activity import get_active_months
from patronage.operators.sets import left_join_fill_zero


@dataclass(frozen=True)
class Cohorts:
    """The grouping columns and tracking period for a cohort analysis.

    A cohort contains customers with the same signup month and the same values for the hub columns in ``by``.
    Cohorts smaller than ``min_size`` are excluded from grids to reduce noise.
    """

    by: tuple[str, ...] = ()
    max_offset: int = 12
    min_size: int = 5

    @property
    def keys(self) -> list[str]:
        return [*self.by, "cohort_month"]

    @property
    def along_offsets(self) -> WindowSpec:
        """A window partitioned by cohort and ordered by month offset."""
        return Window.partitionBy(*self.keys).orderBy("month_offset")

    def members(self, customers: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each customer's cohort keys and ``extra_columns``."""
        return customers.select(
            "customer_id",
            *self.by,
            month_start("signup_date").alias("cohort_month"),
            *extra_columns,
        )

    def sizes(self, members: DataFrame) -> DataFrame:
        """Count signups per cohort, including customers who were never active."""
        return members.groupBy(*self.keys).agg(F.count("*").alias("cohort_size"))

    def cells(self, member_months: DataFrame, *measures: Column) -> DataFrame:
        """Aggregate members' monthly activity by cohort and month offset."""
        return (
            member_months.withColumn(
                "month_offset", month_difference("activity_month", "cohort_month")
            )
            .filter(F.col("month_offset").between(0, self.max_offset))
            .groupBy(*self.keys, "month_offset")
            .agg(*measures)
        )

    def retained(self, member_months: DataFrame) -> DataFrame:
        """Count active members per cohort and month offset, given one row per member and active month."""
        return self.cells(member_months, F.count("*").alias("retained_customers"))

    def grid(self, sizes: DataFrame, cells: DataFrame) -> DataFrame:
        """Build a dense grid of offsets for cohorts of at least ``min_size``, zero-filling inactive months."""
        offsets = F.explode(F.sequence(F.lit(0), F.lit(self.max_offset)))
        spine = sizes.filter(F.col("cohort_size") >= self.min_size).withColumn(
            "month_offset", offsets
        )
        measures = [name for name in cells.columns if name not in spine.columns]
        return left_join_fill_zero(spine, cells).select(*spine.columns, *measures)

    def with_rates(self, grid: DataFrame) -> DataFrame:
        """Add the retention percentage and its change: the unrounded rate minus the previous month's rounded rate."""
        retained = F.col("retained_customers")
        cohort_size = F.col("cohort_size")
        previous_per_mille = F.lag(per_mille(retained, cohort_size)).over(
            self.along_offsets
        )
        change = (
            rounded_ratio(
                1000 * retained - previous_per_mille * cohort_size, cohort_size
            )
            / 10.0
        )
        return grid.withColumns(
            {
                "retention_pct": percent(retained, cohort_size),
                "pct_point_change_vs_prev_month": change,
            }
        )

    def retention(self, customers: DataFrame, activity: DataFrame) -> DataFrame:
        """Build the retention grid. Members count in every month they are active, so retention can increase."""
        members = self.members(customers)
        return self.retention_of(members, get_active_months(activity, members))

    def retention_of(self, members: DataFrame, member_months: DataFrame) -> DataFrame:
        """Build the retention grid from one row per member and active month."""
        return self.with_rates(
            self.grid(self.sizes(members), self.retained(member_months))
        )

    def in_order(self, grid: DataFrame) -> DataFrame:
        return grid.orderBy(*self.keys, "month_offset")
