"""Incremental updates to churn and value scores from new customers and new or late-arriving activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import (
    date_literal,
    to_month_index,
    month_start,
    add_months_with_overflow,
)
from patronage.functions.numbers import bit, cast_decimals_to_double, total
from patronage.functions.rules import DEFAULT_RULES, Rules
from patronage.incremental.base import IncrementalTable
from patronage.operators.activity import get_latest_activity_date
from patronage.operators.features import with_activity_counters
from patronage.operators.lookup import lookup_candidate_rows, read_pruned
from patronage.operators.scoring import (
    CHURN_COLUMNS,
    VALUE_COLUMNS,
    add_churn_scores,
    with_value_scores,
)
from patronage.operators.sets import union_all
from patronage.plans.scores import CHURN_TABLE, LTV_TABLE
from patronage.session import run_concurrently
from patronage.sources.layout import (
    partition_by_hash,
    partition_by_month,
    month_partition_value,
)
from patronage.sources.literals import create_literal_df
from patronage.sources.schemas import CUSTOMERS, MONEY_SUM
from patronage.sources.scratch import materialize
from patronage.sources.store import Store
from patronage.sources.tables import Tables, read_tables


def _aggregate_customer_totals(*partial_totals: DataFrame) -> DataFrame:
    """Aggregate partial totals into one row per customer. Each input may have a subset of the columns."""
    return (
        union_all(partial_totals)
        .groupBy("customer_id")
        .agg(
            *[F.max(name).alias(name) for name in ("signup_date", "last_day")],
            *[
                F.coalesce(F.bit_or(name), F.lit(0)).alias(name)
                for name in ("source_mask", "month_mask")
            ],
            *[
                total(name).alias(name)
                for name in ("last_3mo_activity", "prior_3mo_activity")
            ],
            total("monetary_6mo_inr").cast(MONEY_SUM).alias("monetary_6mo_inr"),
        )
    )


class CustomerScores(IncrementalTable):
    """Selected value and churn score ``columns``, computed from one row of running totals per customer.

    New rows are added to their customer's totals. When the as-of date (the latest activity date) advances, the
    totals are adjusted using only the dates that cross a window boundary, read from daily aggregates partitioned
    by month. All customers are rescored only when that date advances or the columns include quintiles.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        columns: Sequence[str],
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(store, name)
        self._columns = columns
        self._rules = rules
        self._is_ranked = not set(columns) <= set(CHURN_COLUMNS)
        self._totals = f"{name}_totals"
        self._days = f"{name}_days"
        self._today_mark = f"{name}_today"

    @property
    def _today(self) -> Column:
        return date_literal(self.store.marks.get(self._today_mark))

    @property
    def _first_needed_day(self) -> Column:
        """Earliest date to retain in the daily aggregates.

        Truncated to the month, since day overflow can move a window boundary backward, e.g. from March 3 to March 1.
        """
        return F.add_months(month_start(self._today), -self._rules.lookback_months)

    def build(self, activity: DataFrame, tables: Tables) -> None:
        self.store.marks.pop(self._today_mark, None)
        self._advance(activity)
        self.store.replace(
            self._days, self._daily_sums(activity), partition_by_month("activity_date")
        )
        totals = _aggregate_customer_totals(
            *self._additions(activity, tables[CUSTOMERS])
        )
        self.store.replace(
            self._totals, totals, partition_by_hash(self.store.spark, "customer_id")
        )
        self.store.replace(self.name, self._score(self.store.read(self._totals)))

    def update(self, activity: DataFrame, newcomers: DataFrame) -> None:
        store, previous_as_of = self.store, self._today
        has_advanced = self._advance(activity)
        deltas = self._additions(activity, newcomers)
        if not has_advanced:
            # A lookup reads its keys twice, so pre-aggregate the batch to one row per customer.
            deltas = [materialize(_aggregate_customer_totals(*deltas))]
        affected_ids = union_all(deltas).select("customer_id")
        totals = _aggregate_customer_totals(
            *deltas,
            *(
                self._aged(previous_as_of)
                if has_advanced
                else [lookup_candidate_rows(store, self._totals, affected_ids)]
            ),
        )

        def save_totals() -> None:
            if has_advanced:
                store.replace(self._totals, totals, store.layout(self._totals))
            else:
                store.upsert(self._totals, totals, ["customer_id"])

        run_concurrently(
            store.spark,
            [save_totals, lambda: store.append(self._days, self._daily_sums(activity))],
        )
        store.compact(self._days)
        if has_advanced:
            store.replace(self.name, self._score(store.read(self._totals)))
        elif self._is_ranked:
            # Ranking takes several passes, so materialize the totals to avoid merging the upserts on each one.
            store.replace(self.name, self._score(materialize(store.read(self._totals))))
        else:
            store.upsert(
                self.name,
                self._score(lookup_candidate_rows(store, self._totals, affected_ids)),
                ["customer_id"],
            )

    def _advance(self, activity: DataFrame) -> bool:
        """Advance the as-of date to the latest date in ``activity`` and return whether it changed."""
        if self._today_mark in self.store.marks:
            # Predicate pushdown lets Parquet skip row groups that contain no later dates.
            activity = activity.filter(F.col("activity_date") > self._today)
        latest_date = get_latest_activity_date(activity)
        if latest_date is None:
            return False
        self.store.marks[self._today_mark] = latest_date.isoformat()
        return True

    def _daily_sums(self, activity: DataFrame) -> DataFrame:
        recent_activity = activity.filter(
            F.col("activity_date") >= self._first_needed_day
        )
        agg_exprs = F.count("*").alias("activity_rows"), F.sum("amount").cast(
            MONEY_SUM
        ).alias("amount")
        return recent_activity.groupBy("customer_id", "activity_date").agg(*agg_exprs)

    def _window_terms(self, before: Column) -> list[Column]:
        """Return per-row deltas to the windowed totals when the as-of date moves from ``before`` to the current one."""
        rules = self._rules
        date_col = F.col("activity_date")
        windows = {
            "last_3mo_activity": (rules.in_last_period, "activity_rows"),
            "prior_3mo_activity": (rules.in_prior_period, "activity_rows"),
            "monetary_6mo_inr": (rules.in_value_window, "amount"),
        }
        exprs = [
            F.when(
                rules.in_value_window(date_col, self._today),
                bit(to_month_index(date_col)),
            ).alias("month_mask")
        ]
        for name, (in_window, value_col) in windows.items():
            is_inside, was_inside = (
                in_window(date_col, as_of).eqNullSafe(True).cast("int")
                for as_of in (self._today, before)
            )
            exprs.append((F.col(value_col) * (is_inside - was_inside)).alias(name))
        return exprs

    def _additions(self, activity: DataFrame, customers: DataFrame) -> list[DataFrame]:
        base_columns = (
            "customer_id",
            "source_mask",
            F.col("activity_date").alias("last_day"),
        )
        deltas = with_activity_counters(activity).select(
            *base_columns, *self._window_terms(before=date_literal(None))
        )
        return [deltas, customers.select("customer_id", "signup_date")]

    def _aged(self, before: Column) -> list[DataFrame]:
        """Return the stored totals and the adjustments that roll them from ``before`` to the current as-of date.

        The value window covers only part of its first month, so that month's activity bit is recomputed.
        Monthly partitions older than the lookback period are dropped.
        """
        rules = self._rules
        as_of = self._today
        dummy_df = create_literal_df(self.store.spark, [(0,)], "unused int")
        window_start = add_months_with_overflow(as_of, -rules.value_months)
        date_ranges = (
            [F.sequence(window_start, F.last_day(window_start))]
            if self._is_ranked
            else []
        )
        for months in sorted(
            {rules.value_months, rules.trend_months, 2 * rules.trend_months}
        ):
            date_ranges.append(
                F.sequence(
                    add_months_with_overflow(F.coalesce(before, as_of), -months),
                    add_months_with_overflow(as_of, -months),
                )
            )
        boundary_dates = dummy_df.select(
            F.explode(F.concat(*date_ranges)).alias("activity_date")
        )
        adjustments = read_pruned(self.store, self._days, boundary_dates).select(
            "customer_id", *self._window_terms(before)
        )

        bounds = dummy_df.select(
            to_month_index(window_start), to_month_index(before), self._first_needed_day
        )
        first_month, last_month, cutoff_date = bounds.first()
        self.store.drop_partitions(
            self._days, range(month_partition_value(cutoff_date))
        )
        retained_mask = sum(
            bit(F.lit(month)) for month in range(first_month + 1, (last_month or 0) + 1)
        )
        totals = self.store.read(self._totals).withColumn(
            "month_mask", F.col("month_mask").bitwiseAND(retained_mask)
        )
        return [totals, adjustments]

    def _score(self, totals: DataFrame) -> DataFrame:
        features = totals.filter(F.col("signup_date").isNotNull()).withColumns(
            {
                "recency_days": F.datediff(self._today, "last_day"),
                "frequency_months": F.bit_count("month_mask").cast("long"),
                "source_diversity": F.bit_count("source_mask").cast("long"),
            }
        )
        if self._is_ranked:
            features = with_value_scores(features, self._rules)
        return cast_decimals_to_double(
            add_churn_scores(features, self._rules).select(*self._columns)
        )


def _join_initial_scores(scores: CustomerScores, column: str, alias: str) -> DataFrame:
    initial_scores = scores.read_start().select(
        "customer_id", F.col(column).alias(alias)
    )
    return scores.read().join(initial_scores, "customer_id", "left")


def incremental_churn_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Incrementally update the churn scores and return them with each customer's initial tier.

    The result matches a full rebuild over the existing and loadable rows. ``previous_tier`` is null for
    customers added after the initial build.
    """
    scores = CustomerScores(Store(spark, output_dir), CHURN_TABLE, CHURN_COLUMNS)
    scores.catch_up(read_tables(spark, data_dir), increments)
    return _join_initial_scores(scores, "churn_risk_tier", "previous_tier")


def incremental_ltv_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 3,
) -> DataFrame:
    """Incrementally update the lifetime value scores and return them with each customer's initial segment.

    The result matches a full rebuild over the existing and loadable rows. ``previous_segment`` is null for
    customers added after the initial build.
    """
    scores = CustomerScores(Store(spark, output_dir), LTV_TABLE, VALUE_COLUMNS)
    scores.catch_up(read_tables(spark, data_dir), increments)
    return _join_initial_scores(scores, "rfm_segment", "previous_segment")
