"""The main entry point for scoring, combining the customer hub, activity log and scoring date."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import date_literal
from patronage.functions.rules import DEFAULT_RULES, Rules
from patronage.operators.activity import get_latest_activity_date, unify_activity
from patronage.operators.features import (
    Measures,
    churn_measures,
    aggregate_per_customer,
    with_activity_counters,
    value_measures,
    union_hub_rows,
)
from patronage.operators.scoring import add_churn_scores, with_value_scores
from patronage.sources.schemas import CUSTOMERS
from patronage.sources.scratch import materialize
from patronage.sources.tables import Tables

# Source columns available to measures. Spark prunes any that a query's measures do not reference.
_MEASURE_INPUT_COLUMNS = (
    "amount",
    "duration_seconds",
    "pages_viewed",
    "resolved",
    "csat_score",
)


class CustomerBase:
    """Scores the customers in a set of tables.

    By default, every customer is scored as of the latest activity date. If ``as_of`` is given, only customers
    who had signed up by that date are scored, and later activity is ignored. Extra keyword arguments define
    additional per-customer aggregates, computed in the same pass.
    """

    def __init__(self, tables: Tables, rules: Rules = DEFAULT_RULES) -> None:
        self.tables = tables
        self.rules = rules

    @property
    def customers(self) -> DataFrame:
        return self.tables[CUSTOMERS]

    @cached_property
    def activity(self) -> DataFrame:
        return unify_activity(self.tables, *_MEASURE_INPUT_COLUMNS)

    @cached_property
    def today(self) -> Column:
        """The latest activity date as a literal, including orphan rows; null if there is no activity."""
        return date_literal(get_latest_activity_date(self.activity))

    def measure(self, measures: Measures, as_of: Column | None = None) -> DataFrame:
        """Compute ``measures``, returning one row per customer."""
        customers = (
            self.customers
            if as_of is None
            else self.customers.filter(F.col("signup_date") <= as_of)
        )
        return aggregate_per_customer(
            union_hub_rows(with_activity_counters(self.activity), customers), measures
        )

    def churn_scores(
        self, as_of: Column | None = None, **extra_measures: Column
    ) -> DataFrame:
        measures = churn_measures(self._scoring_day(as_of), self.rules) | extra_measures
        return add_churn_scores(self.measure(measures, as_of), self.rules)

    def value_scores(
        self, as_of: Column | None = None, **extra_measures: Column
    ) -> DataFrame:
        measures = value_measures(self._scoring_day(as_of), self.rules) | extra_measures
        return with_value_scores(materialize(self.measure(measures, as_of)), self.rules)

    def scores(
        self, as_of: Column | None = None, **extra_measures: Column
    ) -> DataFrame:
        """Compute both value and churn scores for each customer."""
        measures = churn_measures(self._scoring_day(as_of), self.rules) | extra_measures
        return add_churn_scores(self.value_scores(as_of, **measures), self.rules)

    def _scoring_day(self, as_of: Column | None) -> Column:
        return self.today if as_of is None else as_of
