"""Monthly customer activity and activity projections since signup."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.activity import unify_activity
from patronage.operators.tenure import (
    CUSTOMER_PROFILES,
    TENURE_END,
    CustomerProfile,
    expand_tenure,
    project_activity_probability,
    build_tenure_activity,
    pick_weighted_group,
)
from patronage.sources.schemas import CUSTOMERS
from patronage.sources.tables import read_tables


def _assign_customer_groups(
    spark: SparkSession, data_dir: str, profiles: Sequence[CustomerProfile]
) -> DataFrame:
    weights = {profile.name: profile.weight for profile in profiles}
    customers_df = read_tables(spark, data_dir)[CUSTOMERS]
    return customers_df.withColumn(
        "group_name", pick_weighted_group(F.col("customer_id"), weights)
    )


def tenure_months(
    spark: SparkSession, data_dir: str, end_date: date = TENURE_END
) -> DataFrame:
    """Return one row per customer and month from signup through ``end_date``, with an activity flag."""
    tables = read_tables(spark, data_dir)
    return build_tenure_activity(tables[CUSTOMERS], unify_activity(tables), end_date)


def assign_weighted_groups(
    spark: SparkSession,
    data_dir: str,
    profiles: Sequence[CustomerProfile] = CUSTOMER_PROFILES,
) -> DataFrame:
    """Assign each customer to a weighted group using only their ID, so assignment is deterministic across runs."""
    return _assign_customer_groups(spark, data_dir, profiles).select(
        "customer_id", "group_name"
    )


def project_activity_decay(
    spark: SparkSession,
    data_dir: str,
    end_date: date = TENURE_END,
    profiles: Sequence[CustomerProfile] = CUSTOMER_PROFILES,
) -> DataFrame:
    """Project each customer's activity probability per tenure month from their group's rate and decay.

    This is a planning estimate: groups match :func:`assign_weighted_groups`, and observed activity is not
    used.
    """
    probability = project_activity_probability(
        F.col("group_name"), F.col("month_index"), profiles
    )
    return expand_tenure(
        _assign_customer_groups(spark, data_dir, profiles), end_date
    ).select(
        "customer_id",
        "tenure_month",
        "month_index",
        "group_name",
        probability.alias("active_probability"),
    )
