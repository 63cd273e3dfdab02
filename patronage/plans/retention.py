"""Retention and revenue by signup cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import month_start
from patronage.functions.numbers import cast_decimals_to_double, percent
from patronage.operators.cohorts import Cohorts
from patronage.operators.customer_base import CustomerBase
from patronage.sources.schemas import CUSTOMERS, TRANSACTIONS
from patronage.sources.store import publish
from patronage.sources.tables import read_tables

RETENTION_TABLE = "cohort_retention_results"


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohorts: Cohorts = Cohorts(),
) -> DataFrame:
    """Publish each signup cohort's monthly retention rate and its month-over-month change.

    Returns one row per cohort of at least five customers and month offset 0 to 12, with gaps zero-filled.
    Signup does not count as activity, so month 0 can be below 100%. A customer who skips a month is counted
    again in later active months.
    """
    base = CustomerBase(read_tables(spark, data_dir))
    grid = cohorts.retention(base.customers, base.activity)
    return publish(cohorts.in_order(grid), RETENTION_TABLE, output_dir)


def cohort_sizes(
    spark: SparkSession, data_dir: str, cohorts: Cohorts = Cohorts()
) -> DataFrame:
    """Count signups per cohort, including cohorts too small for the retention grid."""
    sizes = cohorts.sizes(cohorts.members(read_tables(spark, data_dir)[CUSTOMERS]))
    return sizes.withColumn("is_in_grid", F.col("cohort_size") >= cohorts.min_size)


def retention_by_acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a retention grid for each acquisition channel.

    Shows which channels have the best retention. Channel values are not normalized, and the minimum cohort size
    applies per channel.
    """
    base = CustomerBase(read_tables(spark, data_dir))
    grid = Cohorts(by=("acquisition_channel",)).retention(base.customers, base.activity)
    return grid.drop("pct_point_change_vs_prev_month")


def retention_curve_observed(
    spark: SparkSession, data_dir: str, cohorts: Cohorts = Cohorts()
) -> DataFrame:
    """Pool all cohorts into one retention curve, excluding incomplete months that would understate retention."""
    base = CustomerBase(read_tables(spark, data_dir))
    total_customers = F.sum("cohort_size")
    retained_customers = F.sum("retained_customers")
    return (
        cohorts.retention(base.customers, base.activity)
        .filter(
            F.last_day(F.add_months("cohort_month", F.col("month_offset")))
            <= base.today
        )
        .groupBy(*cohorts.by, "month_offset")
        .agg(
            F.count("*").alias("cohorts"),
            total_customers.alias("customers"),
            retained_customers.alias("retained_customers"),
            percent(retained_customers, total_customers).alias("retention_pct"),
        )
    )


def cohort_revenue(
    spark: SparkSession, data_dir: str, cohorts: Cohorts = Cohorts()
) -> DataFrame:
    """Compute buyers, revenue net of refunds, and cumulative revenue per signup for each cohort and month.

    Covers the same cohorts and months as the retention grid. A buyer has at least one positive transaction in
    the month. Purchases before the signup month are ignored.
    """
    tables = read_tables(spark, data_dir)
    members = cohorts.members(tables[CUSTOMERS])
    monthly_spend = (
        tables[TRANSACTIONS]
        .groupBy("customer_id", month_start("transaction_date").alias("activity_month"))
        .agg(
            F.sum("amount").alias("spend"),
            F.bool_or(F.col("amount") > 0).alias("bought"),
        )
        .join(members, "customer_id")
    )
    measures = F.count_if("bought").alias("buyers"), F.sum("spend").alias("revenue_inr")
    grid = cohorts.grid(cohorts.sizes(members), cohorts.cells(monthly_spend, *measures))
    running_total = F.sum("revenue_inr").over(cohorts.along_offsets).cast("double")
    return cast_decimals_to_double(
        grid.withColumn(
            "cumulative_per_customer_inr", running_total / F.col("cohort_size")
        )
    )
