"""Customer survival analysis: Kaplan-Meier curves, churn hazard ratios and remaining lifetime value."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import count_distinct_bits
from patronage.functions.rules import CHURN_INACTIVITY_DAYS
from patronage.models.cox import fit_cox
from patronage.operators.customer_base import CustomerBase
from patronage.operators.features import (
    recency_days,
    with_activity_counters,
    value_measures,
)
from patronage.sources.literals import create_literal_df
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_tables

# Hub categories encoded as indicator covariates. All other categories form the baseline.
LABEL_COVARIATES = {
    "segment_enterprise": ("segment", "enterprise"),
    "segment_smb": ("segment", "smb"),
    "channel_paid_search": ("acquisition_channel", "paid_search"),
    "channel_referral": ("acquisition_channel", "referral"),
    "channel_social_ads": ("acquisition_channel", "social_ads"),
    "channel_partner": ("acquisition_channel", "partner"),
}
COVARIATES = (*LABEL_COVARIATES, "early_sources")
EARLY_DAYS = 30
DAYS_PER_MONTH = 30


def with_lifetime(customers: DataFrame, today: Column) -> DataFrame:
    """Add ``churned`` and ``lifetime_days`` from ``signup_date`` and ``recency_days``; drop signups after ``today``.

    A customer churns on the first day their inactivity since signup or last activity exceeds
    ``CHURN_INACTIVITY_DAYS``. If that day is after ``today``, their lifetime is right-censored.
    """
    tenure_days = F.datediff(today, "signup_date")
    days_to_churn = (
        F.greatest(tenure_days - F.col("recency_days"), F.lit(0))
        + CHURN_INACTIVITY_DAYS
        + 1
    )
    lifetime_columns = {
        "churned": days_to_churn <= tenure_days,
        "lifetime_days": F.least(days_to_churn, tenure_days),
    }
    return customers.filter(tenure_days >= 0).withColumns(lifetime_columns)


def _lifetimes_with_covariates(base: CustomerBase) -> DataFrame:
    """Compute lifetimes and covariates, joining daily aggregates to the hub as early usage needs the signup date."""
    daily_activity = (
        with_activity_counters(base.activity)
        .groupBy("customer_id", "activity_date")
        .agg(
            F.bit_or("source_mask").alias("source_mask"),
            F.sum("amount").alias("amount"),
        )
    )
    indicators = {
        name: (F.col(column) == label).cast("int")
        for name, (column, label) in LABEL_COVARIATES.items()
    }
    hub = base.customers.withColumns(indicators).select(
        "customer_id", "signup_date", *indicators
    )
    is_early = F.datediff("activity_date", "signup_date").between(0, EARLY_DAYS - 1)
    customers = (
        hub.join(daily_activity, "customer_id", "left")
        .groupBy(*hub.columns)
        .agg(
            recency_days(base.today).alias("recency_days"),
            count_distinct_bits(F.when(is_early, F.col("source_mask"))).alias(
                "early_sources"
            ),
            value_measures(base.today, base.rules)["monetary_6mo_inr"].alias(
                "recent_spend"
            ),
        )
    )
    return with_lifetime(customers, base.today)


def survival_curve(
    spark: SparkSession, data_dir: str, by: str = "segment"
) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve for each value of the hub column ``by``.

    A customer has churned if their current period of inactivity exceeds 90 days. All other customers are
    right-censored and count as at risk for as long as they have been observed.
    """
    base = CustomerBase(read_tables(spark, data_dir))
    lifetimes = with_lifetime(
        base.measure({"recency_days": recency_days(base.today)}), base.today
    )
    # There is one row per group and lifetime day, so the date range bounds each window partition's size.
    group_window = Window.partitionBy(by)
    conditional_survival = 1 - F.col("churned") / F.col("at_risk")
    return (
        lifetimes.join(base.customers.select("customer_id", by), "customer_id")
        .groupBy(by, "lifetime_days")
        .agg(F.count("*").alias("customers"), F.count_if("churned").alias("churned"))
        .withColumn(
            "at_risk",
            F.sum("customers").over(group_window.orderBy(F.desc("lifetime_days"))),
        )
        .filter(F.col("churned") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(group_window.orderBy("lifetime_days")),
        )
        .select(by, "lifetime_days", "at_risk", "churned", "survival")
    )


def churn_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate churn hazard ratios for segment, acquisition channel and first-month source count.

    Return one row per covariate of a Cox model. A ``hazard_ratio`` below 1 means lower risk relative to the
    baseline category, or per additional source.
    """
    model = fit_cox(
        _lifetimes_with_covariates(CustomerBase(read_tables(spark, data_dir))),
        COVARIATES,
    )
    hazard_ratios = [
        (name, float(np.exp(coefficient)))
        for name, coefficient in model.coefficients.items()
    ]
    return create_literal_df(
        spark, hazard_ratios, "covariate string, hazard_ratio double"
    )


def fitted_horizon_ltv(
    spark: SparkSession, data_dir: str, max_months: int = 24
) -> DataFrame:
    """Estimate lifetime value over each customer's expected remaining months under the hazard model.

    The horizon is the sum of the survival probabilities for the next ``max_months`` months, conditional on
    survival to date. It is 0 for churned customers.
    """
    base = CustomerBase(read_tables(spark, data_dir))
    customers = materialize(_lifetimes_with_covariates(base))
    model = fit_cox(customers, COVARIATES)

    current_lifetimes = model.lifetimes[:, None]
    future_lifetimes = current_lifetimes + DAYS_PER_MONTH * np.arange(1, max_months + 1)
    hazard_deltas = model.cumulative_hazard(future_lifetimes) - model.cumulative_hazard(
        current_lifetimes
    )
    # Lookup table with one row per lifetime in whole days.
    hazards = create_literal_df(
        spark,
        zip(model.lifetimes.tolist(), hazard_deltas.tolist(), strict=True),
        "lifetime_days int, hazard_ahead array<double>",
    )
    survival_probs = [
        F.exp(-F.col("risk") * F.col("hazard_ahead")[month])
        for month in range(max_months)
    ]
    monthly_spend = F.col("recent_spend").cast("double") / base.rules.value_months
    # Adding zero turns the -0.0 of a churned customer with net refunds into 0.0.
    ltv = F.col("horizon_months") * monthly_spend + 0.0
    return (
        customers.withColumn("risk", model.risk())
        .join(F.broadcast(hazards), "lifetime_days")
        .withColumn(
            "horizon_months",
            F.when(F.col("churned"), 0.0).otherwise(sum(survival_probs)),
        )
        .select("customer_id", "churned", "horizon_months", ltv.alias("fitted_ltv_inr"))
    )
