"""A spend prediction model that complements the rule-based lifetime value."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numbers import cast_decimals_to_double
from patronage.models.examples import (
    build_assembler,
    has_distinct_labels,
    split_by_time,
    build_training_set,
)
from patronage.operators.customer_base import CustomerBase
from patronage.sources.tables import read_tables


def predicted_spend_model(
    spark: SparkSession, data_dir: str, horizon_days: int = 180
) -> DataFrame:
    """Return each customer's predicted and actual spend, using the last ``horizon_days`` as the holdout period.

    The random forest is trained on log spend so that a few very large accounts do not dominate the fit. If
    the training labels do not vary, the prediction falls back to past spend.
    """
    examples, test_df = split_by_time(
        CustomerBase(read_tables(spark, data_dir)), horizon_days
    )
    train_df = build_training_set(examples, F.log1p("actual_spend_inr"))
    prediction = F.col("past_spend_inr")
    if has_distinct_labels(train_df):
        forest = RandomForestRegressor(
            numTrees=30, maxDepth=6, minInstancesPerNode=10, seed=1
        )
        test_df = (
            Pipeline(stages=[build_assembler(), forest])
            .fit(train_df)
            .transform(test_df)
        )
        prediction = F.expm1("prediction")
    return cast_decimals_to_double(
        test_df.select(
            "customer_id",
            "past_spend_inr",
            "actual_spend_inr",
            prediction.alias("predicted_spend_inr"),
        )
    )
