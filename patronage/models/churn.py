"""Churn probability models that complement the rule-based tiers."""

from __future__ import annotations

import logging
import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.rules import CHURN_INACTIVITY_DAYS
from patronage.models.examples import (
    FEATURES,
    TimeSplit,
    build_assembler,
    has_distinct_labels,
    split_by_time,
    build_training_set,
)
from patronage.operators.customer_base import CustomerBase
from patronage.sources.files import ManagedFolder
from patronage.sources.literals import create_literal_df
from patronage.sources.scratch import materialize
from patronage.sources.store import Store, publish
from patronage.sources.tables import read_tables

log = logging.getLogger(__name__)

MODEL_NAME = "churn_model"
COMPARISON_TABLE = "churn_model_comparison"


def build_churn_examples(base: CustomerBase, hold_out: bool = True) -> TimeSplit:
    """Build a labelled training set and an out-of-time test set from customers with prior activity."""
    training, test = split_by_time(base, CHURN_INACTIVITY_DAYS, hold_out)
    was_active = F.col("recency_days").isNotNull()
    return TimeSplit(
        build_training_set(training.filter(was_active), F.col("churned")),
        test.filter(was_active),
    )


def _smoothed_base_rate(training: DataFrame) -> float:
    """Return the Laplace-smoothed churn rate, which is never 0 or 1."""
    return training.agg(
        (F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2)
    ).collect()[0][0]


def _fit(estimator: Estimator, training: DataFrame) -> PipelineModel:
    """Fit the estimator, falling back to a constant base-rate model if either class is missing."""
    if has_distinct_labels(training):
        return Pipeline(stages=[build_assembler(), estimator]).fit(training)
    log.warning(
        "the history does not show both staying and leaving; every customer gets the base rate"
    )
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {_smoothed_base_rate(training)}D AS base_rate FROM __THIS__"
            )
        ]
    )


def fit_champion(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression, a simple model whose log-odds decompose exactly into feature contributions."""
    return _fit(LogisticRegression(regParam=0.01, tol=1e-4), training)


def fit_challenger(training: DataFrame) -> PipelineModel:
    """Fit a random forest, which captures feature interactions and trains all trees in the same few passes."""
    return _fit(
        RandomForestClassifier(numTrees=40, maxDepth=6, minInstancesPerNode=10, seed=1),
        training,
    )


def with_probability(
    model: PipelineModel, examples: DataFrame, output_col: str
) -> DataFrame:
    scored = model.transform(examples)
    probability = (
        F.col("base_rate")
        if "base_rate" in scored.columns
        else vector_to_array(F.col("probability"))[1]
    )
    return scored.select(*examples.columns, probability.alias(output_col))


def save_model(store: Store, model: PipelineModel) -> None:
    """Save the model to a new versioned folder and commit it as the version :func:`load_model` returns."""
    folder = ManagedFolder(store.root, f"{MODEL_NAME}/v{store.version + 1}")
    model.save(folder.uri)
    with store.commit():
        store.marks[MODEL_NAME] = folder.name


def load_model(store: Store) -> PipelineModel:
    return PipelineModel.load((store.root / store.marks[MODEL_NAME]).uri)


def gini(scored: DataFrame, probability_col: str) -> float:
    """Compute the Gini coefficient (2 * AUC - 1) for ``churned`` from the exact ROC curve."""
    labelled = scored.select(
        probability_col, F.col("churned").cast("double").alias("label")
    )
    return (
        2
        * BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, numBins=0
        ).evaluate(labelled)
        - 1
    )


def churn_probability_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's predicted churn probability as of 90 days ago, with the observed outcome.

    The model is saved under ``output_dir`` and reloaded for scoring.
    """
    training, test = build_churn_examples(CustomerBase(read_tables(spark, data_dir)))
    store = Store(spark, output_dir)
    save_model(store, fit_champion(training))
    scored = with_probability(load_model(store), test, "churn_probability")
    return scored.select("customer_id", "churned", "churn_probability")


def current_churn_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of being inactive for the 90 days after the latest activity date.

    Use these scores for decisions. They come from the model that :func:`churn_probability_model` backtests,
    retrained on the latest period. Customers who were never active are excluded.
    """
    training, current_examples = build_churn_examples(
        CustomerBase(read_tables(spark, data_dir)), hold_out=False
    )
    scored = with_probability(
        fit_champion(training), current_examples, "churn_probability"
    )
    return scored.select("customer_id", "churn_probability")


def churn_model_challenger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    margin: float = 0.01,
) -> DataFrame:
    """Score with the linear champion and a non-linear challenger, and publish both Gini coefficients.

    The challenger is chosen only if its Gini exceeds the champion's by more than ``margin``.
    """
    training, scored = build_churn_examples(CustomerBase(read_tables(spark, data_dir)))
    fit_fns = {"champion": fit_champion, "challenger": fit_challenger}
    for name, fit_fn in fit_fns.items():
        scored = with_probability(fit_fn(training), scored, f"{name}_probability")
    scored = materialize(
        scored.select(
            "customer_id", "churned", *[f"{name}_probability" for name in fit_fns]
        )
    )

    has_both_classes = scored.select("churned").distinct().count() == 2
    gini_by_model = {
        name: gini(scored, f"{name}_probability") if has_both_classes else None
        for name in fit_fns
    }
    challenger_wins = (
        has_both_classes
        and gini_by_model["challenger"] - gini_by_model["champion"] > margin
    )
    chosen_model = "challenger" if challenger_wins else "champion"
    log.info("Gini by model: %s; keeping the %s", gini_by_model, chosen_model)
    comparison = [
        (name, value, name == chosen_model) for name, value in gini_by_model.items()
    ]
    schema = "model string, gini double, is_chosen boolean"
    publish(create_literal_df(spark, comparison, schema), COMPARISON_TABLE, output_dir)
    return scored.withColumn("chosen_model", F.lit(chosen_model))


def churn_model_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each customer's churn log-odds, relative to the average customer.

    For a linear model these are the exact Shapley values: a customer's contributions and ``base_log_odds``
    sum to their predicted log-odds. ``importance_rank`` 1 is the largest absolute contribution.
    """
    training, test = build_churn_examples(CustomerBase(read_tables(spark, data_dir)))
    model = fit_champion(training)
    means = [mean or 0.0 for mean in training.agg(*map(F.avg, FEATURES)).collect()[0]]
    classifier = model.stages[-1]
    if isinstance(classifier, SQLTransformer):
        base_rate = _smoothed_base_rate(training)
        coefficients = [0.0] * len(FEATURES)
        base_log_odds = math.log(base_rate / (1 - base_rate))
    else:
        coefficients = classifier.coefficients.toArray().tolist()
        base_log_odds = float(
            classifier.intercept + classifier.coefficients.toArray() @ means
        )

    def build_contribution(feature: str, mean: float, coefficient: float) -> Column:
        contribution = (F.col(feature) - mean) * coefficient
        return F.struct(
            (-F.abs(contribution)).alias("order"),
            F.lit(feature).alias("feature"),
            F.col(feature).cast("double").alias("feature_value"),
            contribution.alias("contribution"),
        )

    contributions = F.sort_array(
        F.array(*map(build_contribution, FEATURES, means, coefficients))
    )
    return (
        with_probability(model, test, "churn_probability")
        .select(
            "customer_id",
            "churn_probability",
            F.posexplode(contributions).alias("index", "term"),
        )
        .select(
            "customer_id",
            "term.feature",
            "term.feature_value",
            "term.contribution",
            (F.col("index") + 1).alias("importance_rank"),
            F.lit(base_log_odds).alias("base_log_odds"),
            "churn_probability",
        )
    )
