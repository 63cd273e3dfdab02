"""Tests for fitted models against brute-force reference implementations and held-out outcomes."""

from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.functions.rules import TIERS
from patronage.models.churn import (
    COMPARISON_TABLE,
    churn_model_challenger,
    churn_model_explanations,
    churn_probability_model,
    current_churn_probabilities,
    load_model,
)
from patronage.models.clusters import customer_clusters
from patronage.models.examples import FEATURES
from patronage.models.profiles import fit_activity_profiles
from patronage.models.spend import predicted_spend_model
from patronage.models.survival import (
    COVARIATES,
    LABEL_COVARIATES,
    churn_hazard_model,
    fitted_horizon_ltv,
)
from patronage.operators.customer_base import CustomerBase
from patronage.operators.tenure import CUSTOMER_PROFILES
from patronage.plain_sql import render_sql
from patronage.session import run_concurrently
from patronage.sources.schemas import CUSTOMERS, EVENTS, SOURCES, TRANSACTIONS
from patronage.sources.store import Store
from patronage.sources.tables import read_tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    ALL_TABLES,
    customer,
    event,
    make_purchase,
    run_sql,
    write_table,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_customer(dtypes, rows):
    return (
        pd.DataFrame(rows, columns=[name for name, _ in dtypes])
        .set_index("customer_id")
        .sort_index()
    )


def sql_to_pandas(data_dir, sql):
    return index_by_customer(*run_sql(data_dir, sql))


def spark_to_pandas(df):
    return index_by_customer(df.dtypes, df.collect())


def compute_roc_auc(scores, labels):
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(differences).mean() + 1) / 2


def brute_force_cox(data_dir):
    """Fit a Cox model with an explicit risk set per churn event; return lifetimes, covariates and coefficients."""
    lifetimes = sql_to_pandas(data_dir, render_sql("customer_lifetimes"))
    indicators = [
        lifetimes[column] == label for column, label in LABEL_COVARIATES.values()
    ]
    x = np.column_stack([*indicators, lifetimes.early_sources]).astype(float)
    time = lifetimes.lifetime_days.to_numpy()
    beta = np.zeros(x.shape[1])
    for _ in range(12):
        gradient, neg_hessian = -beta, np.eye(len(beta))
        for event_index in np.flatnonzero(lifetimes.has_left):
            risk_set = x[time >= time[event_index]]
            weights = np.exp(risk_set @ beta)
            gradient = (
                gradient
                + x[event_index]
                - np.average(risk_set, axis=0, weights=weights)
            )
            neg_hessian += np.cov(risk_set.T, aweights=weights, bias=True)
        beta = beta + np.linalg.solve(neg_hessian, gradient)
    return lifetimes, x, beta


def test_hazard_ratios_match_reference_cox_model(spark, data_dir):
    expected = dict(zip(COVARIATES, np.exp(brute_force_cox(data_dir)[2]), strict=True))
    assert dict(churn_hazard_model(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-4
    )


def test_fitted_horizons_match_reference_cox_model(spark, data_dir):
    lifetimes, x, beta = brute_force_cox(data_dir)
    risk = np.exp(x @ beta)
    time = lifetimes.lifetime_days.to_numpy()
    churn_times = time[lifetimes.has_left]
    baseline_hazard = 1 / ((time >= churn_times[:, None]) @ risk)
    days_ahead = churn_times - time[:, None]
    survival_probs = [
        np.exp(
            -risk * (((days_ahead > 0) & (days_ahead <= 30 * month)) @ baseline_hazard)
        )
        for month in range(1, 25)
    ]
    horizon = np.where(lifetimes.has_left, 0, sum(survival_probs))
    spend = sql_to_pandas(data_dir, render_sql("ltv_scores")).monetary_6mo_inr[
        lifetimes.index
    ]

    result = spark_to_pandas(fitted_horizon_ltv(spark, data_dir))
    assert result.churned.to_dict() == lifetimes.has_left.to_dict()
    np.testing.assert_allclose(result.horizon_months, horizon, rtol=1e-4)
    np.testing.assert_allclose(result.fitted_ltv_inr, horizon * spend / 6, rtol=1e-4)


def test_hazard_ratios_are_one_without_churn_events(spark, tmp_path):
    write_tables(
        tmp_path,
        {
            CUSTOMERS: [customer("a"), customer("b", segment="x")],
            EVENTS: [event("a", "2025-01-09")],
        },
    )
    assert dict(churn_hazard_model(spark, tmp_path).collect()) == dict.fromkeys(
        COVARIATES, 1.0
    )
    assert [
        row.horizon_months for row in fitted_horizon_ltv(spark, tmp_path).collect()
    ] == [24.0, 24.0]


def test_activity_profiles_converge(spark, data_dir):
    months = sql_to_pandas(data_dir, render_sql("tenure_months"))
    customer_ids = sql_to_pandas(data_dir, "FROM crm_customers").index

    def weighted_likelihoods(profiles):
        weight, rate, decay = profiles.T
        p_active = rate * (1 - decay) ** months.month_index.to_numpy()[:, None]
        monthly_probs = pd.DataFrame(
            np.where(months.is_active.to_numpy()[:, None], p_active, 1 - p_active),
            months.index,
        )
        return (
            monthly_probs.groupby(level=0)
            .prod()
            .reindex(customer_ids, fill_value=1)
            .to_numpy()
            * weight
        )

    def mean_log_likelihood(profiles):
        return np.log(weighted_likelihoods(profiles).sum(axis=1)).mean()

    result = np.array(sorted(fit_activity_profiles(spark, data_dir).collect()))
    fitted = result[:, 1:4]
    likelihoods = weighted_likelihoods(result[:, 1:4])
    assert list(result[:, 0]) == [1, 2, 3, 4, 5]
    assert list(fitted[:, 1]) == sorted(fitted[:, 1], reverse=True)
    assert fitted[:, 0].sum() == pytest.approx(1)
    assert result[:, 4] == pytest.approx([mean_log_likelihood(fitted)] * 5)
    assert mean_log_likelihood(fitted) >= mean_log_likelihood(
        np.array([profile[1:] for profile in CUSTOMER_PROFILES])
    )
    assert (likelihoods / likelihoods.sum(axis=1, keepdims=True)).mean(
        axis=0
    ) == pytest.approx(fitted[:, 0], abs=0.005)
    for profile, parameter, direction in np.ndindex(5, 2, 2):
        perturbed = fitted.copy()
        perturbed[profile, 1 + parameter] += (-0.01, 0.01)[direction]
        assert (
            mean_log_likelihood(perturbed.clip(0, 1))
            <= mean_log_likelihood(fitted) + 0.001
        )


def test_profiles_keep_initial_values_without_tenure_months(spark, tmp_path):
    write_tables(tmp_path, {CUSTOMERS: [customer("future", "2026-02-01")]})
    result = np.array(
        sorted(row[1:] for row in fit_activity_profiles(spark, tmp_path).collect())
    )
    np.testing.assert_allclose(
        result, sorted((*profile[1:], 0) for profile in CUSTOMER_PROFILES), atol=1e-12
    )


def test_clusters_converge_with_lower_inertia_than_rfm_segments(spark, data_dir):
    scores = sql_to_pandas(data_dir, render_sql("ltv_scores")).dropna(
        subset="recency_days"
    )
    spend = scores.monetary_6mo_inr.clip(lower=0)
    features = [
        np.log1p(scores.recency_days),
        scores.frequency_months,
        np.log1p(spend),
        scores.source_diversity,
    ]
    points = pd.concat(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features],
        axis=1,
    )
    result = spark_to_pandas(customer_clusters(spark, data_dir))

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result.cluster_id).mean()
    nearest_cluster = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert result.rfm_segment.to_dict() == scores.rfm_segment.to_dict()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (nearest_cluster == result.cluster_id).mean() >= 0.98
    assert compute_inertia(result.cluster_id) <= compute_inertia(result.rfm_segment)


@pytest.mark.parametrize("query", [customer_clusters, fit_activity_profiles])
def test_fit_raises_when_not_converged(spark, sample_dir, monkeypatch, query):
    monkeypatch.setattr(f"{query.__module__}._MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        query(spark, sample_dir)


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_identical_customers_share_a_cluster_and_no_cluster_is_empty(
    spark, tmp_path, distinct_points
):
    dates = {f"c{i}": f"2025-12-{1 + i % distinct_points:02}" for i in range(10)}
    write_tables(
        tmp_path,
        {
            CUSTOMERS: list(map(customer, dates)),
            EVENTS: [event(*pair) for pair in dates.items()],
        },
    )
    clusters = {
        (row.cluster_id, dates[row.customer_id])
        for row in customer_clusters(spark, tmp_path).collect()
    }
    assert sorted(cluster_id for cluster_id, _ in clusters) == list(
        range(1, distinct_points + 1)
    )


@pytest.fixture(scope="module")
def history(spark, sample_dir, large_dir, tmp_path_factory):
    """Return a factory for input directories: the last ``days`` days of the large dataset, or the sample if None."""

    @cache
    def get_data_dir(days):
        if days is None:
            return sample_dir
        target_dir = tmp_path_factory.mktemp("short")
        base = CustomerBase(read_tables(spark, large_dir))
        pq.write_table(
            base.customers.toArrow(), target_dir / f"{CUSTOMERS.name}.parquet"
        )
        for source in SOURCES:
            recent_df = base.tables[source].where(
                F.datediff(base.today, source.date_column) < days
            )
            pq.write_table(recent_df.toArrow(), target_dir / f"{source.name}.parquet")
        for table in set(ALL_TABLES) - {CUSTOMERS, *SOURCES}:
            write_table(target_dir / f"{table.name}.parquet", table, [])
        return str(target_dir)

    return get_data_dir


@pytest.fixture(scope="module", params=[None, 180])
def churn_dir(request, history):
    return history(request.param)


@pytest.fixture(scope="module")
def rule_based(churn_dir):
    scores = sql_to_pandas(churn_dir, render_sql("scores_90_days_ago")).dropna(
        subset="recency_days"
    )
    return scores.assign(tier_risk=-scores.churn_risk_tier.map(TIERS.index))


def test_churn_model_outperforms_rule_based_tiers_on_holdout(
    spark, churn_dir, rule_based, output_dir
):
    result = spark_to_pandas(churn_probability_model(spark, churn_dir, output_dir))
    auc = compute_roc_auc(result.churn_probability, result.churned)
    assert result.churned.to_dict() == rule_based.went_silent.to_dict()
    assert auc >= compute_roc_auc(rule_based.tier_risk, result.churned)
    assert auc >= compute_roc_auc(rule_based.recency_days, result.churned) - 0.02
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.1
    )
    assert load_model(Store(spark, output_dir)).stages[-1].numFeatures == len(FEATURES)


def test_current_probabilities_match_backtest_90_days_later(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    current = spark_to_pandas(
        current_churn_probabilities(spark, write_tables(tmp_path / "today", tables))
    )
    tables[EVENTS].append(event("c0", "2026-03-31"))
    backtest = spark_to_pandas(
        churn_probability_model(spark, write_tables(tmp_path / "later", tables))
    )
    assert current.churn_probability.to_dict() == pytest.approx(
        backtest.churn_probability.to_dict()
    )


def test_challenger_is_selected_only_when_gini_gain_exceeds_margin(
    spark, churn_dir, rule_based, output_dir
):
    result = spark_to_pandas(churn_model_challenger(spark, churn_dir, output_dir))
    ginis = {
        row.model: row.gini
        for row in Store(spark, output_dir).read(COMPARISON_TABLE).collect()
    }
    for model in "champion", "challenger":
        assert ginis[model] == pytest.approx(
            2 * compute_roc_auc(result[f"{model}_probability"], result.churned) - 1
        )
        assert (
            ginis[model]
            >= 2 * compute_roc_auc(rule_based.tier_risk, result.churned) - 1
        )
    gini_gain = ginis["challenger"] - ginis["champion"]
    assert set(result.chosen_model) == {
        "challenger" if gini_gain > 0.01 else "champion"
    }
    assert (
        churn_model_challenger(spark, churn_dir, margin=gini_gain - 0.001)
        .first()
        .chosen_model
        == "challenger"
    )


def test_feature_contributions_reconstruct_churn_probability(spark, data_dir):
    explanations = spark_to_pandas(
        churn_model_explanations(spark, data_dir)
    ).sort_values("importance_rank")
    by_customer = explanations.groupby(level=0)
    log_odds = by_customer.base_log_odds.first() + by_customer.contribution.sum()
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), by_customer.churn_probability.first(), atol=1e-9
    )
    assert set(by_customer.feature.agg(frozenset)) == {frozenset(FEATURES)}
    assert (
        explanations.contribution.abs().groupby(level=0).is_monotonic_decreasing.all()
    )


@pytest.mark.parametrize("days", [None, 365])
def test_spend_model_outperforms_past_spend_and_constant_baselines(
    spark, history, days
):
    expected = sql_to_pandas(
        history(days),
        f"""SELECT customer_id,
            coalesce(sum(amount) FILTER (amount > 0 AND day - transaction_date BETWEEN 180 AND 359), 0)::DOUBLE AS past,
            coalesce(sum(amount) FILTER (amount > 0 AND day - transaction_date < 180), 0)::DOUBLE AS actual
        FROM crm_customers JOIN ({render_sql("latest_day")}) ON signup_date <= day - 180
        LEFT JOIN customer_transactions USING (customer_id)
        GROUP BY customer_id""",
    )
    result = spark_to_pandas(predicted_spend_model(spark, history(days)))
    assert result.past_spend_inr.to_dict() == expected.past.to_dict()
    assert result.actual_spend_inr.to_dict() == expected.actual.to_dict()
    assert (result.predicted_spend_inr >= 0).all()
    past, actual, predicted = np.log1p(result.to_numpy()).T
    assert np.mean((predicted - actual) ** 2) <= min(
        np.mean((past - actual) ** 2), actual.var()
    )


@pytest.mark.parametrize(
    ("query", "predictions"),
    [
        (churn_model_challenger, ["champion_probability", "challenger_probability"]),
        (predicted_spend_model, ["predicted_spend_inr"]),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, tmp_path, query, predictions
):
    tables = generate_edge_case_tables(seed=3)
    post_cutoff_purchases = [
        make_purchase(row[0], "2025-12-30") for row in tables[CUSTOMERS][::2]
    ]
    before = spark_to_pandas(query(spark, write_tables(tmp_path / "before", tables)))
    tables[TRANSACTIONS] += post_cutoff_purchases
    after = spark_to_pandas(query(spark, write_tables(tmp_path / "after", tables)))
    assert not before.equals(after)
    np.testing.assert_allclose(after[predictions], before[predictions], atol=1e-9)


@pytest.mark.parametrize(
    "signup", ["2024-01-01", "2025-07-04", "2025-09-01", "2025-12-01"]
)
def test_predictions_are_finite_for_short_or_single_class_history(
    spark, tmp_path, signup
):
    events = [event("a", signup), event("a", "2025-09-15"), event("a", "2025-12-31")]
    write_tables(tmp_path, {CUSTOMERS: [customer("a", signup)], EVENTS: events})
    model_queries = (
        churn_probability_model,
        churn_model_challenger,
        churn_model_explanations,
        predicted_spend_model,
    )
    for predictions_df in run_concurrently(
        spark, [partial(query, spark, tmp_path) for query in model_queries]
    ):
        assert np.isfinite(spark_to_pandas(predictions_df).select_dtypes(float)).all(
            axis=None
        )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (churn_hazard_model, 7),
        (fitted_horizon_ltv, 0),
        (fit_activity_profiles, 5),
        (customer_clusters, 0),
    ],
)
def test_models_accept_empty_tables(spark, empty_dir, query, rows):
    assert query(spark, empty_dir).count() == rows
