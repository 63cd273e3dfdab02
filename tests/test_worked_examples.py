"""Boundary tests for reports, using small synthetic datasets and hand-calculated expected results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from patronage.functions.rules import TIERS, tier_rank
from patronage.models.forecast import tier_forecast
from patronage.models.profiles import classify_activity_profiles
from patronage.models.survival import survival_curve
from patronage.plans.activity import monthly_growth_accounting
from patronage.plans.backtests import churn_threshold_sweep, ltv_backtest
from patronage.plans.history import ltv_segment_migration
from patronage.plans.quality import (
    check_primary_keys,
    inbound_lateness,
    orphan_id_matches,
)
from patronage.plans.retention import retention_curve_observed
from patronage.plans.scores import spend_drop_alerts
from patronage.sources.literals import create_literal_df
from patronage.sources.schemas import CUSTOMERS, EVENTS, INBOUND, TRANSACTIONS
from tests.support import (
    assert_same_rows,
    customer,
    day,
    event,
    make_purchase,
    make_inbound_record,
    write_tables,
)

# Sets the latest activity date using an ID that is not in the customers table.
YEAR_END_EVENT = event("stranger", "2025-12-31")


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, tables: query(spark, write_tables(tmp_path, tables)).collect()


def days_ago(days):
    return str(day("2025-12-31") - timedelta(days))


def test_survival_counts_day_91_as_churn_and_censored_tie_as_at_risk(run):
    customers = [
        customer(name, days_ago(days))
        for name, days in {"gone": 91, "young": 90, "tied": 91, "later": 200}.items()
    ]
    events = [event("tied", days_ago(0)), event("later", days_ago(150))]
    expected = [("smb", 91, 3, 1, 2 / 3), ("smb", 141, 1, 1, 0.0)]
    assert_same_rows(
        run(survival_curve, {CUSTOMERS: customers, EVENTS: events}), expected
    )


def test_forecast_applies_observed_transitions_and_preserves_tiers_without_transitions(
    run,
):
    events = [
        event("stays", "2025-01-31"),
        event("stays", "2025-02-28"),
        event("fades", "2025-01-13"),
    ]
    forecast = run(
        tier_forecast,
        {CUSTOMERS: [customer("stays"), customer("fades")], EVENTS: events},
    )
    tier_sizes = [(0.0, 2 - 0.5**horizon, 0.0, 0.5**horizon) for horizon in range(13)]
    expected = [
        (horizon, *pair)
        for horizon in range(13)
        for pair in zip(TIERS, tier_sizes[horizon], strict=True)
    ]
    assert_same_rows(forecast, expected)


def test_profiles_for_one_active_month_one_inactive_month_and_no_history(run):
    customers = [
        customer("active", "2025-12-01"),
        customer("idle", "2025-12-01"),
        customer("future", "2026-01-01"),
    ]
    active_probability = (
        0.15 * 0.90 + 0.30 * 0.65 + 0.20 * 0.40 + 0.20 * 0.55 + 0.15 * 0.20
    )
    expected = [
        ("active", "steady_regular", 0.30 * 0.65 / active_probability, "HEALTHY"),
        ("idle", "seasonal", 0.20 * 0.60 / (1 - active_probability), "HEALTHY"),
        ("future", "steady_regular", 0.30, "HEALTHY"),
    ]
    tables = {CUSTOMERS: customers, EVENTS: [event("active", "2025-12-31")]}
    assert_same_rows(run(classify_activity_profiles, tables), expected)


def test_growth_accounting_across_empty_month(run):
    events = [
        event(name, f"2025-0{month}-10")
        for name, month in ["a1", "a2", "b1", "b4", "c4"]
    ]
    tables = {
        CUSTOMERS: [customer(name) for name in "abc"],
        EVENTS: [*events, YEAR_END_EVENT],
    }
    counts = {
        1: (2, 2, 0, 0, 0),
        2: (1, 0, 1, 0, 1),
        3: (0, 0, 0, 0, 1),
        4: (2, 1, 0, 1, 0),
    }
    expected = [(day(f"2025-0{month}-01"), *row) for month, row in counts.items()]
    assert_same_rows(run(monthly_growth_accounting, tables), expected)


@pytest.mark.parametrize(("latest", "months"), [("2025-02-27", 1), ("2025-02-28", 2)])
def test_observed_retention_includes_only_complete_months(run, latest, months):
    events = [event("a", "2025-01-05"), event("b", "2025-01-31"), event("a", latest)]
    curve = run(
        retention_curve_observed,
        {CUSTOMERS: [customer(name) for name in "abcdef"], EVENTS: events},
    )
    assert_same_rows(curve, [(0, 1, 6, 2, 33.3), (1, 1, 6, 1, 16.7)][:months])


def test_ltv_backtest_includes_cutoff_date_in_history_and_refunds_in_spend(run):
    amounts = {
        "2024-12-31": "9.00",
        "2025-07-01": "600.00",
        "2025-07-02": "300.00",
        "2025-12-31": "-50.00",
    }
    customers = [customer("c", "2024-01-01"), customer("late", "2025-07-02")]
    tables = {
        CUSTOMERS: customers,
        TRANSACTIONS: [make_purchase("c", *pair) for pair in amounts.items()],
    }
    assert_same_rows(
        run(ltv_backtest, tables), [("Developing", 1, 600.0, 600.0, 250.0, 1, 2.5)]
    )


def test_segment_migration_marks_only_signups_after_baseline_date_as_new(run):
    customers = [customer("old", days_ago(90)), customer("new", days_ago(89))]
    purchases = [
        make_purchase("old", days_ago(90)),
        make_purchase("old", days_ago(0)),
        make_purchase("new", days_ago(89), "60.00"),
    ]
    expected = [
        ("Developing", "Developing", 1, 100.0, 200.0),
        ("New", "Developing", 1, 0.0, 60.0),
    ]
    assert_same_rows(
        run(ltv_segment_migration, {CUSTOMERS: customers, TRANSACTIONS: purchases}),
        expected,
    )


def test_churn_threshold_is_inclusive(run):
    day_offsets = {
        "halved": [200, 200, 90],
        "steady": [200, 90, 89],
        "quiet": [200, 90],
        "no trend": [90],
    }
    events = [
        event(name, days_ago(offset))
        for name in day_offsets
        for offset in day_offsets[name]
    ]
    sweep = run(
        churn_threshold_sweep,
        {
            CUSTOMERS: list(map(customer, day_offsets)),
            EVENTS: [*events, YEAR_END_EVENT],
        },
    )
    expected = [
        (-drop, 1, 1, 2, 1, 2.0) if drop <= 50 else (-drop, 0, 0, 3, 2, None)
        for drop in range(5, 101, 5)
    ]
    assert_same_rows(sweep, expected)


def test_spend_of_exactly_70_percent_raises_no_alert(run):
    last_purchases = {
        "exact": ("2025-12-31", "70.00"),
        "below": ("2025-12-31", "69.99"),
        "shared day": ("2025-10-01", "100.00"),
    }
    purchases = [
        row
        for name in last_purchases
        for row in (
            make_purchase(name, "2025-07-01"),
            make_purchase(name, *last_purchases[name]),
        )
    ]
    purchases.append(make_purchase("early", "2025-06-30"))
    tables = {
        CUSTOMERS: [*map(customer, last_purchases), customer("early")],
        TRANSACTIONS: purchases,
    }
    expected = [
        ("below", 69.99, 100.0, -30.01, "HEALTHY"),
        ("shared day", 100.0, 200.0, -50.0, "CRITICAL"),
    ]
    assert_same_rows(run(spend_drop_alerts, tables), expected)


def test_lateness_uses_discrete_percentiles(run):
    dates = [day("2026-01-15") - timedelta(delay) for delay in range(-1, 19)]
    records = [
        make_inbound_record(i, EVENTS, [f"k{i}", "c", "login", f"{date}T23:59:59"])
        for i, date in enumerate(dates)
    ]
    duplicate_key_record = make_inbound_record(
        99, EVENTS, ["k0", "c", "login", "2020-01-01T00:00:00"]
    )
    assert run(
        inbound_lateness, {INBOUND: [*records, records[0], duplicate_key_record]}
    ) == [(EVENTS.name, 20, 18, 4, 8, 17, 18)]


def test_primary_key_conflicts_require_exact_match_within_table_and_ignore_redelivery(
    run,
):
    records = [
        (1, CUSTOMERS, ["c"]),
        (2, CUSTOMERS, ["C"]),
        (3, EVENTS, ["c"]),
        (3, EVENTS, ["c"]),
    ]
    records += [
        (4, EVENTS, ["k", None]),
        (5, EVENTS, ["k", None]),
        (6, EVENTS, ["k", "x"]),
        (7, "other", ["k"]),
    ]
    conflicts = run(
        check_primary_keys,
        {
            CUSTOMERS: [customer("c")],
            INBOUND: [make_inbound_record(*record) for record in records],
        },
    )
    assert_same_rows(
        conflicts, [(CUSTOMERS.name, "c", 1, 1, 1, 1), (EVENTS.name, "k", 0, 3, 2, 4)]
    )


def test_orphan_id_matches_only_when_candidate_is_unique(run):
    purchases = [
        make_purchase(name, "2025-01-01") for name in (" AB", " AB", "cd ", "zz", "ab")
    ]
    matches = run(
        orphan_id_matches,
        {CUSTOMERS: list(map(customer, ["ab", "cd", "CD"])), TRANSACTIONS: purchases},
    )
    assert_same_rows(
        matches,
        [
            (" AB", 2, 200.0, 1, "ab"),
            ("cd ", 1, 100.0, 2, None),
            ("zz", 1, 100.0, 0, None),
        ],
    )


def test_unknown_tier_ranks_last(spark):
    tiers = create_literal_df(spark, zip([*TIERS, "critical", None]), "tier string")
    assert [rank for [rank] in tiers.select(tier_rank(F.col("tier"))).collect()] == [
        1,
        2,
        3,
        4,
        4,
        4,
    ]
