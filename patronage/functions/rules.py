"""Business rules for value segments and churn tiers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.dates import add_months_with_overflow
from patronage.functions.numbers import MASK_BITS
from patronage.sources.schemas import CSAT_SCORES

# Assumed remaining customer lifetime, in months, for each value segment.
HORIZON_MONTHS = {
    "Champion": 24,
    "Loyal": 12,
    "At Risk (was active)": 4,
    "Lost": 1,
    "Developing": 6,
}
SEGMENTS = CHAMPION, LOYAL, FADING, LOST, DEVELOPING = tuple(HORIZON_MONTHS)

# Churn tiers, highest risk first.
TIERS = CRITICAL, AT_RISK, MONITOR, HEALTHY = (
    "CRITICAL",
    "AT_RISK",
    "MONITOR",
    "HEALTHY",
)

QUINTILES = 5

# A customer is considered churned after more than this many days of inactivity.
CHURN_INACTIVITY_DAYS = 90


@dataclass(frozen=True)
class Rules:
    """Windows and thresholds for scoring.

    Two corrections are disabled by default so that scores stay comparable with earlier reports.
    ``never_active_worst`` prevents customers with no activity from ranking best on recency and being classified
    as healthy. ``disjoint_periods`` prevents the boundary date from being counted in both trend periods.
    """

    value_months: int = 6
    trend_months: int = 3
    horizon_months: Mapping[str, int] = field(default_factory=HORIZON_MONTHS.copy)
    # Churn tier thresholds, in days of inactivity and percent change in activity.
    critical_silence_days: int = CHURN_INACTIVITY_DAYS
    risky_silence_days: int = 45
    silence_after_drop_days: int = 30
    steep_drop_pct: float = -35.0
    mild_drop_pct: float = -15.0
    never_active_worst: bool = False
    disjoint_periods: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.value_months < MASK_BITS:
            raise ValueError(f"value_months must be from 1 to {MASK_BITS - 1}")
        if self.trend_months < 1:
            raise ValueError("trend_months must be at least 1")
        if set(self.horizon_months) != set(SEGMENTS):
            raise ValueError(f"horizon_months must have exactly the keys {SEGMENTS}")

    @property
    def lookback_months(self) -> int:
        """Number of months before the as-of date for which activity is needed at daily granularity."""
        return max(self.value_months, 2 * self.trend_months)

    def in_value_window(self, date_col: Column, as_of: Column) -> Column:
        return date_col.between(
            add_months_with_overflow(as_of, -self.value_months), as_of
        )

    def in_last_period(self, date_col: Column, as_of: Column) -> Column:
        return date_col.between(
            add_months_with_overflow(as_of, -self.trend_months), as_of
        )

    def in_prior_period(self, date_col: Column, as_of: Column) -> Column:
        boundary = add_months_with_overflow(as_of, -self.trend_months)
        end = F.date_sub(boundary, 1) if self.disjoint_periods else boundary
        return date_col.between(
            add_months_with_overflow(as_of, -2 * self.trend_months), end
        )

    def estimated_value(self, spend: Column, segment: Column) -> Column:
        """Return average monthly spend in the value window times the segment's horizon, in whole rupees."""
        horizons = F.create_map(
            *[F.lit(item) for pair in self.horizon_months.items() for item in pair]
        )
        return F.round(spend * horizons[segment] / self.value_months)

    def churn_tier(self, recency_days: Column, change_pct: Column) -> Column:
        """Assign a churn tier from days of inactivity and the activity trend. Nulls never meet a threshold."""
        has_steep_drop = change_pct <= self.steep_drop_pct
        is_churned = recency_days > self.critical_silence_days
        if self.never_active_worst:
            is_churned |= recency_days.isNull()
        return (
            F.when(
                is_churned
                | (has_steep_drop & (recency_days > self.silence_after_drop_days)),
                CRITICAL,
            )
            .when(has_steep_drop | (recency_days > self.risky_silence_days), AT_RISK)
            .when(change_pct <= self.mild_drop_pct, MONITOR)
            .otherwise(HEALTHY)
        )


DEFAULT_RULES = Rules()


def rfm_segment(recency: Column, frequency: Column, monetary: Column) -> Column:
    """Assign a value segment from recency, frequency and monetary scores, each from 1 to 5."""
    is_recent = recency >= 3
    return (
        F.when(F.least(recency, frequency, monetary) >= 4, CHAMPION)
        .when(frequency >= 3, F.when(is_recent, LOYAL).otherwise(FADING))
        .otherwise(F.when(is_recent, DEVELOPING).otherwise(LOST))
    )


def tier_rank(tier: Column) -> Column:
    """Rank churn tiers from 1 (highest risk) to 4 (lowest). Unknown labels and nulls also map to 4."""
    return (
        F.when(tier == CRITICAL, 1)
        .when(tier == AT_RISK, 2)
        .when(tier == MONITOR, 3)
        .otherwise(4)
    )


def valid_rating(csat_score: Column) -> Column:
    """Return the satisfaction score if it is in ``CSAT_SCORES``, otherwise null."""
    return F.when(csat_score.isin(*CSAT_SCORES), csat_score)
