"""The Mann-Whitney U test, computed from counts per distinct value rather than pairwise comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import total
from patronage.operators.ranking import with_running_total


def mann_whitney_u_test(df: DataFrame, value_col: str, is_case_col: str) -> DataFrame:
    """Test whether the rows flagged by ``is_case_col`` have lower values than the rest, ignoring null values.

    Returns one row: ``cases``, ``controls``, ``u_statistic`` (the number of case-control pairs in which the case
    is lower, with ties counting half), ``effect_size`` (U as a fraction of all pairs) and the tie-corrected ``z_score``.
    """
    value_counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(
            F.count_if(is_case_col).alias("cases"),
            F.count_if(~F.col(is_case_col)).alias("controls"),
        )
    )
    cases = F.col("cases")
    controls = F.col("controls")
    totals_df = with_running_total(
        value_counts_df, [F.desc(value_col)], "controls", "controls_not_lower"
    ).agg(
        total(cases).alias("cases"),
        total(controls).alias("controls"),
        total(cases * (F.col("controls_not_lower") - controls / 2)).alias(
            "u_statistic"
        ),
        total(F.pow(cases + controls, 3)).alias("tie_cubes"),
    )
    sample_size = (cases + controls).cast("double")
    num_pairs = cases.cast("double") * controls
    variance = (
        num_pairs
        / 12
        * F.try_divide(
            F.pow(sample_size, 3) - F.col("tie_cubes"), sample_size * (sample_size - 1)
        )
    )
    return totals_df.select(
        cases,
        controls,
        "u_statistic",
        F.try_divide("u_statistic", num_pairs).alias("effect_size"),
        F.try_divide(F.col("u_statistic") - num_pairs / 2, F.sqrt(variance)).alias(
            "z_score"
        ),
    )
