"""Test the distributed operators against reference results, using multi-partition inputs."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate
from math import ceil, sqrt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators import lookup, ranking
from patronage.operators.ranking import (
    exact_percentiles,
    split_by_range,
    with_position,
    with_running_total,
    with_ntiles,
)
from patronage.operators.statistics import mann_whitney_u_test
from patronage.operators.tenure import pick_weighted_group
from patronage.operators.timeline import asof_join_nearest_day
from patronage.sources.layout import partition_by_hash
from patronage.sources.literals import create_literal_df
from patronage.sources.store import Store
from tests.support import day

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_tied_rows(size):
    rng = random.Random(size)
    return [
        (f"id{i}", rng.choice([0, 0, 0, rng.randrange(-50, 50)])) for i in range(size)
    ]


@pytest.mark.parametrize("size", [0, 1, 3, 5, 7, 1003])
def test_tiles_equal_ntile(spark, size):
    df = create_literal_df(spark, generate_tied_rows(size), "id string, value int")
    ntiles_df = with_ntiles(
        df, {"rising": F.col("value"), "falling": -F.col("value")}, 5, tie_break="id"
    )
    windows = Window.orderBy("value", "id"), Window.orderBy(F.desc("value"), "id")
    assert sorted(ntiles_df.collect()) == sorted(
        df.select("*", *map(F.ntile(5).over, windows)).collect()
    )


def test_ntiles_are_exact_when_input_exceeds_sample_size(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_SAMPLE_ROWS", 100)
    test_tiles_equal_ntile(spark, 5003)


def test_positions_are_consecutive_and_ties_do_not_skew_partitions(spark):
    rows = generate_tied_rows(2000)
    ranked_df = with_position(
        create_literal_df(spark, rows, "id string, value int"), [F.desc("value"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert sorted(ranked_df.collect()) == sorted(
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    )
    assert (
        max(dict(ranked_df.groupBy(F.spark_partition_id()).count().collect()).values())
        < len(rows) / 2
    )


def test_running_totals_accumulate_across_partitions(spark):
    rows = sorted(generate_tied_rows(500))
    totals_df = with_running_total(
        create_literal_df(spark, rows, "id string, value int"),
        ["id"],
        "value",
        "so_far",
    )
    assert [row.so_far for row in sorted(totals_df.collect())] == list(
        accumulate(value for _, value in rows)
    )


def test_exact_percentiles_use_nearest_rank(spark):
    groups = {size: generate_tied_rows(size) for size in (1, 2, 20, 21, 700)}
    rows = [(size, *row) for size, group_rows in groups.items() for row in group_rows]
    df = create_literal_df(spark, rows, "size int, id string, value int")
    percentiles_df = exact_percentiles(
        df, ["size"], "value", {"p5": 5, "p95": 95}, tie_break="id"
    )
    values = {
        size: sorted(value for _, value in group_rows)
        for size, group_rows in groups.items()
    }
    expected = [
        (size, *[values[size][ceil(size * pct / 100) - 1] for pct in (5, 95)])
        for size in groups
    ]
    assert sorted(percentiles_df.collect()) == expected


@pytest.mark.parametrize(
    "values", [[], [5], [2**63 - 1, 2**63 - 2, -(2**63)], list(range(100))]
)
def test_range_splits_are_ordered_and_contain_each_row_once(spark, values):
    splits = split_by_range(create_literal_df(spark, zip(values), "id long"), "id", 3)
    assert len(splits) == 3
    assert [
        row.id for split_df in splits for row in sorted(split_df.collect())
    ] == sorted(values)


@pytest.mark.parametrize("reach", [-30, 0, 7])
def test_asof_join_matches_brute_force_search(spark, reach):
    rng = random.Random(reach)

    def generate_customer_and_date():
        return rng.choice("aaabc"), day("2025-01-01") + timedelta(rng.randrange(400))

    query_rows = [generate_customer_and_date() for _ in range(300)]
    candidate_rows = [
        (*generate_customer_and_date(), rank) for _ in range(30) for rank in range(2)
    ]
    candidate_rows += [
        (customer_id, date, 1 - rank) for customer_id, date, rank in candidate_rows[:20]
    ]

    def find_nearest_match(customer_id, date):
        matches = [
            (abs((match_date - date).days), rank, match_date)
            for match_customer_id, match_date, rank in candidate_rows
            if match_customer_id == customer_id
            and min(reach, 0) <= (match_date - date).days <= max(reach, 0)
        ]
        _, rank, match_date = min(matches, default=(None, None, None))
        return customer_id, date, match_date, rank

    query_df = create_literal_df(spark, query_rows, "customer_id string, asked_on date")
    candidates_df = create_literal_df(
        spark, candidate_rows, "customer_id string, match_date date, match_rank int"
    )
    joined_df = asof_join_nearest_day(query_df, "asked_on", candidates_df, reach)
    assert Counter(map(tuple, joined_df.collect())) == Counter(
        find_nearest_match(*row) for row in query_rows
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = lookup.build_bloom_filter(spark.range(0, 200_000, 10))(
        spark.range(200_000)
    )
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_100


def test_anti_join_is_exact_when_bloom_filter_is_saturated(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(lookup, "_WORD_INDEX_BITS", 1)
    store = Store(spark, output_dir)
    store.replace("history", spark.range(10, 5000), partition_by_hash(spark, "id"))
    unmatched_df = lookup.anti_join_table(spark.range(1000), store, "history", ["id"])
    assert sorted(row.id for row in unmatched_df.collect()) == list(range(10))


def test_mann_whitney_matches_worked_example(spark):
    rows = [(1, True), (2, True), (2, True), (2, False), (3, False), (None, True)]
    [result] = mann_whitney_u_test(
        create_literal_df(spark, rows, "value int, is_case boolean"), "value", "is_case"
    ).collect()
    assert tuple(result) == pytest.approx(
        (3, 2, 5.0, 5 / 6, 2 / sqrt(0.5 * (6 - 24 / 20)))
    )


def test_mann_whitney_z_score_is_null_when_all_values_tie(spark):
    df = spark.range(100_001).select(
        F.lit(1).alias("value"), (F.col("id") < 7).alias("is_case")
    )
    [result] = mann_whitney_u_test(df, "value", "is_case").collect()
    assert (result.effect_size, result.z_score) == (0.5, None)


def test_pick_weighted_group_normalizes_weights(spark):
    group_col = pick_weighted_group(
        F.col("id").cast("string"), {"most": 9, "none": 0, "few": 1}
    )
    group_counts = dict(spark.range(20_000).groupBy(group_col).count().collect())
    assert group_counts == {
        "most": pytest.approx(18_000, abs=200),
        "few": pytest.approx(2_000, abs=200),
    }
