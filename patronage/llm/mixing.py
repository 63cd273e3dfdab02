"""Mix sources to target weights using systematic sampling.

Each document's expected copy count is ``target / source_size``. The cumulative sum of these counts is shifted
by one random offset per source, and a document is emitted once for each integer in its interval (Madow, 1949).
Its actual copy count is therefore the expected count rounded down or up. Documents are sorted by size, which
bounds the difference between a source's sampled word count and its target by the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.corpus import (
    WORD_PATTERN,
    fetch_selected_rows,
    row_key,
    normalize_text,
)
from patronage.operators.ranking import with_position, with_running_total
from patronage.sources.literals import create_literal_df
from patronage.sources.scratch import spool

# Fractional bits for fixed-point expected copy counts. Integer sums are independent of partitioning.
_FRACTION_BITS = 24

# Adds a non-negative ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
        ranked_df = with_position(sources, [F.col("source").asc_nulls_last()])
        return ranked_df.withColumn(
            "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
        ).drop("position")

    return assign_weights


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "listed string, weight double"
        )
        joined_df = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("listed")), "left"
        )
        return joined_df.drop("listed").fillna(float(default), ["weight"])

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    The word budget is ``volume`` times the corpus word count and is allocated to sources by weight. Each
    source is capped at ``max_epochs`` times its own word count.
    """

    weighting: Weighting
    volume: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def allocate_source_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, redistributing any excess over its cap to the others by weight.

    The loop terminates because words per unit of weight only increase, and every iteration except the last
    caps another source.
    """
    weighted_df = mix.weighting(sources)
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = F.when(weight > 0, size * float(mix.max_epochs)).otherwise(0.0)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_words = F.sum(size) * float(mix.volume) - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        next_words_per_weight, min_weight = weighted_df.agg(
            remaining_words / F.sum(F.when(~is_capped, weight)), F.min(weight)
        ).collect()[0]
        if min_weight is not None and min_weight < 0:
            raise ValueError("weights must not be negative")
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return weighted_df.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _measure_documents(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Return one row of sampling metadata per document. ``serial`` is only a tiebreaker for duplicate rows."""
    text = normalize_text()
    return spool(
        documents.select(
            "doc_id",
            F.col("source").cast("string"),
            row_key(),
            F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
            F.xxhash64(F.lit(mix.seed), "doc_id", text).alias("lot"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )


def _sample_copies(doc_stats_df: DataFrame, mix: MixConfig) -> DataFrame:
    size = F.col("size")
    sources = spool(
        doc_stats_df.groupBy("source").agg(
            F.sum(size).alias("source_size"), F.count_if(size > 0).alias("texts")
        )
    )
    rate = F.round(F.try_divide("target", "source_size") * 2**_FRACTION_BITS).cast(
        "long"
    )
    rates_df = allocate_source_targets(sources, mix).withColumn(
        "rate", F.coalesce(rate, F.lit(0))
    )
    rates_df = with_running_total(
        rates_df.withColumn("span", F.col("rate") * F.col("texts")),
        ["source"],
        "span",
        "end",
    )
    offset = F.pmod(F.xxhash64(F.lit(mix.seed), "source"), F.lit(2**_FRACTION_BITS))
    # A single range-partitioned prefix sum covers all sources. This shift resets it to each source's offset.
    shift = (offset - (F.col("end") - F.col("span"))).alias("shift")
    rates_df = spool(
        rates_df.select(
            F.col("source").alias("rated"), "source_size", "target", "rate", shift
        )
    )

    plan_df = doc_stats_df.join(rates_df, F.col("source").eqNullSafe(F.col("rated")))
    plan_df = plan_df.withColumn(
        "expected", F.when(size > 0, F.col("rate")).otherwise(0)
    )
    plan_df = with_running_total(
        plan_df,
        ["source", "size", "lot", "row_key", "serial"],
        "expected",
        "prefix_sum",
    )
    interval_end = F.col("prefix_sum") + F.col("shift")
    num_copies = F.shiftright(interval_end, _FRACTION_BITS) - F.shiftright(
        interval_end - F.col("expected"), _FRACTION_BITS
    )
    return plan_df.withColumn("copies", num_copies)


def plan_mix(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` for each row.

    Null texts and texts without words have size 0 and are never sampled. Null sources are grouped as one
    source. Duplicate rows are counted and sampled individually. Ties on size are broken by a hash of the seed,
    ID and text, so results are deterministic regardless of partitioning. Null IDs are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    return _sample_copies(_measure_documents(documents, mix), mix).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as many times as :func:`plan_mix` specifies."""
    doc_stats_df = _measure_documents(documents, mix)
    duplicate_keys_df = spool(
        doc_stats_df.groupBy("row_key")
        .agg((F.count("*") > 1).alias("repeats"))
        .filter("repeats")
    )
    selection_df = (
        _sample_copies(doc_stats_df, mix)
        .select("row_key", "copies")
        .join(duplicate_keys_df, "row_key", "left")
    )
    return fetch_selected_rows(documents, selection_df.fillna(False, ["repeats"]))
