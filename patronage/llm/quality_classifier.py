"""A document quality classifier trained on labeled documents.

Each text is summarized by a few statistics. Random Fourier features (Rahimi and Recht, 2007) approximate a
Gaussian kernel over them with a dot product, so kernel ridge regression needs only the normal equations, which
can be summed across partitions. Isotonic regression then calibrates the ridge scores to probabilities. Labels
are not subsampled.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import CharacterLookup, to_code_points
from patronage.llm.corpus import is_held_out, get_training_labels, normalize_text
from patronage.sources.scratch import spool

STATISTICS = (
    "log_words",
    "log_word_length",
    "word_variety",
    "top_word_share",
    "stutter_share",
    "short_word_share",
    "distinct_line_share",
    "closed_line_share",
    "small_letter_share",
    "capital_share",
    "digit_share",
    "pause_share",
    "symbol_share",
)
_SMALL_LETTER, _CAPITAL, _DIGIT, _PAUSE, _SYMBOL, _SPACE = range(6)
# Clip outliers to this many standard deviations, since the kernel cannot extrapolate far from the training data.
_CLIP_THRESHOLD = 4.0
_ROWS_PER_BATCH = 1024
_NUM_MERGE_TASKS = 16
_CALIBRATION_BINS = 1000


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL_LETTER
    if character.isspace():
        return _SPACE
    return _DIGIT if category[0] == "N" else _PAUSE if character in ".,;:" else _SYMBOL


def _compute_statistics(text: str, char_classes: CharacterLookup) -> list[float]:
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    if not words:
        return [0.0] * len(STATISTICS)
    word_counts = Counter(words)
    char_class_counts = np.bincount(
        char_classes[to_code_points(text)], minlength=_SPACE
    )[:_SPACE]
    return [
        math.log1p(len(words)),
        math.log(char_class_counts.sum() / len(words)),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        sum(
            count
            for word, count in word_counts.items()
            if len(word) <= 3 and word.isalpha()
        )
        / len(words),
        len(set(lines)) / len(lines),
        sum(line[-1] in ".?!。" for line in lines) / len(lines),
        *char_class_counts / char_class_counts.sum(),
    ]


def text_statistics(text: Column) -> Column:
    """Compute the ``STATISTICS`` of a non-null text as an array. All values are 0 if the text has no words."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        char_classes = CharacterLookup(_character_class)
        return pa.array(
            [_compute_statistics(value.as_py(), char_classes) for value in texts],
            pa.list_(pa.float64()),
        )

    return statistics(text)


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot products approximate a Gaussian kernel over standardized statistics, plus a bias of 1."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def of(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(
                (statistics - self.mean) / self.deviation,
                -_CLIP_THRESHOLD,
                _CLIP_THRESHOLD,
            )
            @ self.frequencies
        )
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])

    def blocks(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and feature matrix for each batch of rows in a statistics column."""
        matrix = statistics.flatten().to_numpy().reshape(-1, len(self.mean))
        for start in range(0, len(matrix), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            yield row_slice, self.of(matrix[row_slice])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, and the knots of the score-to-probability calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Predict the probability of label 1 from the output of :func:`text_statistics`."""

        @F.arrow_udf("double")
        def probability(column: pa.Array) -> pa.Array:
            raw_scores = np.zeros(len(column))
            for row_slice, block in self.features.blocks(column):
                raw_scores[row_slice] = block @ self.weights
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        # Round because the trailing digits depend on the order in which the partitions were summed.
        return F.round(probability(statistics), 6)


def _sample_fourier_features(
    doc_stats_df: DataFrame, frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    stat_columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = doc_stats_df.agg(
        F.array(*map(F.avg, stat_columns)), F.array(*map(F.stddev_pop, stat_columns))
    ).collect()[0]
    mean, stddev = np.nan_to_num(np.array(moments, float))
    sampled_frequencies = np.random.default_rng(seed).normal(
        scale=1 / bandwidth, size=(len(STATISTICS), frequencies)
    )
    return FourierFeatures(
        mean, np.where(stddev > 1e-9, stddev, 1.0), sampled_frequencies
    )


def _sum_to_batch(terms: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield a single-row batch containing the sum of ``terms``, or nothing if ``terms`` is empty."""
    first = next(terms, None)
    if first is not None:
        yield pa.record_batch({"total": [sum(terms, first).tobytes()]})


def _compute_normal_equations(
    training_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y by tree aggregation: sum per partition, merge in a few tasks, then collect to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_to_batch(
            block.T @ np.column_stack([block, batch["label"].to_numpy()[row_slice]])
            for batch in batches
            for row_slice, block in features.blocks(batch["statistics"])
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_to_batch(
            np.frombuffer(total.as_py())
            for batch in batches
            for total in batch["total"]
        )

    partial_sums_df = training_df.mapInArrow(sum_partition, "total binary").repartition(
        _NUM_MERGE_TASKS
    )
    augmented_matrix = np.zeros((len(features), len(features) + 1))
    for row in partial_sums_df.mapInArrow(merge_partial_sums, "total binary").collect():
        augmented_matrix += np.frombuffer(row.total).reshape(augmented_matrix.shape)
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _score_leave_one_out(
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each example's leave-one-out score using the closed form for ridge regression."""
    for batch in batches:
        for row_slice, block in features.blocks(batch["statistics"]):
            label = batch["label"].to_numpy()[row_slice]
            leverage = (block @ inverse * block).sum(axis=1)
            yield pa.record_batch(
                {
                    "ridge": (block @ weights - leverage * label) / (1 - leverage),
                    "label": label,
                }
            )


def fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``values``, using pool adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for value, weight in zip(values, weights, strict=True):
        pool = np.array([value * weight, weight, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    totals, pooled_weights, lengths = np.array(pools).T
    return np.repeat(totals / pooled_weights, lengths.astype(int))


def _calibrate(scored_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve after aggregating all examples into a fixed number of narrow score bins."""
    bin_index = F.width_bucket("ridge", F.lit(-0.5), F.lit(1.5), _CALIBRATION_BINS)
    bins = (
        scored_df.groupBy(bin_index.alias("step"))
        .agg(F.avg("ridge"), F.avg("label"), F.count("*"))
        .collect()
    )
    if not bins:
        return np.zeros(1), np.full(1, 0.5)
    _, mean_scores, mean_labels, counts = np.array(sorted(bins), float).T
    return mean_scores, fit_isotonic(mean_labels, counts)


def fit_quality_model(
    doc_stats_df: DataFrame,
    labels: DataFrame,
    frequencies: int = 128,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``doc_stats_df`` (``doc_id``, ``statistics``) joined with ``labels`` (``doc_id``, ``label``).

    ``bandwidth`` is the kernel width in corpus-wide standard deviations, and ``penalty`` is the ridge
    regularization strength.
    """
    features = _sample_fourier_features(doc_stats_df, frequencies, bandwidth, seed)
    training_df = spool(
        doc_stats_df.join(labels, "doc_id").select("statistics", "label")
    )
    gram, moments = _compute_normal_equations(training_df, features)
    # Avoid linalg.inv: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ moments
    leave_one_out_df = training_df.mapInArrow(
        partial(_score_leave_one_out, features, inverse, weights),
        "ridge double, label double",
    )
    return QualityModel(features, weights, *_calibrate(leave_one_out_df))


def classify_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.3, **settings: float
) -> DataFrame:
    """Train a quality model and return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row.

    ``score`` ranges from 0 to 1 and depends only on the text; ``predicted`` is 1 when ``score >= threshold``.
    The model is trained on ``labels.quality``, excluding the held-out split. Null labels are skipped and
    conflicting labels are averaged; without any labels, every score is 0.5. Null and empty texts share one
    score, and duplicate rows get identical scores. Rows with a null ID are scored but are not used as training
    examples. Other columns are ignored, and empty input produces empty output. ``settings`` are passed to
    :func:`fit_quality_model`.
    """
    doc_stats_df = spool(
        documents.select(
            "doc_id", text_statistics(normalize_text()).alias("statistics")
        )
    )
    model = fit_quality_model(
        doc_stats_df, spool(get_training_labels(labels, "quality")), **settings
    )
    score = model.score(F.col("statistics")).alias("score")
    scored_df = doc_stats_df.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
