"""Quality filtering with weak supervision, using only built-in Spark SQL functions.

Requiring a document to pass every heuristic lets the noisiest one dominate. Instead, each rule votes "good" or
"bad" or abstains, expectation-maximisation estimates each rule's accuracy from their agreement (Dawid and
Skene, 1979), and documents are filtered on the posterior probability of being good. No labels are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.corpus import (
    WORD_PATTERN,
    index_range,
    let,
    pack_row,
    unpack_row,
    normalize_text,
)
from patronage.sources.scratch import spool

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
GOOD, ABSTAIN, BAD = 1, 0, -1
# Fitting collects one row per vote pattern to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Smoothing priors, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.35
_PRIOR_WEIGHT = 10
# Rules are not independent, so cap their accuracy to avoid overconfidence.
_MAX_ACCURACY = 0.995
_TOLERANCE = 1e-7


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting keeps this O(n log n)."""
    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.words == F.get(ngrams, index - 1).words) | (
                ngram.words == F.get(ngrams, index + 1).words
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(positions: Column) -> Column:
        lengths = F.transform(
            positions,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), F.get(positions, i + 1) - start
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    # If all hashes are distinct then so are the n-grams, which lets most texts skip the sort.
    distinct_hash_count = F.size(
        F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*get_ngram(i))))
    )
    all_distinct = distinct_hash_count > F.size(words) - REPEAT_WINDOW
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Lengths are in code points."""

    def compute_metrics(parts: Column) -> Column:
        words, lines = parts.words, parts.lines

        def count_matches(pattern: str) -> Column:
            return F.regexp_count(parts.text, F.lit(pattern))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_closed_lines": F.size(
                F.filter(
                    lines, lambda line: F.right(line, F.lit(4)).rlike(r"[.!?…。]\W*$")
                )
            ),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_short_words": F.size(
                F.filter(
                    words, lambda word: (F.length(word) <= 3) & word.rlike(r"^\p{L}+$")
                )
            ),
            "n_letterless_words": F.size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
            "n_mark_runs": count_matches(r"[!?#*$%&|<>=~]{2,}"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def split_text(full_text: Column) -> Column:
        words = F.regexp_extract_all(full_text, F.lit(WORD_PATTERN), 0)
        lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return F.struct(
            full_text.alias("text"), words.alias("words"), lines.alias("lines")
        )

    return let(let(text, split_text), compute_metrics)


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that votes when its metric reaches the ``good`` or ``bad`` threshold, else abstains."""

    name: str
    value: Callable[[Column], Column]
    good: float
    bad: float

    def vote(self, measures: Column) -> Column:
        scaled_value = (self.value(measures) - self.good) / (self.bad - self.good)
        return (
            F.when(scaled_value <= 0, GOOD)
            .when(scaled_value >= 1, BAD)
            .otherwise(ABSTAIN)
        )


def share(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda measures: F.try_divide(measures[numerator], measures[denominator])


def _herdan_index(measures: Column) -> Column:
    """Compute Herdan's index. Unlike the type-token ratio, it barely decreases with text length."""
    return F.try_divide(F.log(measures.n_distinct_words), F.log(measures.n_words))


RULES = (
    QualityRule("symbols", share("n_symbols", "n_words"), good=0.02, bad=0.1),
    QualityRule("runs_of_marks", share("n_mark_runs", "n_words"), good=0.02, bad=0.1),
    QualityRule("capitals", share("n_capitals", "word_chars"), good=0.1, bad=0.3),
    QualityRule(
        "non_letters", share("n_non_letters", "word_chars"), good=0.08, bad=0.25
    ),
    QualityRule(
        "letterless_words", share("n_letterless_words", "n_words"), good=0.05, bad=0.2
    ),
    # Short words are a proxy for function words, which avoids per-language stop word lists.
    QualityRule(
        "function_words", share("n_short_words", "n_words"), good=0.18, bad=0.1
    ),
    QualityRule("variety", _herdan_index, good=0.85, bad=0.7),
    QualityRule("stutters", share("n_stutters", "n_words"), good=0.05, bad=0.2),
    QualityRule("repeated_lines", share("n_dup_lines", "n_lines"), good=0.1, bad=0.3),
    QualityRule("closed_lines", share("n_closed_lines", "n_lines"), good=0.7, bad=0.2),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and on bad documents."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good, and each rule's log-likelihood ratio for a good and a bad vote."""
        good_accuracy = self.accuracy_on_good
        bad_accuracy = self.accuracy_on_bad
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return (
            prior,
            np.log(good_accuracy / (1 - bad_accuracy)),
            np.log((1 - good_accuracy) / bad_accuracy),
        )

    def posterior(self, measures: Column) -> Column:
        """Return the posterior probability that a document with these metrics is good."""
        prior, good_weights, bad_weights = self.log_odds()
        logit = F.lit(prior)
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist(), strict=True
        ):
            logit += F.get(
                F.lit([bad_weight, 0.0, good_weight]), rule.vote(measures) - BAD
            )
        return 1 / (1 + F.exp(-logit))


def _maximization_step(
    rules: Sequence[QualityRule],
    votes: np.ndarray,
    n_good: np.ndarray,
    n_bad: np.ndarray,
) -> LabelModel:
    """Re-estimate the model from the expected counts of good and bad texts for each vote pattern."""

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        rate = (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)
        return np.clip(rate, 1 - _MAX_ACCURACY, _MAX_ACCURACY)

    good_accuracy = smooth_rate(
        n_good @ (votes == GOOD), n_good @ (votes != ABSTAIN), _PRIOR_ON_GOOD
    )
    bad_accuracy = smooth_rate(
        n_bad @ (votes == BAD), n_bad @ (votes != ABSTAIN), _PRIOR_ON_BAD
    )
    good_share = float(
        smooth_rate(n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE)
    )
    # Prevent label switching: a rule may be uninformative, but never worse than chance.
    return LabelModel(
        rules, good_share, good_accuracy, np.maximum(bad_accuracy, 1 - good_accuracy)
    )


def estimate_accuracies(
    rules: Sequence[QualityRule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on distinct vote patterns and their counts until the likelihood stops improving."""
    model = _maximization_step(rules, votes, 0 * counts, 0 * counts)
    best_log_likelihood = -np.inf
    while True:
        vote_masks = [votes == GOOD, votes == BAD]
        good_accuracy = model.accuracy_on_good
        bad_accuracy = model.accuracy_on_bad
        joint_good = model.good_share * np.select(
            vote_masks, [good_accuracy, 1 - good_accuracy], 1
        ).prod(axis=1)
        joint_bad = (1 - model.good_share) * np.select(
            vote_masks, [1 - bad_accuracy, bad_accuracy], 1
        ).prod(axis=1)
        log_likelihood = counts @ np.log(joint_good + joint_bad) / max(counts.sum(), 1)
        if log_likelihood < best_log_likelihood + _TOLERANCE:
            return model
        n_good = counts * joint_good / (joint_good + joint_bad)
        best_log_likelihood = log_likelihood
        model = _maximization_step(rules, votes, n_good, counts - n_good)


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Fit on the ``measures`` column. Each ``text_hash`` counts once, since duplicates add no evidence."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes = F.array(*[rule.vote(F.col("measures")) for rule in rules]).alias("votes")
    pattern_counts = metrics_df.groupBy(votes).agg(
        F.count_distinct("text_hash").alias("texts")
    )
    rows = sorted(pattern_counts.collect())
    vote_matrix = np.array([row.votes for row in rows]).reshape(len(rows), len(rules))
    return estimate_accuracies(
        rules, vote_matrix, np.array([row.texts for row in rows], float)
    )


def _evaluate_quality_rules(
    documents: DataFrame,
    passthrough: Column,
    rules: Sequence[QualityRule],
    min_probability: float,
) -> DataFrame:
    text = normalize_text()
    measures = F.col("measures")
    columns = [
        passthrough,
        F.xxhash64(text).alias("text_hash"),
        text_metrics(text).alias("measures"),
    ]
    metrics_df = spool(documents.select(*columns))
    too_repetitive = (
        100 * measures.n_repeat_words > MAX_REPEAT_PERCENT * measures.n_words
    )
    base_failed = (measures.n_words < MIN_WORDS) | too_repetitive
    probability = fit_label_model(metrics_df, rules).posterior(measures)
    scored_df = metrics_df.withColumns(
        {"base_failed": base_failed, "good_probability": probability}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= min_probability)
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``base_failed``, ``good_probability`` and ``kept`` for each row.

    A text fails the base check if it has under 10 words (including null and empty texts) or over 20% of its words
    are in repeated 5-grams. Other texts are kept if their posterior is at least ``min_probability``. Duplicate rows
    get identical results, null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    scored_df = _evaluate_quality_rules(
        documents, F.col("doc_id"), rules, min_probability
    )
    return scored_df.select(
        "doc_id", "measures.*", "base_failed", "good_probability", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged. No text is shuffled."""
    return unpack_row(
        _evaluate_quality_rules(documents, pack_row(), rules, min_probability).filter(
            "kept"
        )
    )
