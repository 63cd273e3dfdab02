"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation confirms toxic documents but rarely labels the rest, and treating unlabelled text as negative biases
a classifier towards missing toxic text. Given the class ``prior`` (the toxic fraction of the corpus), the
negative-class risk is the loss on all text minus ``prior`` times the loss on the confirmed positives. A flexible
model can overfit and drive that estimate below zero, so it is clamped at zero (nnPU; Kiryo et al., 2017).

Spark selects features by comparing term frequencies in the positives with those in the whole corpus, and NumPy
fits a linear classifier on the selected terms. The unlabelled loss is always computed over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import lengths_to_offsets, chunk_texts
from patronage.llm.corpus import (
    digest,
    is_held_out,
    get_training_labels,
    normalize_text,
)
from patronage.llm.terms import (
    TermBloomFilter,
    TermExtractor,
    compute_document_frequencies,
)
from patronage.sources.scratch import spool

# Terms need a minimum log-likelihood ratio (evidence). Initial weights are proportional to it, up to a cap.
_MIN_EVIDENCE = 4.0
_WEIGHT_PER_EVIDENCE = 0.4
_MAX_FIRST_WEIGHT = 8.0
_STEP_SIZE = 0.1
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
# Above this total entry count, unlabelled term lists stay on the executors regardless of the number of lists.
_MAX_FETCHED_TERMS = 2**22

# Maps model parameters to the mean score over a set of documents and its gradient.
_MeanScoreFn = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the toxicity classifier.

    ``prior`` is the toxic fraction of the corpus. By default it is estimated from the training labels, which
    assumes they are a random sample; set it explicitly if only toxic documents are labelled. Training uses a
    hash-based sample of at most ``max_confirmed`` positives, with all documents as the unlabelled set. Up to
    ``max_unlabelled`` distinct unlabelled term lists are collected to the driver. Above that, Spark aggregates
    them at every step, which affects runtime but not the sums. ``penalty`` is the strength of the L2
    regularization towards the initial weights.
    """

    prior: float | None = None
    max_confirmed: int = 50_000
    max_unlabelled: int = 500_000
    penalty: float = 0.02
    steps: int = 400


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _TermMatrix:
    """Sparse binary document-term matrix. The vocabulary must be sorted and contain every term."""

    def __init__(self, lists: pa.Array, vocabulary: np.ndarray) -> None:
        self._height = len(lists)
        self._rows = pc.list_parent_indices(lists).to_numpy()
        self._width = len(vocabulary)
        self._columns = np.searchsorted(vocabulary, lists.flatten().to_numpy())

    def scores(self, parameters: np.ndarray) -> np.ndarray:
        """Score each row. ``parameters`` holds one weight per term, followed by the bias."""
        return _sigmoid(
            np.bincount(self._rows, parameters[self._columns], self._height)
            + parameters[-1]
        )

    def mean_score(
        self, parameters: np.ndarray, shares: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean score, weighted by ``shares``, and its gradient."""
        scores = self.scores(parameters)
        grads = shares * scores * (1 - scores)
        return shares @ scores, np.append(
            np.bincount(self._columns, grads[self._rows], self._width), grads.sum()
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier over sorted term hashes. ``parameters`` holds the term weights followed by the bias."""

    vocabulary: np.ndarray
    parameters: np.ndarray

    def score(self, terms: Column) -> Column:
        """Return a score between 0 and 1 for an array of distinct in-vocabulary terms."""

        @F.arrow_udf("double")
        def score_toxicity(lists: pa.Array) -> pa.Array:
            return pa.array(_TermMatrix(lists, self.vocabulary).scores(self.parameters))

        return score_toxicity(terms)


def _extract_terms(
    text: Column,
    term_filter: TermBloomFilter | None = None,
    vocabulary: np.ndarray | None = None,
) -> Column:
    """Extract a text's distinct terms in ascending order, optionally restricted by a Bloom filter and vocabulary."""

    @F.arrow_udf("array<long>")
    def extract_term_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = TermExtractor()
        for texts in batches:
            for chunk in chunk_texts(texts):
                doc_terms = extractor(texts[chunk].to_pylist()).distinct(term_filter)
                if vocabulary is not None:
                    doc_terms = doc_terms.filter(
                        np.isin(doc_terms["term"].to_numpy(), vocabulary)
                    )
                doc_terms = doc_terms.sort_by(
                    [("row", "ascending"), ("term", "ascending")]
                )
                counts = np.bincount(
                    doc_terms["row"].to_numpy(), minlength=chunk.stop - chunk.start
                )
                yield pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), doc_terms["term"].combine_chunks()
                )

    return extract_term_lists(text)


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` rows by hashing all columns. Return every row if there are at most ``size``."""
    return df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(max(df.count(), 1))) < size)


def _count_duplicate_texts(texts: DataFrame, term_filter: TermBloomFilter) -> DataFrame:
    """Return each duplicated text's ``terms`` that pass ``term_filter`` and its number of extra copies (``surplus``).

    A Bloom filter on full-text hashes keeps most unique texts out of the shuffle.
    """
    hashed = texts.select("text", F.xxhash64("text").alias("term"))
    duplicate_filter = TermBloomFilter(
        spool(hashed.groupBy("term").count().filter(F.col("count") > 1))
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["text"]).filter(
                duplicate_filter.admits(batch["term"].to_numpy())
            )

    counts = (
        hashed.mapInArrow(filter_candidates, "text string")
        .groupBy("text")
        .agg((F.count("*") - 1).alias("surplus"))
    )
    return spool(
        counts.filter(F.col("surplus") > 0).select(
            _extract_terms(F.col("text"), term_filter).alias("terms"), "surplus"
        )
    )


def _count_text_frequencies(
    texts: DataFrame, term_filter: TermBloomFilter
) -> tuple[DataFrame, int]:
    """Count distinct ``texts`` for each ``term`` that passes ``term_filter``, and distinct texts overall."""
    duplicates = _count_duplicate_texts(texts, term_filter)
    corrections = duplicates.select(
        F.explode("terms").alias("term"), (-F.col("surplus")).alias("documents")
    )
    counts = compute_document_frequencies(texts, term_filter).unionByName(corrections)
    num_texts = texts.count() - (duplicates.agg(F.sum("surplus")).collect()[0][0] or 0)
    return counts.groupBy("term").agg(F.sum("documents").alias("texts")), num_texts


def _select_predictive_terms(
    texts: DataFrame, positives: DataFrame, prior: float
) -> DataFrame:
    """Select terms that make a text more likely toxic than not, with enough ``evidence`` to be significant.

    Under the null hypothesis, the number of positives containing a term is Poisson with mean ``expected``.
    Duplicate texts count once. A term must occur in multiple positives, so the result size is bounded by the
    positives rather than the corpus.
    """
    term_lists = positives.select(
        digest(F.col("text")).alias("text_key"),
        _extract_terms(F.col("text")).alias("terms"),
    )
    examples = spool(term_lists.dropDuplicates(["text_key"]))
    candidates = spool(
        examples.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("observed"))
        .filter(F.col("observed") > 1)
    )
    frequencies, num_texts = _count_text_frequencies(texts, TermBloomFilter(candidates))
    observed = F.col("observed")
    expected = F.col("texts") * (examples.count() / max(num_texts, 1))
    evidence = F.round(observed * F.log(observed / expected) - observed + expected, 9)
    predictive_terms = candidates.join(frequencies, "term").filter(
        (prior * observed >= expected / 2) & (observed > expected)
    )
    return spool(
        predictive_terms.select("term", evidence.alias("evidence")).filter(
            F.col("evidence") >= _MIN_EVIDENCE
        )
    )


def _count_term_lists(encoded: DataFrame) -> DataFrame:
    """Return the document ``count`` for each distinct list of ``terms``."""
    return encoded.groupBy("terms").count()


def _collect_examples(
    lists: DataFrame, vocabulary: np.ndarray
) -> tuple[_TermMatrix, np.ndarray]:
    """Collect term lists and their counts to the driver. The caller must bound the input size."""
    table = lists.orderBy("terms").toArrow()
    return (
        _TermMatrix(table["terms"].combine_chunks(), vocabulary),
        table["count"].to_numpy(),
    )


def _compute_distributed_mean_score(
    lists: DataFrame, documents: int, vocabulary: np.ndarray, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the mean score and its gradient from per-partition sums. ``documents`` is the total document count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(parameters))
        for batch in batches:
            shares = batch["count"].to_numpy() / documents
            sums += np.append(
                *_TermMatrix(batch["terms"], vocabulary).mean_score(parameters, shares)
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = lists.mapInArrow(sum_partition, "place long, value double")
    table = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    totals = np.bincount(
        table["place"].to_numpy(), table["value"].to_numpy(), 1 + len(parameters)
    )
    return totals[0], totals[1:]


def _build_mean_score_fn(
    encoded: DataFrame, vocabulary: np.ndarray, max_collected: int
) -> _MeanScoreFn:
    """Build the corpus mean score function. Small inputs are collected once to avoid a Spark job per call."""
    lists = spool(_count_term_lists(encoded))
    num_lists, num_entries, num_docs = lists.agg(
        F.count("*"), F.sum(F.size("terms")), F.sum("count")
    ).collect()[0]
    if num_lists > max_collected or num_entries > _MAX_FETCHED_TERMS:
        return partial(_compute_distributed_mean_score, lists, num_docs, vocabulary)
    matrix, counts = _collect_examples(lists, vocabulary)
    return partial(matrix.mean_score, shares=counts / num_docs)


def _minimise_risk(
    initial_model: ToxicityModel,
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    training: TrainingConfig,
) -> ToxicityModel:
    """Minimise the non-negative PU risk with Adam, using the sigmoid loss.

    The loss is ``score`` for a non-toxic text and ``1 - score`` for a toxic one. While the estimated non-toxic
    risk is below zero, a step performs gradient ascent on that risk instead. Weights are clipped to be
    non-negative, so padding a text cannot lower its score.
    """
    toxic_matrix, toxic_counts = _collect_examples(
        _count_term_lists(positives), initial_model.vocabulary
    )
    unlabelled_score_fn = _build_mean_score_fn(
        unlabelled, initial_model.vocabulary, training.max_unlabelled
    )
    l2_penalty = np.append(
        np.full(
            len(initial_model.vocabulary), training.penalty * prior / toxic_counts.sum()
        ),
        0,
    )
    parameters = initial_model.parameters.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, training.steps + 1):
        toxic_score, toxic_grad = toxic_matrix.mean_score(
            parameters, toxic_counts / toxic_counts.sum()
        )
        unlabelled_score, unlabelled_grad = unlabelled_score_fn(parameters)
        nontoxic_risk = unlabelled_score - prior * toxic_score
        nontoxic_grad = unlabelled_grad - prior * toxic_grad
        gradient = (
            nontoxic_grad - prior * toxic_grad if nontoxic_risk >= 0 else -nontoxic_grad
        )
        gradient += l2_penalty * (parameters - initial_model.parameters)
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MEAN_DECAY**step)
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-12)
        )
        parameters -= _STEP_SIZE * (1 - step / training.steps) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return ToxicityModel(initial_model.vocabulary, parameters)


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) per row.

    Positives are documents outside the held-out split for which at least half of the non-null ``labels.toxic``
    values are toxic. Negative labels are only used to estimate the prior. Scores depend only on the text; if no
    terms are selected (for example, with no positives), all scores are 0. Null and empty texts get the lowest
    score, and duplicate rows get equal scores. Rows with a null id are treated as unlabelled. Other columns are
    ignored, and empty input gives empty output.
    """
    training_labels = spool(get_training_labels(labels, "toxic"))
    is_toxic = F.col("label") >= 0.5
    prior = training.prior
    if prior is None:
        prior = training_labels.agg(
            (F.count_if(is_toxic) + 1) / (F.count("*") + 2)
        ).collect()[0][0]
    if not 0 < prior < 1:
        raise ValueError("prior must lie strictly between 0 and 1")
    sampled_ids = _sample_by_hash(
        training_labels.filter(is_toxic).select("doc_id"), training.max_confirmed
    )
    positive_ids = F.broadcast(
        sampled_ids.orderBy("doc_id").limit(training.max_confirmed)
    )

    texts = documents.select("doc_id", normalize_text().alias("text"))
    predictive_terms = _select_predictive_terms(
        texts, texts.join(positive_ids, "doc_id"), prior
    )
    vocabulary, evidence = (
        column.to_numpy()
        for column in predictive_terms.toArrow().sort_by("term").columns
    )
    terms = _extract_terms(
        F.col("text"), TermBloomFilter(predictive_terms), vocabulary
    ).alias("terms")
    encoded = spool(texts.select("doc_id", terms))
    score = F.lit(0.0)
    if len(vocabulary):
        weights = np.minimum(_WEIGHT_PER_EVIDENCE * evidence, _MAX_FIRST_WEIGHT)
        initial_model = ToxicityModel(
            vocabulary, np.append(weights, np.log(prior / (1 - prior)))
        )
        model = _minimise_risk(
            initial_model,
            encoded.join(positive_ids, "doc_id"),
            encoded,
            prior,
            training,
        )
        score = model.score(F.col("terms"))
    scored = encoded.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
