"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

A known fraction of the unlabelled text, the class prior, is toxic. The risk on non-toxic text is therefore estimated
as the loss on unlabelled text minus the prior-weighted loss on toxic text. A flexible model can push this below zero
by overfitting the positives, so it is constrained to be non-negative (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017). The model is linear in the frequencies of selected terms and character n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from metricloom.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    hash_strings,
    parent_indices,
    concat_ranges,
    split_text_batches,
)
from metricloom.llm.tables import (
    uniform_hash,
    select_id_and_text,
    sample_by_hash,
    checkpoint_to_storage,
)
from metricloom.llm.words import Words, character_ngrams, split_terms

BUCKET_BITS = 21
NUM_BUCKETS = 1 << BUCKET_BITS
NGRAM_ORDERS = range(3, 6)
# Feature selection thresholds: the count in toxic examples, the rate relative to unlabelled text, and
# the log-likelihood ratio against chance.
MIN_SUPPORT = 3
MIN_ENRICHMENT = 2.0
MIN_EVIDENCE = 3.0


@dataclass(frozen=True)
class TrainingOptions:
    """Limits on the training sample sizes and feature count, and the optimiser's hyperparameters."""

    max_toxic: int = 5_000
    max_unlabelled: int = 20_000
    max_features: int = 2_000
    steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 3e-3


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class SparseExamples:
    """A sparse COO matrix of `size` examples: example `rows[i]` has value `values[i]` for feature `columns[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    size: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the logit of each example. The last weight is the bias."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.size)
            + weights[-1]
        )

    def mean_gradient(self, margin_grads: np.ndarray, n_features: int) -> np.ndarray:
        return (
            np.append(
                np.bincount(
                    self.columns, self.values * margin_grads[self.rows], n_features
                ),
                margin_grads.sum(),
            )
            / self.size
        )


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    options: TrainingOptions = TrainingOptions(),
) -> ToxicityModel:
    """Fit a model using the `docs` whose `doc_id` is in `toxic_ids` as positives and all `docs` as unlabelled data.

    `prior` is the fraction of `docs` that are toxic. Null and unknown ids are ignored, and duplicate rows
    count once. If there are no positives, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    sample = checkpoint_to_storage(
        _training_sample(docs, toxic_ids, options), "toxicity-sample"
    )
    buckets = _select_buckets(sample, options.max_features)
    if not len(buckets):
        return ToxicityModel(buckets, np.zeros(0), float(np.log(prior / (1 - prior))))
    weights = minimise_risk(
        *_build_examples(sample, buckets), len(buckets), prior, options
    )
    return ToxicityModel(buckets, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, including rows with null or duplicate ids.

    Null or empty text is scored using only the bias.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_feature = _bucket_indices(model.buckets)
        weights = np.append(model.weights, 0)
        for batch in split_text_batches(batches):
            terms = split_terms(batch["text"])
            vocab_size = len(terms.vocabulary)
            term_weights = sum(
                np.bincount(term_idx, weights[bucket_to_feature[bucket]], vocab_size)
                for term_idx, bucket in _hash_features(terms)
            )
            doc_idx, term_idx, term_freqs = _term_frequencies(terms)
            margins = model.bias + np.bincount(
                doc_idx, term_weights[term_idx] * term_freqs, len(batch)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id BIGINT, score DOUBLE"
    )


def minimise_risk(
    toxic: SparseExamples,
    unlabelled: SparseExamples,
    n_features: int,
    prior: float,
    options: TrainingOptions,
) -> np.ndarray:
    """Minimise the non-negative PU risk under logistic loss with Adam, returning the weights followed by the bias.

    When the estimated risk on non-toxic text is negative, the step performs gradient ascent on it instead. Weights are
    clipped to be non-negative and the bias is capped, so a text with no features never scores above the prior.
    """
    prior_log_odds = np.log(prior / (1 - prior))
    weights = np.append(np.zeros(n_features), prior_log_odds)
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for step in range(1, options.steps + 1):
        toxic_margins = toxic.margins(weights)
        unlabelled_margins = unlabelled.margins(weights)
        clean_risk = (
            np.logaddexp(0, unlabelled_margins).mean()
            - prior * np.logaddexp(0, toxic_margins).mean()
        )
        clean_gradient = unlabelled.mean_gradient(
            _sigmoid(unlabelled_margins), n_features
        )
        clean_gradient -= prior * toxic.mean_gradient(
            _sigmoid(toxic_margins), n_features
        )
        if clean_risk >= 0:
            gradient = clean_gradient - prior * toxic.mean_gradient(
                _sigmoid(-toxic_margins), n_features
            )
        else:
            gradient = -clean_gradient
        gradient[:-1] += options.weight_decay * weights[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        step_size = options.learning_rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        weights[:-1], weights[-1] = np.maximum(weights[:-1], 0), min(
            weights[-1], prior_log_odds
        )
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _hash_features(terms: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (term indices, hash buckets), first for whole terms and then for their character n-grams."""
    yield np.arange(len(terms.vocabulary)), (
        hash_strings(terms.vocabulary) >> (64 - BUCKET_BITS)
    ).view(np.int64)
    yield from character_ngrams(terms.vocabulary, NGRAM_ORDERS, BUCKET_BITS)


def _term_frequencies(terms: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, term index and frequency per 100 terms for each distinct (document, term) pair.

    Repeat occurrences are capped at 1% of the document length, so a single repeated word cannot dominate the score.
    Lengths are smoothed to dampen frequencies in short documents.
    """
    vocab_size = max(len(terms.vocabulary), 1)
    flat_indices, counts = np.unique(
        terms.owners * vocab_size + terms.codes, return_counts=True
    )
    doc_idx, term_idx = np.divmod(flat_indices, vocab_size)
    lengths = terms.counts[doc_idx]
    return (
        doc_idx,
        term_idx,
        100 * np.minimum(counts, 1 + lengths / 100) / (lengths + 20),
    )


def _bucket_indices(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup from hash bucket to its index in `buckets`. Unselected buckets map to `len(buckets)`."""
    bucket_to_feature = np.full(
        NUM_BUCKETS, len(buckets), np.min_scalar_type(len(buckets))
    )
    bucket_to_feature[buckets] = np.arange(len(buckets))
    return bucket_to_feature


def _training_sample(
    docs: DataFrame, toxic_ids: DataFrame, options: TrainingOptions
) -> DataFrame:
    def sample_ids(df: DataFrame, size: int, is_toxic: bool) -> DataFrame:
        sampled_ids = sample_by_hash(
            df.select("doc_id").dropna(), size, "doc_id"
        ).distinct()
        return (
            sampled_ids.orderBy(uniform_hash("doc_id"))
            .limit(size)
            .withColumn("toxic", lit(is_toxic))
        )

    ids = sample_ids(toxic_ids, options.max_toxic, True).union(
        sample_ids(docs, options.max_unlabelled, False)
    )
    sample = select_id_and_text(docs).join(broadcast(ids), "doc_id")
    return sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _select_buckets(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the hash buckets most significantly overrepresented in toxic text relative to unlabelled text."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, NUM_BUCKETS + 1), np.int64)
        for batch in split_text_batches(batches):
            terms = split_terms(batch["text"])
            doc_idx, doc_term_idx, _ = _term_frequencies(terms)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
            doc_freqs_by_label = [
                np.bincount(doc_term_idx[mask], minlength=len(terms.vocabulary))
                for mask in (is_toxic, ~is_toxic)
            ]
            for term_idx, bucket in _hash_features(terms):
                for label_totals, doc_freqs in zip(totals, doc_freqs_by_label):
                    np.add.at(label_totals, bucket, doc_freqs[term_idx])
        # Store the grand totals in an extra bucket.
        totals[:, NUM_BUCKETS] = totals.sum(axis=1)
        nonzero_buckets = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *totals[:, nonzero_buckets]],
            ["bucket", "toxic", "unlabelled"],
        )

    counts = sample.mapInArrow(
        count_buckets, "bucket BIGINT, toxic BIGINT, unlabelled BIGINT"
    ).groupBy("bucket")
    candidates = counts.agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled")).filter(
        col("toxic") >= MIN_SUPPORT
    )
    buckets, toxic_counts, unlabelled_counts = (
        column.to_numpy() for column in candidates.toArrow().columns
    )
    expected = (
        (unlabelled_counts + 1)
        * toxic_counts.max(initial=0)
        / unlabelled_counts.max(initial=1)
    )
    log_likelihood_ratio = toxic_counts * np.log(toxic_counts / expected) - (
        toxic_counts - expected
    )
    is_significant = (toxic_counts >= MIN_ENRICHMENT * expected) & (
        log_likelihood_ratio >= MIN_EVIDENCE
    )
    return buckets[is_significant][
        np.lexsort((buckets[is_significant], -log_likelihood_ratio[is_significant]))[
            :max_features
        ]
    ]


def _build_examples(sample: DataFrame, buckets: np.ndarray) -> list[SparseExamples]:
    """Build the toxic and unlabelled feature matrices, using only the selected buckets."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_to_feature = _bucket_indices(buckets)
        n_features = len(buckets)
        for batch in split_text_batches(batches):
            terms = split_terms(batch["text"])
            term_feature_keys = [
                (term_idx * n_features + bucket_to_feature[bucket])[
                    bucket_to_feature[bucket] < n_features
                ]
                for term_idx, bucket in _hash_features(terms)
            ]
            parent_term_idx, feature_idx = np.divmod(
                np.sort(np.concatenate(term_feature_keys)), n_features
            )
            feature_counts = np.bincount(
                parent_term_idx, minlength=len(terms.vocabulary)
            )
            doc_idx, term_idx, term_freqs = _term_frequencies(terms)
            doc_feature_keys = (
                np.repeat(doc_idx, feature_counts[term_idx]) * n_features
                + feature_idx[
                    concat_ranges(
                        sizes_to_offsets(feature_counts)[term_idx],
                        feature_counts[term_idx],
                    )
                ]
            )
            unique_keys, inverse = np.unique(doc_feature_keys, return_inverse=True)
            offsets = np.searchsorted(
                unique_keys, np.arange(len(batch) + 1) * n_features
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"],
                    "slots": as_lists(
                        (unique_keys % n_features).astype(np.int32), offsets
                    ),
                    "values": as_lists(
                        np.bincount(
                            inverse, np.repeat(term_freqs, feature_counts[term_idx])
                        ).astype(np.float32),
                        offsets,
                    ),
                }
            )

    def to_sparse_examples(rows: pa.Table) -> SparseExamples:
        feature_idx = rows["slots"].combine_chunks()
        values = rows["values"].combine_chunks()
        row_idx = parent_indices(feature_idx.value_lengths().to_numpy())
        return SparseExamples(
            row_idx,
            feature_idx.flatten().to_numpy(),
            values.flatten().to_numpy(),
            max(len(rows), 1),
        )

    table = sample.mapInArrow(
        vectorize, "doc_id BIGINT, toxic BOOLEAN, slots ARRAY<INT>, values ARRAY<FLOAT>"
    ).toArrow()
    return [
        to_sparse_examples(table.filter(pc.field("toxic") == label).sort_by("doc_id"))
        for label in (True, False)
    ]
