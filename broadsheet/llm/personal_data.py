"""Detect personally identifiable information (PII) with weak supervision, using only built-in Spark functions.

Regex, gazetteer and context labelers vote on each candidate span. Expectation maximisation estimates each labeler's
reliability from their agreement (Dawid and Skene, 1979), and the soft labels train a logistic span classifier.

Spark aggregates span counts over the whole corpus by kind, votes and traits. These counts are sufficient statistics
for both models, and there are at most 9 x 27 x 8 groups regardless of corpus size.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    coalesce,
    exists,
    exp,
    floor,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from broadsheet.llm.frames import let, text_or_empty
from broadsheet.llm.personal_spans import KINDS, find_candidate_spans

LABELERS = ("regex", "gazetteer", "context")
VOTES = (-1, 0, 1)
N_SPAN_FEATURES = 3

# Prior probability of each labeler vote for non-PII spans (row 0) and PII spans (row 1).
PRIOR_VOTE_PROBS = np.array([[0.40, 0.55, 0.05], [0.05, 0.40, 0.55]])
# Prior strength, as a fraction of all spans and a minimum pseudocount. The prior separates the two classes even when
# labelers rarely vote on the same span, which agreement alone cannot do.
PRIOR_SHARE = 0.1
PRIOR_SPANS = 50.0
EM_ITERATIONS = 200
NEWTON_ITERATIONS = 25
L2_PENALTY = 1e-3


@dataclass(frozen=True)
class SpanModel:
    """Fitted vote probabilities (``reliability[labeler, is_personal, vote + 1]``) and classifier ``weights``."""

    reliability: np.ndarray
    weights: np.ndarray

    def probability(self, span: Column) -> Column:
        features = _build_features(span["kind"], span["votes"], span["traits"])
        terms = [
            feature.cast("double") * float(weight)
            for feature, weight in zip(features, self.weights, strict=True)
        ]
        return 1 / (1 + exp(-sum(terms)))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit labeler reliabilities and the classifier on all of ``docs``, using only the priors if there are no spans."""
    spans = docs.select(inline(find_candidate_spans(text_or_empty())))
    return fit_to_counts(
        sorted(spans.groupBy("kind", "votes", "traits").count().collect())
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end``, ``is_valid`` and ``probability`` of each PII span.

    Valid email addresses, IP addresses, card numbers and international phone numbers are always included. Other spans
    need a positive vote, a probability of at least ``threshold``, and no overlap with a valid span. Spans are ordered
    by kind, then start. Offsets are in code points with an exclusive end. If ``model`` is omitted, one is fitted first.

    Rows are scored independently without a shuffle, so ids and duplicates have no effect. Null or empty text has no
    spans. An existing ``spans`` column is overwritten, and empty input returns no rows.
    """
    model = model or fit_span_model(docs)
    candidates = F.filter(
        find_candidate_spans(text_or_empty()),
        lambda span: array_contains(span["votes"], 1),
    )
    scored = transform(
        candidates,
        lambda span: span.withField("probability", model.probability(span)).dropFields(
            "votes", "traits"
        ),
    )
    accepted = F.filter(
        scored, lambda span: span["is_valid"] | (span["probability"] >= threshold)
    )
    return docs.withColumn("spans", let(accepted, _drop_redundant_spans))


def fit_to_counts(
    counts: Sequence[tuple[str, Sequence[int], Sequence[bool], int]],
) -> SpanModel:
    """Fit the label model and classifier to span counts grouped by kind, votes and traits."""
    votes = np.array([row[1] for row in counts], dtype=int).reshape(-1, len(LABELERS))
    n_spans = np.array([row[3] for row in counts], dtype=float)
    prior_spans = max(PRIOR_SPANS, PRIOR_SHARE * n_spans.sum())
    reliability, class_priors = estimate_reliability(votes, n_spans, prior_spans)

    # Add low-weight synthetic examples so the model generalises to vote patterns missing from this corpus.
    synthetic = [
        (kind, pattern, traits)
        for kind in KINDS
        for pattern in itertools.product(VOTES, repeat=len(LABELERS))
        for traits in itertools.product((False, True), repeat=N_SPAN_FEATURES)
    ]
    examples = [*(row[:3] for row in counts), *synthetic]
    sample_weights = np.concatenate(
        [n_spans, np.full(len(synthetic), prior_spans / len(synthetic))]
    )
    soft_labels = _compute_posterior(
        np.array([example[1] for example in examples]), reliability, class_priors
    )[:, 1]
    features = np.array(
        [_build_features(*example) for example in examples], dtype=float
    )
    return SpanModel(
        reliability,
        _fit_logistic(features, soft_labels, sample_weights / sample_weights.sum()),
    )


def estimate_reliability(
    votes: np.ndarray, n_spans: np.ndarray, prior_spans: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's per-class vote probabilities and the class priors, without ground truth labels."""
    one_hot_votes = votes[:, :, None] == np.array(VOTES)
    reliability = np.stack([PRIOR_VOTE_PROBS] * votes.shape[1])
    class_priors = np.array([0.5, 0.5])
    for _ in range(EM_ITERATIONS):
        class_counts = (
            _compute_posterior(votes, reliability, class_priors) * n_spans[:, None]
        )
        vote_counts = (
            np.einsum("pc,plv->lcv", class_counts, one_hot_votes)
            + prior_spans * PRIOR_VOTE_PROBS
        )
        reliability = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        class_priors = (class_counts.sum(axis=0) + prior_spans) / (
            n_spans.sum() + 2 * prior_spans
        )
    return reliability, class_priors


def _compute_posterior(
    votes: np.ndarray, reliability: np.ndarray, class_priors: np.ndarray
) -> np.ndarray:
    joint = class_priors * reliability[np.arange(len(reliability)), :, votes + 1].prod(
        axis=1
    )
    return joint / joint.sum(axis=1, keepdims=True)


def _build_features(kind, votes, traits) -> list:
    """Build the classifier's binary features from either Python values or Spark columns."""
    return [
        *(kind == name for name in KINDS),
        *(
            votes[labeler] == vote
            for labeler in range(len(LABELERS))
            for vote in (-1, 1)
        ),
        *(traits[i] for i in range(N_SPAN_FEATURES)),
    ]


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_ITERATIONS):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + L2_PENALTY * weights
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + L2_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _drop_redundant_spans(spans: Column) -> Column:
    """Drop unvalidated spans that overlap a valid span, such as the local part of an international phone number."""

    def overlaps(span: Column, valid: Column) -> Column:
        # Valid spans of one kind are sorted and disjoint, so binary search finds the first ending after this start.
        strides = transform(
            sequence(floor(log2(size(valid) + 1)), lit(0)),
            lambda power: F.pow(2.0, power),
        )
        n_before = aggregate(
            strides.cast("array<int>"),
            lit(0),
            lambda n, stride: when(
                get(valid, n + stride - 1)["end"] <= span["start"], n + stride
            ).otherwise(n),
        )
        return coalesce(get(valid, n_before)["start"] < span["end"], lit(False))

    valid_by_kind = transform(
        array_distinct(spans["kind"]),
        lambda kind: F.filter(spans, lambda s: s["is_valid"] & (s["kind"] == kind)),
    )
    return let(
        valid_by_kind,
        lambda groups: F.filter(
            spans,
            lambda s: s["is_valid"] | ~exists(groups, lambda valid: overlaps(s, valid)),
        ),
    )
