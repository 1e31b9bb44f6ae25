"""Compute, round and format term weights and relevance scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

# Standard BM25 parameters for term-frequency saturation and length normalisation (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75


def idf(n_docs: Column | int, doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency for TF-IDF. It is 0 for a term found in every document."""
    return log((n_docs + 1) / (doc_freq + 1))


def bm25_idf(n_docs: int, doc_freq: Column) -> Column:
    """Compute the BM25 IDF, an upper bound on a term's contribution to a document's score. Always positive."""
    return log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25_saturation(tf: Column, doc_length: Column, avg_doc_length: float) -> Column:
    """Compute the length-normalised term-frequency saturation, a factor below 1 that scales ``bm25_idf``."""
    return tf / (
        tf
        + BM25_K1 * (1 - BM25_B + BM25_B * try_divide(doc_length, lit(avg_doc_length)))
    )


def cross_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Compute ``(a * b) / (c * d)`` in doubles, because products of counts can overflow 64-bit integers."""
    return try_divide(a.cast("double") * b, c.cast("double") * d)


def npmi(
    joint_freq: Column, doc_freq_a: Column, doc_freq_b: Column, n_docs: Column
) -> Column:
    """Compute the normalised pointwise mutual information of two words (Bouma, 2009).

    ``joint_freq`` is the number of documents in which they co-occur and must be positive.
    """
    pmi = log(cross_ratio(joint_freq, n_docs, doc_freq_a, doc_freq_b))
    return when(joint_freq == n_docs, 1.0).otherwise(
        try_divide(pmi, log(n_docs / joint_freq))
    )


def round_score(score_col: str, decimals: int = 6) -> Column:
    """Quantise a score to an integer sort key, so that floating-point summation order does not affect rankings."""
    return floor(col(score_col) * 10.0**decimals + 0.5)


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def weight_text(weight: Column) -> Column:
    """Format a weight for reports with four decimals, rounding half away from zero."""
    return format_string("%.4f", weight)
