"""Train a section classifier on article text and predict sections for other articles.

The classifier is one-vs-rest naive Bayes, which is robust to class imbalance. Only terms with high lift for a
section are kept as its features, so the model is a sparse table. Both training and prediction are implemented as
joins, which scale to any number of terms and sections.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log,
    size,
    struct,
    try_divide,
    when,
)

from broadsheet.functions.tokens import term_counts, terms
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.vocabulary import is_article_total, term_statistics
from broadsheet.runtime import materialize

# Additive smoothing for observed and expected term counts, and the minimum ratio of the two for feature selection.
SMOOTHING = 0.5
MIN_LIFT = 2.0


@dataclass(frozen=True)
class SectionClassifier:
    """Naive Bayes model with a log-lift weight (``evidence``) per term and section, and a log ``prior`` per section."""

    evidence: DataFrame
    priors: DataFrame
    commonest: str | None
    stop_words: Collection[str]

    @classmethod
    def learn(
        cls, articles: DataFrame, stop_words: Collection[str]
    ) -> SectionClassifier:
        """Train on the articles that have a section and at least one term."""
        counts = materialize(
            term_statistics(
                articles.filter(col("section") != ""), terms(stop_words), ["section"]
            )
        )
        section_totals = counts.groupBy("section").agg(
            F.sum("term_count").alias("section_total")
        )
        section_totals = materialize(section_totals.filter(col("section_total") > 0))
        corpus_size, largest_section = section_totals.agg(
            F.sum("section_total"), F.max(struct("section_total", "section"))["section"]
        ).first()

        section_terms = counts.filter(~is_article_total())
        term_totals = section_terms.groupBy("term").agg(
            F.sum("term_count").alias("term_total")
        )
        stats = lookup_join(
            section_terms.join(term_totals, "term"), section_totals, ["section"]
        )
        observed = col("term_count")
        section_size = col("section_total")
        expected = section_size * try_divide(
            col("term_total") - observed, (corpus_size or 0) - section_size
        )
        lift = (observed + SMOOTHING) / (expected + SMOOTHING)
        evidence = stats.filter(lift >= MIN_LIFT).select(
            "term", "section", _to_fixed_point(log(lift)).alias("evidence")
        )
        priors = section_totals.select(
            "section", _to_fixed_point(log("section_total")).alias("prior")
        )
        return cls(materialize(evidence), priors, largest_section, stop_words)

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``predicted_section``, using the largest section if no feature matches and null if there are no terms."""
        doc_terms = materialize(
            df.withColumn("counts", term_counts(terms(self.stop_words))).drop(
                "body_text"
            )
        )
        features = lookup_join(
            doc_terms.select(key, inline("counts")), self.evidence, ["term"]
        )
        scores = features.groupBy(key, "section").agg(
            F.sum(col("tf") * col("evidence")).alias("evidence")
        )
        best_section = F.max(struct(col("evidence") + col("prior"), "section"))[
            "section"
        ]
        predictions = (
            lookup_join(scores, self.priors, ["section"])
            .groupBy(key)
            .agg(best_section.alias("winner"))
        )
        predicted = when(size("counts") > 0, coalesce("winner", lit(self.commonest)))
        return (
            doc_terms.join(predictions, key, "left")
            .withColumn("predicted_section", predicted)
            .drop("counts", "winner")
        )


def _to_fixed_point(value: Column) -> Column:
    """Convert to integer millionths, so sums are order-independent and identical bodies get the same prediction."""
    return floor(value * 1_000_000)
