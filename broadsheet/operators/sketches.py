"""Approximate aggregations using fixed-size sketches, which Spark builds per partition and merges."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    posexplode_outer,
    trunc,
    when,
)

from broadsheet.functions.cleaning import MAX_BODY_CHARS, clean_body, survives_cleaning
from broadsheet.functions.tokens import terms
from broadsheet.operators.articles import add_month_start
from broadsheet.options import Period

# 2**14 HyperLogLog buckets give a standard error of about 0.8%.
_HLL_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# The count error of a frequent-items sketch tracking n items is at most this factor times total / n.
_FREQUENT_ITEMS_ERROR = 3.5


def build_monthly_summaries(
    articles: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Return exact article and term occurrence counts per month, with a HyperLogLog sketch of the distinct terms."""
    occurrences = add_month_start(articles).select(
        "month_start", posexplode_outer(terms(stop_words)).alias("place", "term")
    )
    return occurrences.groupBy("month_start").agg(
        count_if(coalesce("place", lit(0)) == 0).alias("n_articles"),
        count("term").alias("n_terms"),
        hll_sketch_agg("term", _HLL_PRECISION).alias("sketch"),
    )


def _build_summary_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("n_articles"), lit(0)).alias("n_articles"),
        coalesce(F.sum("n_terms"), lit(0)).alias("n_terms"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
    ]


def estimate_period_size(summaries: DataFrame, period: Period) -> DataFrame:
    """Return a single-row size estimate for a trend run over the months that start within ``period``."""
    return summaries.filter(period.holds("month_start")).agg(
        *_build_summary_aggregates()
    )


def rollup_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up the summaries into monthly, yearly and overall totals."""
    rollup = summaries.withColumn("year_start", trunc("month_start", "year")).rollup(
        "year_start", "month_start"
    )
    period_kind = when(col("month_start").isNotNull(), "month").when(
        col("year_start").isNotNull(), "year"
    )
    return rollup.agg(*_build_summary_aggregates()).select(
        period_kind.otherwise("all").alias("period_kind"),
        coalesce("month_start", "year_start").alias("period_start"),
        "n_articles",
        "n_terms",
        "n_distinct",
    )


def find_frequent_terms(
    articles: DataFrame,
    stop_words: Collection[str],
    min_share: float = 0.002,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each month's terms with relative frequency above ``min_share``, and none below ``min_share - tolerance``.

    The sketch is sized to keep its error under half the tolerance, and the cutoff is the midpoint of the two bounds.
    """
    n_reported = math.ceil(1 / (min_share - tolerance))
    n_tracked = max(n_reported, math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance))
    occurrences = add_month_start(articles).select(
        "month_start", explode(terms(stop_words)).alias("term")
    )
    monthly_top_terms = occurrences.groupBy("month_start").agg(
        count("*").alias("n_terms"),
        expr(f"approx_top_k(term, {n_reported}, {n_tracked})").alias("leaders"),
    )
    estimates = monthly_top_terms.select(
        "month_start", inline("leaders").alias("term", "est_count"), "n_terms"
    )
    return estimates.filter(
        col("est_count") > (min_share - tolerance / 2) * col("n_terms")
    )


def compute_body_length_quantiles(feed: DataFrame) -> DataFrame:
    """Compute cleaned body length quantiles per feed section, and count the bodies the extract would truncate."""
    lengths = feed.filter(survives_cleaning("body_text")).select(
        col("section_name").alias("section"),
        length(clean_body("body_text")).alias("chars"),
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "chars", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return lengths.groupBy("section").agg(
        count("*").alias("n_rows"),
        F.max("chars").alias("max_chars"),
        count_if(col("chars") > MAX_BODY_CHARS).alias("n_over_cap"),
        *(get(quantiles, i).alias(name) for i, name in enumerate(percentiles)),
    )
