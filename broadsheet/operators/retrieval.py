"""Score matches with BM25 and return the top articles for each search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from broadsheet.functions.scores import bm25_idf, bm25_saturation, round_score
from broadsheet.functions.tokens import filter_words, tokens
from broadsheet.operators.index import (
    IndexOpener,
    SearchIndex,
    index_articles,
    narrowed_to,
)
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.ranking import get_group_limit_threshold, top_n_per_group
from broadsheet.operators.searches import SearchBatch
from broadsheet.options import DEFAULT_SIZES, require_positive_int
from broadsheet.runtime import materialize
from broadsheet.schemas import DISPLAY_COLUMNS

# Broadcast the hits when joining article details if their row count is guaranteed not to exceed this.
MAX_BROADCAST_HITS = 200_000


def _weight_query_terms(index: SearchIndex, searches: SearchBatch) -> DataFrame:
    """Return the query terms, each with an upper bound (``ceiling``) on its score contribution."""
    upper_bound = col("boost") * bm25_idf(index.n_docs, coalesce("df", lit(0)))
    doc_freqs = index.term_stats.select("term", "df")
    return (
        searches.terms.drop("words")
        .join(doc_freqs, "term", "left")
        .withColumn("ceiling", upper_bound)
    )


def _score_terms(
    index: SearchIndex, searches: SearchBatch, terms: DataFrame
) -> DataFrame:
    score = col("ceiling") * bm25_saturation(col("tf"), col("dl"), index.avgdl)
    return searches.pair(index.postings, terms).select(
        searches.key, "id", "published_date", "term", score.alias("part")
    )


def _sum_term_scores(
    term_scores: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    return term_scores.groupBy(key, "id", "published_date").agg(
        F.sum("part").alias("score"), *extra_aggs
    )


def scores(index: SearchIndex, searches: SearchBatch) -> DataFrame:
    """Compute the BM25 ``score`` of every article in a search's date range that contains a query term."""
    return _sum_term_scores(
        _score_terms(index, searches, _weight_query_terms(index, searches)),
        searches.key,
    )


def explain_scores(index: SearchIndex, searches: SearchBatch) -> DataFrame:
    """Return BM25 scores along with the matched terms that contributed to each."""
    term_scores = _score_terms(index, searches, _weight_query_terms(index, searches))
    return _sum_term_scores(
        term_scores, searches.key, sort_array(collect_list("term")).alias("words")
    ).select(
        searches.key,
        "id",
        array_join("words", " ").alias("matched_words"),
        size("words").alias("n_matched"),
        "score",
    )


def get_top_hits(scored: DataFrame, keys: Sequence[str], n_articles: int) -> DataFrame:
    """Return the top ``n_articles`` hits per search, ranked in ``hit_rank`` by descending score and then by id."""
    return top_n_per_group(
        scored, keys, [round_score("score").desc(), "id"], n_articles, "hit_rank"
    )


def add_article_details(
    hits: DataFrame, articles: DataFrame, searches: SearchBatch, n_articles: int
) -> DataFrame:
    """Join the display columns to each hit. Runs after the top-N limit and never reads article bodies."""
    hits = hits.drop("published_date")
    can_broadcast = (
        searches.is_small and searches.n_terms * n_articles <= MAX_BROADCAST_HITS
    )
    details = articles.filter(searches.in_span).select("id", *DISPLAY_COLUMNS)
    enriched = details.join(broadcast(hits) if can_broadcast else hits, "id")
    return enriched.select(searches.key, "hit_rank", "id", "score", *DISPLAY_COLUMNS)


def related_articles(
    articles: DataFrame,
    topics: DataFrame,
    n_articles: int = DEFAULT_SIZES.n_articles,
    end_inclusive: bool = True,
    open_index: IndexOpener | None = None,
) -> DataFrame:
    """Return the most relevant articles for each topic within its date range."""
    require_positive_int("n_articles", n_articles)
    searches = SearchBatch.of_topics(topics, end_inclusive)
    hits = get_top_hits(
        scores(_open_or_build_index(searches, articles, open_index), searches),
        ["topic_id"],
        n_articles,
    )
    return add_article_details(hits, articles, searches, n_articles)


def search_keywords(
    articles: DataFrame, requests: DataFrame, open_index: IndexOpener | None = None
) -> DataFrame:
    """Return the top ``max_rows`` articles and the total hit count for each free-text request."""
    searches = SearchBatch.of_texts(requests)
    scored = scores(_open_or_build_index(searches, articles, open_index), searches)
    limits, max_limit = _resolve_row_limits(requests)
    hit_counts = scored.groupBy("search_id").agg(count("*").alias("n_hits"))
    hits = _apply_row_limits(
        scored, [round_score("score").desc(), "id"], limits, max_limit
    )
    enriched = add_article_details(hits, articles, searches, max_limit).join(
        hit_counts, "search_id"
    )
    return enriched.select(
        "search_id", "n_hits", "hit_rank", "id", "score", *DISPLAY_COLUMNS
    )


def search_phrases(
    articles: DataFrame, requests: DataFrame, context_size: int = 3
) -> DataFrame:
    """Rank articles by exact phrase frequency for each request, with a snippet around the first occurrence."""
    searches = SearchBatch.of_phrases(requests)
    body = col("tokens")
    phrase = col("words")
    positions = col("starts")
    tokenised = articles.select(
        "id", "published_date", tokens().alias("tokens")
    ).withColumn("line", _join_with_padding(body))
    postings = tokenised.withColumn(
        "term", explode(array_distinct(filter_words(body, searches.vocabulary)))
    )
    matches = searches.pair(postings).filter(
        col("line").contains(_join_with_padding(phrase))
    )

    def get_match_position(token: Column, offset: Column) -> Column:
        return when(
            (token == get(phrase, 0))
            & (F.slice(body, offset + 1, size(phrase)) == phrase),
            offset + 1,
        )

    with_positions = matches.withColumn(
        "starts", array_compact(transform(body, get_match_position))
    )
    first_pos = get(positions, 0)
    snippet_start = greatest(first_pos - context_size, lit(1))
    snippet = array_join(
        F.slice(
            body, snippet_start, first_pos + size(phrase) + context_size - snippet_start
        ),
        " ",
    )
    hits = with_positions.select(
        "search_id",
        "id",
        size(positions).alias("n_occurrences"),
        first_pos.alias("first_position"),
        snippet.alias("snippet"),
    )
    limits, max_limit = _resolve_row_limits(requests)
    ranked = _apply_row_limits(hits, [desc("n_occurrences"), "id"], limits, max_limit)
    return ranked.select("search_id", "hit_rank", *hits.columns[1:])


def get_approximate_top_hits(
    index: SearchIndex,
    searches: SearchBatch,
    n_articles: int,
    slack: float = 0.9,
    common_doc_ratio: float = 0.1,
) -> DataFrame:
    """Return approximate top hits whose true score at every rank is at least ``slack`` times the best possible.

    Scoring only the rare query terms gives a lower bound on the Nth best score. Common terms whose upper bounds
    sum to less than that cannot put an article in the top N on their own (MaxScore; Turtle and Flood, 1995), so
    they are scored only for candidates that match other terms and can still reach the top N.
    """
    key = searches.key
    terms = materialize(_weight_query_terms(index, searches))
    is_common = coalesce("df", lit(0)) > common_doc_ratio * index.n_docs
    initial_hits = get_top_hits(
        _sum_term_scores(_score_terms(index, searches, terms.filter(~is_common)), key),
        [key],
        n_articles,
    )
    lower_bounds = initial_hits.filter(col("hit_rank") == n_articles).select(
        key, col("score").alias("floor")
    )

    cumulative_window = (
        Window.partitionBy(key)
        .orderBy("ceiling", "term")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_optional = is_common & (
        slack * F.sum("ceiling").over(cumulative_window) < col("floor")
    )
    terms = materialize(
        terms.join(lower_bounds, key, "left")
        .fillna({"floor": 0.0})
        .withColumn("is_optional", is_optional)
    )
    max_optional_score = F.sum(when(col("is_optional"), col("ceiling")).otherwise(0.0))
    thresholds = terms.groupBy(key).agg(
        (F.max("floor") - max_optional_score - 1e-6).alias("bar")
    )

    essential_scores = _sum_term_scores(
        _score_terms(index, searches, terms.filter(~col("is_optional"))), key
    )
    candidates = lookup_join(
        essential_scores, thresholds, [key], small=searches.is_small
    ).filter(col("score") >= col("bar"))
    candidates = materialize(
        candidates.select(key, "id", "published_date", col("score").alias("part"))
    )
    optional_scores = _score_terms(
        narrowed_to(index, candidates), searches, terms.filter("is_optional")
    ).drop("term")
    additional_scores = optional_scores.join(candidates.select(key, "id"), [key, "id"])
    return get_top_hits(
        _sum_term_scores(candidates.unionByName(additional_scores), key),
        [key],
        n_articles,
    )


def _join_with_padding(words: Column) -> Column:
    """Concatenate words with a space on both sides of each, so substring matches respect word boundaries."""
    return concat_ws(" ", lit(""), words, lit(""))


def _open_or_build_index(
    searches: SearchBatch, articles: DataFrame, open_index: IndexOpener | None
) -> SearchIndex:
    return (
        open_index(searches.vocabulary)
        if open_index
        else index_articles(articles, searches.vocabulary)
    )


def _resolve_row_limits(requests: DataFrame) -> tuple[DataFrame, int]:
    """Return each request's ``max_rows`` with the default applied, and the maximum across all requests."""
    limits = requests.select(
        "search_id",
        coalesce("max_rows", lit(DEFAULT_SIZES.n_articles)).alias("max_rows"),
    )
    return limits, max(limits.agg(F.max("max_rows")).first()[0] or 1, 1)


def _apply_row_limits(
    hits: DataFrame, order_by: list, limits: DataFrame, max_limit: int
) -> DataFrame:
    """Keep each request's top ``max_rows`` hits. Only requests above the group limit threshold need a full sort."""
    threshold = get_group_limit_threshold(hits)
    with_limits = hits.join(limits, "search_id")
    if max_limit <= threshold:
        ranked = top_n_per_group(
            hits, ["search_id"], order_by, max_limit, "hit_rank"
        ).join(limits, "search_id")
    else:
        has_small_limit = col("max_rows") <= threshold
        ranked = top_n_per_group(
            with_limits.filter(has_small_limit),
            ["search_id"],
            order_by,
            threshold,
            "hit_rank",
        )
        ranked = ranked.unionByName(
            top_n_per_group(
                with_limits.filter(~has_small_limit),
                ["search_id"],
                order_by,
                max_limit,
                "hit_rank",
            )
        )
    return ranked.filter(col("hit_rank") <= col("max_rows")).drop("max_rows")
