"""Reports on topics with date ranges, whether editor-defined or model-generated."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    desc,
    explode,
    inline,
    lag,
    lit,
    log,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from broadsheet.functions.dates import week_start
from broadsheet.functions.scores import cross_ratio, idf, npmi, round_score, weight_text
from broadsheet.functions.tokens import terms, tokens, remove_stop_words
from broadsheet.kernels import mixtures
from broadsheet.operators.articles import filter_dated, filter_has_body
from broadsheet.operators.index import count_body_terms, index_articles, build_postings
from broadsheet.operators.joins import join_day_ranges, lookup_join
from broadsheet.operators.ranking import top_n_per_group
from broadsheet.operators.retrieval import scores
from broadsheet.operators.searches import (
    SearchBatch,
    build_topic_ranges,
    weighted_words,
)
from broadsheet.operators.vocabulary import (
    MIN_DOC_FREQ,
    document_frequencies,
    is_article_total,
    with_article_totals,
)
from broadsheet.runtime import materialize

_DATE_RANGE_COLUMNS = ["first_day", "last_day"]


def rank_topic_words(topics: DataFrame) -> DataFrame:
    """Rank each topic's words by descending weight, then list position, and format the weights for reports."""
    sortable_words = transform(
        weighted_words(),
        lambda pair, position: struct(
            (-pair["weight"]).alias("order"), position, pair.alias("pair")
        ),
    )
    ranked = topics.select(
        "topic_id",
        posexplode(sort_array(sortable_words)["pair"]).alias("place", "pair"),
    )
    return ranked.select(
        "topic_id",
        (col("place") + 1).alias("word_rank"),
        "pair.word",
        "pair.weight",
        weight_text(col("pair.weight")).alias("weight_text"),
    )


def assign_best_topics(articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Label every dated article with its highest-scoring topic, if any, and the number of topics it matches."""
    searches = SearchBatch.of_topics(topics)
    scored = scores(index_articles(articles, searches.vocabulary), searches)
    best_topic = F.min(
        struct((-round_score("score")).alias("order"), "topic_id", "score")
    )
    labels = scored.groupBy("id").agg(
        best_topic.alias("best"), count("*").cast("int").alias("n_topics")
    )
    labelled = filter_dated(articles).select("id").join(labels, "id", "left")
    return labelled.select(
        "id",
        "best.topic_id",
        "best.score",
        coalesce("n_topics", lit(0)).alias("n_topics"),
    )


def compute_weekly_shares(articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute each topic's share of every week's articles, ignoring the topic's own date range."""
    weekly_articles = filter_dated(articles).withColumn("week_start", week_start())
    mentions = SearchBatch.of_topics(topics).matches(
        weekly_articles, ["week_start"], any_day=True
    )
    mention_counts = mentions.groupBy("topic_id", "week_start").agg(
        count("*").alias("n_mentioning")
    )
    # One entry per week, so the number of weeks bounds this list and the window partitions below.
    weekly_totals = (
        weekly_articles.groupBy("week_start")
        .agg(count("*").alias("n_articles"))
        .agg(collect_list(struct("*")))
    )
    topic_weeks = topics.select(
        "topic_id", weekly_totals.scalar().alias("weeks")
    ).select("topic_id", inline("weeks"))
    counts = topic_weeks.join(
        mention_counts, ["topic_id", "week_start"], "left"
    ).fillna({"n_mentioning": 0})

    week_window = Window.partitionBy("topic_id").orderBy("week_start")
    peak_window = Window.partitionBy("topic_id").orderBy(
        desc("n_mentioning"), "week_start"
    )
    share = col("n_mentioning") / col("n_articles")
    is_consecutive = lag("week_start").over(week_window) == date_sub("week_start", 7)
    return counts.withColumns(
        {
            "share": share,
            "previous_share": when(is_consecutive, lag(share).over(week_window)),
            "is_peak": (row_number().over(peak_window) == 1)
            & (col("n_mentioning") > 0),
        }
    )


def _count_articles_in_ranges(
    articles: DataFrame, ranges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_articles`` for each topic's date range by summing daily counts."""
    daily_counts = articles.groupBy("published_date", *by).count()
    counts_in_range = join_day_ranges(
        daily_counts, ranges.select("topic_id", *_DATE_RANGE_COLUMNS)
    )
    return counts_in_range.groupBy("topic_id", *by).agg(
        F.sum("count").alias("n_articles")
    )


def compute_section_mix(articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute each section's share of a topic's matches, and the lift over its share of articles in the date range."""
    matches = SearchBatch.of_topics(topics).matches(articles, ["section"])
    counts = (
        matches.select("topic_id", "section", lit(1).alias("n_matching"))
        .unionByName(
            _count_articles_in_ranges(
                articles, build_topic_ranges(topics), ["section"]
            ),
            allowMissingColumns=True,
        )
        .groupBy("topic_id", "section")
        .agg(
            F.sum("n_matching").alias("n_matching"),
            F.sum("n_articles").alias("n_articles"),
        )
    )
    counts = materialize(counts)
    totals = counts.groupBy("topic_id").agg(
        F.sum("n_matching").alias("matching"), F.sum("n_articles").alias("all")
    )
    share = col("n_matching") / col("matching")
    lift = share / (col("n_articles") / col("all"))
    matched_sections = counts.filter(col("n_matching") > 0).join(totals, "topic_id")
    return matched_sections.select(
        "topic_id", "section", "n_matching", share.alias("share"), lift.alias("lift")
    )


def _count_co_occurrences(
    itemsets: DataFrame, by: Sequence[str], items_col: str
) -> DataFrame:
    """For co-occurring ``a`` < ``b``, count the sorted arrays with both (``n_shared``) and each (``n_a``, ``n_b``).

    Identical arrays are grouped first, so pairs are generated once per distinct array rather than once per article.
    """
    exploded_items = (
        itemsets.groupBy(*by, items_col)
        .count()
        .select("*", posexplode(items_col).alias("place", "a"))
    )
    pairs = exploded_items.withColumn(
        "b", explode(F.slice(items_col, col("place") + 1, size(items_col)))
    )
    pair_counts = materialize(
        pairs.groupBy(*by, "a", "b").agg(F.sum("count").alias("n_shared"))
    )
    item_counts = pair_counts.filter(col("a") == col("b"))
    result = pair_counts.filter(col("a") != col("b"))
    for side in ("a", "b"):
        result = result.join(
            item_counts.select(*by, side, col("n_shared").alias(f"n_{side}")),
            [*by, side],
        )
    return result


def coherence(articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Compute the mean NPMI of each topic's word pairs within its period; pairs that never co-occur score -1."""
    ranges = build_topic_ranges(topics, end_inclusive=False)
    article_counts = _count_articles_in_ranges(filter_has_body(articles), ranges)
    matches = SearchBatch.of_topics(topics, end_inclusive=False).matches(articles)
    pair_counts = _count_co_occurrences(matches, ["topic_id"], "matched_words")
    topic_stats = ranges.select("topic_id", size("words").alias("n_words")).join(
        article_counts, "topic_id", "left"
    )
    pair_npmi = npmi(col("n_shared"), col("n_a"), col("n_b"), col("n_articles"))
    npmi_sums = (
        topic_stats.fillna({"n_articles": 0})
        .join(pair_counts, "topic_id", "left")
        .groupBy("topic_id", "n_articles", "n_words")
        .agg(
            count("n_shared").cast("int").alias("n_pairs_seen"),
            coalesce(F.sum(pair_npmi), lit(0.0)).alias("seen"),
        )
    )
    n_pairs = col("n_words") / 2 * (col("n_words") - 1)
    mean_npmi = try_divide(col("seen") - (n_pairs - col("n_pairs_seen")), n_pairs)
    return npmi_sums.withColumn(
        "coherence", when(col("n_articles") > 0, mean_npmi)
    ).drop("seen")


def overlaps(articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the topic pairs that share matching articles, with the Jaccard similarity of their matches."""
    matches = SearchBatch.of_topics(topics).matches(articles, ["id"])
    topic_sets = matches.groupBy("id").agg(
        sort_array(collect_list("topic_id")).alias("topic_ids")
    )
    jaccard = col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))
    return _count_co_occurrences(topic_sets, [], "topic_ids").select(
        col("a").alias("topic_a"),
        col("b").alias("topic_b"),
        "n_a",
        "n_b",
        "n_shared",
        jaccard.alias("jaccard"),
    )


def _count_terms_in_matches(
    articles: DataFrame, searches: SearchBatch, stop_words: Collection[str]
) -> DataFrame:
    """Compute each term's document frequency within each topic's matching articles."""
    tokenized = articles.withColumn("distinct_words", array_distinct(tokens()))
    matches = searches.matches(
        tokenized, ["distinct_words"], words=col("distinct_words")
    )
    return document_frequencies(
        matches, remove_stop_words(col("distinct_words"), stop_words), ["topic_id"]
    )


def suggest_topic_words(
    articles: DataFrame, topics: DataFrame, stop_words: Collection[str], n_words: int
) -> DataFrame:
    """Suggest the terms most over-represented in a topic's matches, relative to all articles in its date range."""
    searches = SearchBatch.of_topics(topics)
    ranges = build_topic_ranges(topics)
    meets_min_freq = col("doc_freq") >= MIN_DOC_FREQ
    match_freqs = materialize(
        _count_terms_in_matches(articles, searches, stop_words).filter(meets_min_freq)
    )
    daily_freqs = document_frequencies(
        filter_dated(articles), terms(stop_words), ["published_date"]
    )
    range_freqs = join_day_ranges(
        daily_freqs, ranges.select(*_DATE_RANGE_COLUMNS).distinct()
    ).groupBy(*_DATE_RANGE_COLUMNS, "term")
    range_freqs = materialize(
        range_freqs.agg(F.sum("doc_freq").alias("doc_freq")).filter(meets_min_freq)
    )

    match_totals = match_freqs.filter(is_article_total()).select(
        "topic_id", col("doc_freq").alias("n_matches")
    )
    range_totals = range_freqs.filter(is_article_total()).select(
        *_DATE_RANGE_COLUMNS, col("doc_freq").alias("n_articles")
    )
    topic_totals = ranges.join(match_totals, "topic_id").join(
        range_totals, _DATE_RANGE_COLUMNS
    )
    candidates = match_freqs.filter(~is_article_total()).withColumnRenamed(
        "doc_freq", "n_matching"
    )
    candidates = lookup_join(
        candidates, topic_totals, ["topic_id"], small=searches.is_small
    ).join(range_freqs, [*_DATE_RANGE_COLUMNS, "term"])
    lift = cross_ratio(
        col("n_matching"), col("n_articles"), col("doc_freq"), col("n_matches")
    )
    scored = candidates.filter((lift > 1) & ~array_contains("words", col("term")))
    scored = scored.select(
        "topic_id", "term", "n_matching", (col("n_matching") * log(lift)).alias("score")
    )
    top_terms = top_n_per_group(
        scored,
        ["topic_id"],
        [round_score("score").desc(), "term"],
        n_words,
        "word_rank",
    )
    return top_terms.select("topic_id", "word_rank", "term", "n_matching", "score")


def find_topic_successors(
    articles: DataFrame, topics: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Link each topic to the closest one starting on its end date, by cosine similarity of their matches' terms."""
    searches = SearchBatch.of_topics(topics)
    corpus_freqs = with_article_totals(
        materialize(
            document_frequencies(
                filter_has_body(filter_dated(articles)), terms(stop_words)
            )
        )
    )
    idf_weights = corpus_freqs.select(
        "term", idf(col("n_docs"), col("doc_freq")).alias("idf")
    ).filter(col("idf") > 0)
    weighted = _count_terms_in_matches(articles, searches, stop_words).join(
        idf_weights, "term"
    )
    topic_vectors = materialize(
        weighted.select(
            "topic_id", "term", (col("doc_freq") * col("idf")).alias("value")
        )
    )

    norms = topic_vectors.groupBy("topic_id").agg(
        sqrt(F.sum(col("value") ** 2)).alias("norm")
    )
    topics_with_norms = topics.select("topic_id", "start_date", "end_date").join(
        norms, "topic_id"
    )
    unit_vectors = lookup_join(
        topic_vectors, topics_with_norms, ["topic_id"], small=searches.is_small
    )
    unit_vectors = unit_vectors.withColumn("unit", col("value") / col("norm"))
    predecessors = unit_vectors.select(
        "topic_id", "term", "unit", col("end_date").alias("boundary")
    )
    successors = unit_vectors.select(
        col("topic_id").alias("successor_id"),
        "term",
        col("unit").alias("next_unit"),
        col("start_date").alias("boundary"),
    )
    similarities = (
        predecessors.join(successors.hint("merge"), ["boundary", "term"])
        .filter(col("topic_id") != col("successor_id"))
        .groupBy("topic_id", "successor_id")
        .agg(F.sum(col("unit") * col("next_unit")).alias("similarity"))
    )
    best_successors = top_n_per_group(
        similarities,
        ["topic_id"],
        [round_score("similarity").desc(), "successor_id"],
        1,
        "_rank",
    )
    return topics.select("topic_id").join(
        best_successors.drop("_rank"), "topic_id", "left"
    )


def estimate_topic_shares(
    articles: DataFrame, topics: DataFrame, iterations: int = 20
) -> DataFrame:
    """Estimate each article's mixture of the topics active on its date, by expectation maximisation on word weights."""
    searches = SearchBatch.of_weighted_topics(topics)
    term_matches = searches.pair(
        build_postings(count_body_terms(articles, searches.vocabulary))
    )
    entries = sort_array(collect_list(struct("topic_id", "term", "tf", "boost"))).alias(
        "entries"
    )
    per_article = term_matches.groupBy("id").agg(entries)
    return per_article.mapInArrow(
        mixtures.make_topic_share_mapper(iterations),
        "id string, topic_id bigint, share double",
    )
