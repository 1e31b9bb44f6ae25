"""Term and phrase reports: tokenisation losses, top terms, rising terms and burst detection."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lit,
    log,
    posexplode,
    row_number,
    substring_index,
    try_divide,
    unix_date,
    when,
)

from broadsheet.functions.scores import cross_ratio, round_score
from broadsheet.functions.tokens import (
    build_bigrams,
    pieces,
    build_isin_sql,
    terms,
    tokens,
    remove_stop_words,
)
from broadsheet.operators.articles import add_month_start, filter_dated, filter_has_body
from broadsheet.operators.joins import fits_broadcast, lookup_join
from broadsheet.operators.ranking import top_n_per_group
from broadsheet.operators.vocabulary import (
    MIN_DOC_FREQ,
    Vocabulary,
    document_frequencies,
    is_article_total,
    term_statistics,
    with_article_totals,
)
from broadsheet.runtime import materialize

# Number of frequent words used in the trial pass per requested phrase. Affects only the cost, never the result.
TRIAL_WORDS_PER_PHRASE = 20
# Scores are ranked after rounding, so a slightly lower score can still tie.
_TIE_MARGIN = 0.001


def tokenize_bodies(articles: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Tokenise each body into ``words``, and add ``filtered_words`` with the stop words removed."""
    tokenized = articles.withColumn("words", tokens())
    return tokenized.withColumn(
        "filtered_words", remove_stop_words(col("words"), stop_words)
    )


def count_token_losses(articles: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Count, per month, the articles with no usable terms and the tokens lost to tokenising and stop word removal."""
    token_counts = tokenize_bodies(add_month_start(articles), stop_words).select(
        "month_start",
        array_size("words").alias("n_tokens"),
        array_size("filtered_words").alias("n_terms"),
        array_size(pieces()).alias("n_pieces"),
    )
    n_tokens = col("n_tokens")
    monthly_counts = token_counts.groupBy("month_start").agg(
        F.count("*").alias("n_articles"),
        count_if(n_tokens.isNull()).alias("n_null_lists"),
        count_if(col("n_terms") == 0).alias("n_without_terms"),
        F.sum(n_tokens).alias("n_tokens"),
        F.sum("n_terms").alias("n_terms"),
        F.sum(when(n_tokens > 0, col("n_pieces") - n_tokens)).alias("n_empty_tokens"),
    )
    return monthly_counts.fillna(0)


def find_missed_stop_words(
    articles: DataFrame,
    stop_words: Collection[str],
    house_stop_words: Collection[str],
    min_share: float = 0.2,
) -> DataFrame:
    """Find stop word candidates: contractions that lost their apostrophe in cleaning, and very common terms."""
    doc_freqs = with_article_totals(
        materialize(document_frequencies(filter_has_body(articles), terms(stop_words)))
    )
    contractions = {word.lower().replace("'", "") for word in stop_words}
    share = col("doc_freq") / col("n_docs")
    reason = when(expr(build_isin_sql("term", contractions)), "contraction").when(
        (col("doc_freq") >= MIN_DOC_FREQ) & (share >= min_share), "common"
    )
    in_house_list = expr(
        build_isin_sql("term", {word.lower() for word in house_stop_words})
    )
    return doc_freqs.select(
        "term",
        reason.alias("reason"),
        "doc_freq",
        share.alias("doc_share"),
        in_house_list.alias("in_house_list"),
    ).dropna(subset="reason")


def top_terms_by_month(
    articles: DataFrame, stop_words: Collection[str], n_words: int
) -> DataFrame:
    """Return each month's top terms by share of its total TF-IDF, treating the month as a single topic."""
    vocabulary = Vocabulary.of_articles(
        add_month_start(articles), stop_words, ["month_start"]
    )
    tfidf_sum = col("term_count") * col("idf")
    weight = try_divide(
        tfidf_sum, F.sum(tfidf_sum).over(Window.partitionBy("month_start"))
    )
    weighted = vocabulary.terms.filter(tfidf_sum > 0).withColumn("weight", weight)
    top_terms = top_n_per_group(
        weighted,
        ["month_start"],
        [round_score("weight", 9).desc(), "term"],
        n_words,
        "word_rank",
    )
    return top_terms.select("month_start", "word_rank", "term", "weight")


def top_terms_by_section(
    articles: DataFrame, stop_words: Collection[str], n_words: int
) -> DataFrame:
    """Return each section's top terms by summed TF-IDF, using one vocabulary built from all sections."""
    section_stats = materialize(
        term_statistics(articles, terms(stop_words), ["section"])
    )
    corpus_stats = section_stats.groupBy("term").agg(
        F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq")
    )
    vocabulary = Vocabulary.of_statistics(corpus_stats)
    idf_weights = vocabulary.terms.filter(col("idf") > 0).select("term", "idf")
    weighted = lookup_join(
        section_stats, idf_weights, ["term"], small=vocabulary.is_small
    )
    weighted = weighted.withColumn("tfidf_sum", col("term_count") * col("idf"))
    top_terms = top_n_per_group(
        weighted,
        ["section"],
        [round_score("tfidf_sum").desc(), "term"],
        n_words,
        "word_rank",
    )
    return top_terms.select(
        "section", "word_rank", "term", "tfidf_sum", col("doc_freq").alias("n_articles")
    )


def find_rising_terms(
    articles: DataFrame, stop_words: Collection[str], n_words: int
) -> DataFrame:
    """Return, per month, the terms whose smoothed share of articles grew most since the previous calendar month."""
    monthly_freqs = document_frequencies(
        filter_has_body(add_month_start(articles)), terms(stop_words), ["month_start"]
    )
    term_window = Window.partitionBy("term").orderBy("month_start")
    is_consecutive = lag("month_start").over(term_window) == add_months(
        "month_start", -1
    )
    with_previous = monthly_freqs.withColumn(
        "previous_doc_freq",
        when(is_consecutive, lag("doc_freq").over(term_window)).otherwise(0),
    )
    current_freq = col("doc_freq")
    previous_freq = col("previous_doc_freq")
    with_previous = materialize(with_previous.filter(current_freq >= MIN_DOC_FREQ))

    totals = with_previous.filter(is_article_total() & (previous_freq > 0))
    totals = totals.select(
        "month_start", current_freq.alias("size"), previous_freq.alias("previous_size")
    )
    growth = cross_ratio(
        current_freq + 1, col("previous_size") + 1, previous_freq + 1, col("size") + 1
    )
    scored = lookup_join(
        with_previous.filter(~is_article_total()), totals, ["month_start"]
    ).withColumn("growth", growth)
    sort_order = [desc("growth"), desc("doc_freq"), "term"]
    top_terms = top_n_per_group(
        scored.filter(col("growth") > 1),
        ["month_start"],
        sort_order,
        n_words,
        "word_rank",
    )
    return top_terms.select(
        "month_start", "word_rank", "term", "doc_freq", "previous_doc_freq", "growth"
    )


def detect_bursts(
    articles: DataFrame,
    stop_words: Collection[str],
    baseline_days: int = 28,
    min_ratio: float = 3.0,
) -> DataFrame:
    """Find runs of consecutive days on which a term's share is at least ``min_ratio`` times its trailing baseline.

    Counts are aggregated to one row per term and day first, so the number of days bounds every window partition.
    """
    daily_freqs = document_frequencies(
        filter_has_body(filter_dated(articles)), terms(stop_words), ["published_date"]
    )
    daily_freqs = daily_freqs.withColumn("day_no", unix_date("published_date"))
    term_window = Window.partitionBy("term").orderBy("day_no")
    baseline = coalesce(
        F.sum("doc_freq").over(term_window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    current_freq = col("doc_freq")
    baseline_freq = col("baseline")
    with_baseline = materialize(
        daily_freqs.withColumn("baseline", baseline).filter(
            current_freq >= MIN_DOC_FREQ
        )
    )

    totals = with_baseline.filter(is_article_total()).select(
        "day_no", current_freq.alias("size"), baseline_freq.alias("baseline_size")
    )
    ratio = cross_ratio(
        current_freq, col("baseline_size") + 1, col("size"), baseline_freq + 1
    )
    scored = lookup_join(
        with_baseline.filter(~is_article_total()), totals, ["day_no"]
    ).withColumn("ratio", ratio)
    burst_days = scored.filter(col("ratio") >= min_ratio)
    runs = burst_days.withColumn(
        "run", col("day_no") - row_number().over(term_window)
    ).groupBy("term", "run")
    return runs.agg(
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
        F.sum("doc_freq").alias("n_articles"),
        F.max("ratio").alias("peak_ratio"),
    ).drop("run")


def key_phrases_by_month(
    articles: DataFrame, stop_words: Collection[str], n_phrases: int
) -> DataFrame:
    """Return each month's top bigrams, scored by occurrences times pointwise mutual information.

    Most bigrams are rare, and their counts take more space than the text. So words are counted first, a trial pass
    over the most frequent ones sets a score threshold, and only bigrams whose words can reach it are shuffled.
    This pruning never drops a top phrase.
    """
    # Extract the bigrams once and reuse them for all three counts.
    article_bigrams = add_month_start(articles).select(
        "month_start", build_bigrams(tokens(), stop_words).alias("body_text")
    )
    article_bigrams = materialize(article_bigrams)
    words = materialize(_compute_marginal_counts(article_bigrams))
    totals = materialize(
        words.groupBy("month_start").agg(F.sum("n_starting").alias("n_pairs"))
    )
    max_marginal = greatest("n_starting", "n_ending")
    words = words.filter(max_marginal >= MIN_DOC_FREQ)

    n_trial_words = TRIAL_WORDS_PER_PHRASE * n_phrases
    trial_words = top_n_per_group(
        words, ["month_start"], [max_marginal.desc(), "word"], n_trial_words, "_rank"
    ).drop("_rank")
    trial_phrases = _top_phrases(
        article_bigrams, materialize(trial_words), totals, n_phrases
    )
    thresholds = trial_phrases.filter(col("phrase_rank") == n_phrases).select(
        "month_start", "n_pairs", col("score").alias("bar")
    )

    # If a word starts (or ends) m of a month's T bigrams, none of them can score more than m * ln(T / m).
    marginals = (col("n_starting"), col("n_ending"))
    upper_bound = greatest(
        *(marginal * log(try_divide("n_pairs", marginal)) for marginal in marginals)
    )
    can_reach_threshold = col("bar").isNull() | (
        upper_bound >= col("bar") - _TIE_MARGIN
    )
    candidate_words = (
        lookup_join(words, materialize(thresholds), ["month_start"], "left")
        .filter(can_reach_threshold)
        .select(*words.columns)
    )
    top_phrases = _top_phrases(
        article_bigrams, materialize(candidate_words), totals, n_phrases
    )
    return top_phrases.select(
        "month_start", "phrase_rank", "phrase", "n_occurrences", "score"
    )


def _split_bigram() -> dict[str, Column]:
    return {
        "first": substring_index("term", " ", 1),
        "second": substring_index("term", " ", -1),
    }


def _compute_marginal_counts(article_bigrams: DataFrame) -> DataFrame:
    """Count, per month, the bigram occurrences that start with each ``word`` and those that end with it."""
    bigrams = article_bigrams.select("month_start", explode("body_text").alias("term"))
    bigram_words = bigrams.select(
        "month_start",
        posexplode(array(*_split_bigram().values())).alias("place", "word"),
    )
    is_first_word = col("place") == 0
    return bigram_words.groupBy("month_start", "word").agg(
        count_if(is_first_word).alias("n_starting"),
        count_if(~is_first_word).alias("n_ending"),
    )


def _top_phrases(
    article_bigrams: DataFrame, words: DataFrame, totals: DataFrame, n_phrases: int
) -> DataFrame:
    """Return each month's top bigrams among those made up entirely of that month's ``words``."""
    bigram_stats = term_statistics(article_bigrams, col("body_text"), ["month_start"])
    bigrams = bigram_stats.filter(~is_article_total())
    can_broadcast = fits_broadcast(words)
    if can_broadcast:
        # Spark pushes a broadcast semi-join below the aggregation, so other bigrams are dropped before the shuffle.
        word_filter = broadcast(words.select("month_start", "word"))
        for word in _split_bigram().values():
            bigrams = (
                bigrams.withColumn("word", word)
                .join(word_filter, ["month_start", "word"], "left_semi")
                .drop("word")
            )
    candidates = (
        materialize(bigrams)
        .filter(col("doc_freq") >= MIN_DOC_FREQ)
        .withColumns(_split_bigram())
    )
    for word_col, marginal_col in (("first", "n_starting"), ("second", "n_ending")):
        marginals = words.select(
            "month_start", col("word").alias(word_col), marginal_col
        )
        candidates = lookup_join(
            candidates,
            marginals,
            ["month_start", word_col],
            small=can_broadcast,
            demand=marginal_col,
        )

    count = col("term_count")
    score = count * log(
        cross_ratio(count, col("n_pairs"), col("n_starting"), col("n_ending"))
    )
    scored = lookup_join(candidates, totals, ["month_start"]).select(
        "month_start",
        "n_pairs",
        col("term").alias("phrase"),
        count.alias("n_occurrences"),
        score.alias("score"),
    )
    return top_n_per_group(
        scored,
        ["month_start"],
        [round_score("score").desc(), "phrase"],
        n_phrases,
        "phrase_rank",
    )
