"""Term queries: tokenization, vocabularies, TF-IDF and downstream text analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from broadsheet.operators import sketches, term_reports
from broadsheet.operators.sections import SectionClassifier
from broadsheet.operators.similarity import similar_articles
from broadsheet.operators.stories import cluster_stories
from broadsheet.operators.vocabulary import (
    Vocabulary,
    tfidf,
    top_keywords,
    diff_vocabularies,
    compute_delivery_tfidf,
)
from broadsheet.options import DEFAULT_SIZES, EXTRACT_PERIOD
from broadsheet.plans.features import (
    read_term_summaries,
    write_term_summaries,
    write_training_corpus,
)
from broadsheet.plans.views import TermCounts
from broadsheet.runtime import create_scratch_dir
from broadsheet.sources.tables import Tables


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated article's tokens before and after stop-word removal."""
    tables = Tables(spark, data_dir)
    return term_reports.tokenize_bodies(tables.dated_texts, tables.stop_words).select(
        "id", "words", "filtered_words"
    )


def token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of articles without terms and tokens dropped by tokenization and stop-word removal."""
    tables = Tables(spark, data_dir)
    return term_reports.count_token_losses(tables.texts, tables.stop_words)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the collection's vocabulary, with term ids, counts and inverse document frequencies."""
    tables = Tables(spark, data_dir)
    return Vocabulary.of_articles(tables.dated_texts, tables.stop_words).terms.drop(
        "n_docs"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and TF-IDF of each vocabulary term in each article published in 2018."""
    tables = Tables(spark, data_dir)
    return tfidf(tables.texts.filter(EXTRACT_PERIOD.holds()), tables.stop_words).drop(
        "term_id"
    )


def training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training corpus: articles with consecutive indices and sparse vectors."""
    tables = Tables(spark, data_dir)
    return write_training_corpus(
        tables.dated_texts, tables.stop_words, create_scratch_dir(spark, "corpus")
    )


def featurize_loaded_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for incoming articles using the collection's vocabulary, without refitting it."""
    tables = Tables(spark, data_dir)
    vocabulary = Vocabulary.of_articles(tables.dated_texts, tables.stop_words)
    return compute_delivery_tfidf(tables.deliveries, vocabulary, tables.stop_words)


def refresh_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the loads, refresh the stored term counts and return the added, removed and changed terms."""
    tables = Tables(spark, data_dir)
    collection = tables.articles_as_collection()
    term_counts = TermCounts(
        spark, create_scratch_dir(spark, "term-counts"), tables.stop_words
    )
    term_counts.refresh(collection)
    previous_stats = term_counts.statistics()
    collection.upsert(tables.loads)
    term_counts.refresh(collection)
    return diff_vocabularies(previous_stats, term_counts.statistics())


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven terms per article by TF-IDF."""
    tables = Tables(spark, data_dir)
    keywords = top_keywords(
        tfidf(tables.dated_texts, tables.stop_words, for_ranking=True),
        DEFAULT_SIZES.n_words,
    )
    return keywords.select("id", "word_rank", "term", "tfidf")


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate stop words missed by the English list, flagging those already in the house list."""
    tables = Tables(spark, data_dir)
    return term_reports.find_missed_stop_words(
        tables.dated_texts, tables.stop_words, tables.stop_lists.get("house", ())
    )


def monthly_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven terms per month by total TF-IDF."""
    tables = Tables(spark, data_dir)
    return term_reports.top_terms_by_month(
        tables.texts, tables.stop_words, DEFAULT_SIZES.n_words
    )


def section_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven terms per section by total TF-IDF, excluding words in any stop list."""
    tables = Tables(spark, data_dir)
    all_stop_words = set().union(*tables.stop_lists.values())
    return term_reports.top_terms_by_section(
        tables.dated_texts, all_stop_words, DEFAULT_SIZES.n_words
    )


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven terms per month by month-over-month growth in relative document frequency."""
    tables = Tables(spark, data_dir)
    return term_reports.find_rising_terms(
        tables.texts, tables.stop_words, DEFAULT_SIZES.n_words
    )


def term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days when a term is at least three times as frequent as in the prior four weeks."""
    tables = Tables(spark, data_dir)
    return term_reports.detect_bursts(tables.texts, tables.stop_words)


def monthly_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven highest-scoring bigrams per month."""
    tables = Tables(spark, data_dir)
    return term_reports.key_phrases_by_month(
        tables.texts, tables.stop_words, DEFAULT_SIZES.n_words
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts per month, per year and overall by merging stored monthly sketches."""
    tables = Tables(spark, data_dir)
    path = create_scratch_dir(spark, "summaries")
    write_term_summaries(tables.texts, tables.stop_words, path)
    return sketches.rollup_summaries(read_term_summaries(spark, path))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (over 0.2% of a month's term occurrences) without counting every term."""
    tables = Tables(spark, data_dir)
    return sketches.find_frequent_terms(tables.texts, tables.stop_words)


def approx_similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar articles from the same month for each article."""
    tables = Tables(spark, data_dir)
    return similar_articles(tables.texts, tables.stop_words)


def story_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster linked articles into stories and return each article with its story."""
    tables = Tables(spark, data_dir)
    return cluster_stories(tables.dated_texts, tables.stop_words)


def predict_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming article's section using a classifier trained on the collection's text."""
    tables = Tables(spark, data_dir)
    incoming_df = tables.deliveries.select(
        "row_id", col("section").alias("given_section"), "body_text"
    )
    return SectionClassifier.learn(tables.texts, tables.stop_words).predict(
        incoming_df, "row_id"
    )
