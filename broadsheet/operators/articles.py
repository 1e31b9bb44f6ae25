"""Build article DataFrames from feed rows and stored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from broadsheet.functions.cleaning import (
    MAX_BODY_CHARS,
    clean_body,
    clean_title,
    cut_body,
    survives_cleaning,
)
from broadsheet.functions.dates import month_start, to_utc_date
from broadsheet.options import Period
from broadsheet.schemas import ARTICLE_COLUMNS, require_columns


def build_cleaned_columns(max_body_chars: int | None = MAX_BODY_CHARS) -> list[Column]:
    """Return the expressions that map a typed feed row to the six article columns."""
    return [
        col("id"),
        col("web_publication_date").alias("published_date"),
        clean_title("web_title").alias("title"),
        cut_body(clean_body("body_text"), max_body_chars).alias("body_text"),
        col("web_url").alias("url"),
        col("section_name").alias("section"),
    ]


def project_feed(
    feed: DataFrame, max_body_chars: int | None = MAX_BODY_CHARS
) -> DataFrame:
    """Convert every typed feed row to a cleaned article, without filtering."""
    return feed.select(*build_cleaned_columns(max_body_chars))


def feed_articles(
    feed: DataFrame,
    period: Period | None = None,
    max_body_chars: int | None = MAX_BODY_CHARS,
) -> DataFrame:
    """Return a typed feed's cleaned articles, optionally within ``period``. Drop rows with no body after cleaning."""
    articles = project_feed(feed.filter(survives_cleaning("body_text")), max_body_chars)
    return articles.filter(period.holds()) if period else articles


def decode_articles(stored_articles: DataFrame) -> DataFrame:
    """Validate that the article columns are present and convert ``published_date`` to a UTC date."""
    require_columns(stored_articles, ARTICLE_COLUMNS)
    source_type = stored_articles.schema["published_date"].dataType
    return stored_articles.withColumn(
        "published_date", to_utc_date(col("published_date"), source_type)
    )


def filter_dated(articles: DataFrame) -> DataFrame:
    return articles.filter(col("published_date").isNotNull())


def add_month_start(articles: DataFrame) -> DataFrame:
    """Drop undated articles and add ``month_start``, the first day of the publication month."""
    return filter_dated(articles).withColumn("month_start", month_start())


def filter_has_body(articles: DataFrame) -> DataFrame:
    """Keep articles with a non-null body. An empty body still counts as a document."""
    return articles.filter(col("body_text").isNotNull())
