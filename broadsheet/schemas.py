"""Schemas for the feed, articles, loads and topics with date ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# The publisher's CSV columns, mapped by position.
FEED_COLUMNS = (
    "row_no",
    "api_url",
    "body_text",
    "id",
    "is_hosted",
    "pillar_id",
    "pillar_name",
    "section_id",
    "section_name",
    "content_type",
    "web_publication_date",
    "web_title",
    "web_url",
    "filtered_body_text",
)
FEED_TEXT_SCHEMA = ", ".join(f"{name} string" for name in FEED_COLUMNS)

CONTENT_COLUMNS = ("published_date", "title", "body_text", "url", "section")
ARTICLE_COLUMNS = ("id", *CONTENT_COLUMNS)
ARTICLE_SCHEMA = "id string, published_date date, title string, body_text string, url string, section string"

# Article columns shown in reports.
DISPLAY_COLUMNS = ("title", "published_date", "url", "section")

# Ingestion metadata identifying a row's load batch and individual delivery.
DELIVERY_COLUMNS = ("batch_id", "row_id")
LOAD_SCHEMA = (
    f"row_id bigint, batch_id bigint, loaded_at timestamp_ntz, {ARTICLE_SCHEMA}"
)

TOPIC_CONTENT_COLUMNS = ("start_date", "end_date", "words", "weights")
TOPIC_SCHEMA = "topic_id bigint, start_date date, end_date date, words array<string>, weights array<double>"

SEARCH_REQUEST_SCHEMA = (
    "search_id bigint, query_text string, start_date date, end_date date, max_rows int"
)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
