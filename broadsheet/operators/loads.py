"""Resolve the latest version of each loaded article, and report the changes made by each batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    struct,
    when,
)

from broadsheet.functions.dates import month_start
from broadsheet.functions.keys import digest, generate_surrogate_key
from broadsheet.operators.ranking import top_n_per_group
from broadsheet.schemas import CONTENT_COLUMNS

# Version precedence: latest batch, then latest publication date, then latest delivered row. Nulls sort lowest.
_VERSION_ORDER_COLUMNS = ("batch_id", "published_date", "row_id")


def version_sort_key() -> Column:
    """Return a sort key that is greatest for the latest version of an article."""
    return struct(*_VERSION_ORDER_COLUMNS)


def deduplicate_loads(loads: DataFrame) -> DataFrame:
    """Deduplicate redelivered rows by ``row_id``."""
    return loads.dropDuplicates(["row_id"])


def get_latest_versions(loads: DataFrame) -> DataFrame:
    """Return the latest row per id. Ties among rows without a ``row_id`` are broken by content, descending."""
    order_by = [
        desc(name)
        for name in (*_VERSION_ORDER_COLUMNS, "title", "body_text", "url", "section")
    ]
    return top_n_per_group(
        loads.filter(col("id").isNotNull()), ["id"], order_by, 1, "_rank"
    ).drop("_rank")


def article_key() -> Column:
    """Return the row's id, falling back to a surrogate key derived from its content."""
    return coalesce("id", generate_surrogate_key(*CONTENT_COLUMNS))


def resolve_article_keys(loads: DataFrame) -> DataFrame:
    """Return each loaded row's article key and whether it is a generated surrogate key."""
    keyed = loads.select(
        "row_id",
        article_key().alias("article_key"),
        col("id").isNull().alias("is_generated"),
    )
    return keyed.distinct()


def build_change_report(articles: DataFrame, loads: DataFrame) -> DataFrame:
    """Count each batch's rows by change type, as if the batches were upserted into ``articles`` in order.

    Digests are shuffled instead of content, and each id is reduced to one row per batch before comparing versions.
    """
    content_hash = digest(*CONTENT_COLUMNS).alias("digest")
    versions = loads.select(
        "batch_id", "id", "row_id", "published_date", content_hash
    ).distinct()
    per_batch = versions.groupBy("batch_id", "id").agg(
        count("*").alias("n_rows"),
        F.max(struct("published_date", "row_id", "digest")).alias("winner"),
    )
    history = per_batch.select(
        "batch_id", "id", "n_rows", "winner.published_date", "winner.digest"
    ).unionByName(
        articles.select("id", "published_date", content_hash), allowMissingColumns=True
    )
    history_window = Window.partitionBy("id").orderBy(asc_nulls_first("batch_id"))
    changes = history.withColumns(
        {
            "old_digest": lag("digest").over(history_window),
            "old_month": lag(month_start()).over(history_window),
        }
    ).filter(col("batch_id").isNotNull())

    has_id = col("id").isNotNull()
    is_updated = has_id & (col("digest") != col("old_digest"))
    return changes.groupBy("batch_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(has_id, 0).otherwise(col("n_rows"))).alias("n_keyless"),
        F.sum(when(has_id, col("n_rows") - 1).otherwise(0)).alias("n_superseded"),
        count_if(has_id & col("old_digest").isNull()).alias("n_inserted"),
        count_if(has_id & (col("digest") == col("old_digest"))).alias("n_unchanged"),
        count_if(is_updated).alias("n_updated"),
        count_if(is_updated & ~month_start().eqNullSafe(col("old_month"))).alias(
            "n_moved"
        ),
    )
