"""Cluster articles into stories by shared keywords and nearby publication dates."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lag,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from broadsheet.operators.components import connected_components, relabel
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.vocabulary import tfidf, top_keywords
from broadsheet.options import DEFAULT_SIZES
from broadsheet.runtime import materialize

_TERM_PAIR_COLUMNS = ["first_term", "second_term"]


def cluster_stories(
    articles: DataFrame,
    stop_words: Collection[str],
    n_keywords: int = DEFAULT_SIZES.n_words,
    max_gap_days: int = 3,
) -> DataFrame:
    """Assign linked articles to stories. A link needs two shared keywords and dates at most ``max_gap_days`` apart.

    Article pairs are never generated. Instead, the articles for each keyword pair are sessionized by date, and
    sessions that share an article are merged into connected components. The cost is linear regardless of story size.
    """
    keywords = top_keywords(
        tfidf(articles, stop_words, keep=["id", "published_date"]), n_keywords
    )
    tagged = keywords.groupBy("id", "published_date").agg(
        sort_array(collect_list("term_id")).alias("keywords")
    )
    tagged = materialize(tagged.withColumn("article", monotonically_increasing_id()))

    sessions = materialize(
        _sessionize_articles(tagged, max_gap_days)
        .groupBy("article")
        .agg(collect_set("run").alias("runs"))
    )
    labels = connected_components(
        sessions.select(array_min("runs").alias("a"), explode("runs").alias("b"))
    )
    labelled = relabel(
        sessions.select("article", array_min("runs").alias("component")), labels
    )
    members = materialize(labelled.join(tagged.drop("keywords"), "article"))

    story_stats = members.groupBy("component").agg(
        F.min("id").alias("story_id"),
        count("*").alias("n_articles"),
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
    )
    enriched = lookup_join(
        members, materialize(story_stats), ["component"], demand="n_articles"
    )
    return enriched.select("id", "story_id", "n_articles", "first_date", "last_date")


def _sessionize_articles(tagged: DataFrame, max_gap_days: int) -> DataFrame:
    """Map each ``article`` to its sessions of two or more articles. ``run`` is the session's lowest ``article``."""
    first_terms = tagged.select(
        "*", posexplode("keywords").alias("place", "first_term")
    )
    later_terms = F.slice("keywords", col("place") + 2, size("keywords"))
    pairs = first_terms.select(
        "article",
        "published_date",
        "first_term",
        explode(later_terms).alias("second_term"),
    )
    daily_counts = pairs.groupBy(*_TERM_PAIR_COLUMNS, "published_date").agg(
        count("*").alias("n"), F.min("article").alias("leader")
    )

    # There is one row per keyword pair and day, so window partition size is bounded by the number of days.
    date_window = Window.partitionBy(*_TERM_PAIR_COLUMNS).orderBy("published_date")
    is_new_session = (
        datediff("published_date", lag("published_date").over(date_window))
        > max_gap_days
    )
    numbered = daily_counts.withColumn("opens_run", is_new_session).withColumn(
        "run_no", count_if("opens_run").over(date_window)
    )
    session_window = Window.partitionBy(*_TERM_PAIR_COLUMNS, "run_no")
    sessions = numbered.withColumns(
        {
            "run": F.min("leader").over(session_window),
            "size": F.sum("n").over(session_window),
        }
    )
    shared_sessions = materialize(
        sessions.filter(col("size") > 1).select(
            *_TERM_PAIR_COLUMNS, "published_date", "n", "run"
        )
    )
    return lookup_join(
        pairs, shared_sessions, [*_TERM_PAIR_COLUMNS, "published_date"], demand="n"
    ).select("article", "run")
