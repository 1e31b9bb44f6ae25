"""Build search batches from date-ranged topics or free text, and match them against articles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    explode_outer,
    get,
    length,
    lit,
    lower,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unix_date,
    zip_with,
)

from broadsheet.functions.scores import is_finite
from broadsheet.functions.tokens import filter_words, tokens
from broadsheet.operators.joins import (
    lookup_join,
    estimate_row_bytes,
    within_broadcast_limit,
)

# Up to this many query terms are also inlined as a literal filter, which drops other tokens before any join.
MAX_FILTER_WORDS = 20_000
STREAM_SALTS = 32


@dataclass(frozen=True, eq=False)
class SearchBatch:
    """A batch of searches evaluated in a single pass over the articles.

    ``terms`` has one row per search (identified by the ``key`` column) and distinct word: ``term``, ``boost``, the
    search's ordered ``words``, and its ``first_day`` and ``last_day``, where null means unbounded. ``vocabulary``
    holds every term of a batch small enough to broadcast. It is ``None`` for larger batches, which use a shuffle
    join. ``in_span`` is a literal predicate on ``published_date`` that covers every hit, so scans can prune by date.
    """

    key: str
    terms: DataFrame
    vocabulary: frozenset[str] | None
    n_terms: int
    in_span: Column

    @classmethod
    def of_topics(cls, topics: DataFrame, end_inclusive: bool = True) -> SearchBatch:
        """Build a batch matching any of each topic's words within its date range. Weights are ignored."""
        return cls._measured(
            "topic_id", _explode_terms(build_topic_ranges(topics, end_inclusive))
        )

    @classmethod
    def of_weighted_topics(cls, topics: DataFrame) -> SearchBatch:
        """Like ``of_topics``, but keep only positively weighted words and boost each by its normalized weight."""
        pairs = F.filter(weighted_words(), lambda pair: pair["weight"] > 0)
        weighted = topics.withColumn("pairs", pairs).withColumns(
            {"words": col("pairs.word"), "heaviest": array_max("pairs.weight")}
        )

        def sum_scaled_weights(word_weights: Column) -> Column:
            return aggregate(
                word_weights,
                lit(0.0),
                lambda acc, pair: acc + pair["weight"] / col("heaviest"),
            )

        term_weights = F.filter(
            "pairs", lambda pair: lower(pair["word"]) == col("term")
        )
        terms = _explode_terms(build_topic_ranges(weighted, keep=["pairs", "heaviest"]))
        boosted = terms.withColumn(
            "boost", sum_scaled_weights(term_weights) / sum_scaled_weights(col("pairs"))
        )
        return cls._measured("topic_id", boosted.drop("pairs", "heaviest"))

    @classmethod
    def of_texts(cls, requests: DataFrame) -> SearchBatch:
        """Build a batch matching any word in each request's ``query_text``. Query operators are not supported."""
        words = sort_array(array_distinct(tokens("query_text"))).alias("words")
        return cls._measured(
            "search_id",
            _explode_terms(requests.select("search_id", words, *_day_bounds())),
        )

    @classmethod
    def of_phrases(cls, requests: DataFrame) -> SearchBatch:
        """Build a batch matching each request's ``query_text`` as a phrase, with its longest word as the join key."""
        phrases = requests.select(
            "search_id", tokens("query_text").alias("words"), *_day_bounds()
        )
        longest = array_max(
            transform("words", lambda word: struct(length(word), word.alias("word")))
        )
        return cls._measured(
            "search_id",
            phrases.withColumn("term", longest["word"]).dropna(subset="term"),
        )

    @classmethod
    def _measured(cls, key: str, terms: DataFrame) -> SearchBatch:
        date_col = col("published_date")
        date_bounds = unix_date("first_day"), unix_date("last_day")
        term_rows = (
            terms.select("term", estimate_row_bytes(terms), *date_bounds)
            .limit(MAX_FILTER_WORDS + 1)
            .collect()
        )
        words, row_sizes, first_days, last_days = (
            [row[i] for row in term_rows] for i in range(4)
        )
        if len(term_rows) > MAX_FILTER_WORDS or not within_broadcast_limit(
            sum(row_sizes)
        ):
            return cls(key, terms, None, len(term_rows), date_col.isNotNull())
        date_filter = date_col.isNotNull()
        if term_rows and None not in first_days:
            date_filter &= date_col >= date_from_unix_date(lit(min(first_days)))
        if term_rows and None not in last_days:
            date_filter &= date_col <= date_from_unix_date(lit(max(last_days)))
        return cls(key, terms, frozenset(words), len(term_rows), date_filter)

    @property
    def is_small(self) -> bool:
        return self.vocabulary is not None

    def pair(
        self, postings: DataFrame, terms: DataFrame | None = None, any_day: bool = False
    ) -> DataFrame:
        """Join postings to searches on ``term`` and, unless ``any_day`` is set, on the ``published_date`` range."""
        terms = self.terms if terms is None else terms
        postings = postings if any_day else postings.filter(self.in_span)
        if postings.isStreaming and not self.is_small:
            # Hot keys cannot be detected up front on a stream, so salt every term.
            salted = postings.withColumn("_salt", spark_partition_id() % STREAM_SALTS)
            replicated = terms.withColumn(
                "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
            )
            joined = salted.join(replicated, ["term", "_salt"]).drop("_salt")
        else:
            joined = lookup_join(postings, terms, ["term"], small=self.is_small)
        date_col = col("published_date")
        in_date_range = date_col.between(
            coalesce("first_day", date_col), coalesce("last_day", date_col)
        )
        return joined if any_day else joined.filter(in_date_range)

    def matches(
        self,
        articles: DataFrame,
        keep: Sequence[str] = (),
        words: Column | None = None,
        any_day: bool = False,
    ) -> DataFrame:
        """Return one row per search and matching article, with ordered ``matched_words`` and the ``keep`` columns.

        The join yields one row per shared word, so it is deduplicated by keeping the row for the first matched word.
        This needs no aggregation, which avoids both shuffling the articles and holding streaming state.
        """
        filtered_words = filter_words(
            tokens() if words is None else words, self.vocabulary
        )
        # If the array were nullable, Spark would add a null check to the scan and tokenise every body twice.
        distinct_words = coalesce(array_distinct(filtered_words), array())
        article_words = articles.select(
            *dict.fromkeys([*keep, "published_date"]), distinct_words.alias("held")
        )
        joined = self.pair(
            article_words.withColumn("term", explode_outer("held")), any_day=any_day
        )
        matched = joined.withColumn("matched_words", array_intersect("words", "held"))
        return matched.filter(col("term") == get("matched_words", 0)).select(
            self.key, *keep, "matched_words"
        )


def weighted_words() -> Column:
    """Zip a topic's words with their weights, dropping pairs with a null value or a non-finite weight."""
    pairs = zip_with(
        "words",
        "weights",
        lambda word, weight: struct(word.alias("word"), weight.alias("weight")),
    )
    return F.filter(
        pairs, lambda pair: pair["word"].isNotNull() & is_finite(pair["weight"])
    )


def build_topic_ranges(
    topics: DataFrame, end_inclusive: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each topic's sorted, distinct, lower-cased ``words`` and its date range (``first_day``, ``last_day``)."""
    words = sort_array(
        array_distinct(transform(array_compact("words"), lambda word: lower(word)))
    )
    return topics.select(
        "topic_id", words.alias("words"), *_day_bounds(end_inclusive), *keep
    )


def _day_bounds(end_inclusive: bool = True) -> list[Column]:
    last_day = col("end_date") if end_inclusive else date_sub("end_date", 1)
    return [col("start_date").alias("first_day"), last_day.alias("last_day")]


def _explode_terms(searches: DataFrame) -> DataFrame:
    return searches.select("*", explode("words").alias("term"), lit(1.0).alias("boost"))
