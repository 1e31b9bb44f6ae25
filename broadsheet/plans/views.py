"""Incrementally maintained materialized views over a collection.

Each view records the collection revision it reflects. A refresh tokenizes only the articles changed since that
revision and rewrites only their month partitions. It is idempotent and gives the same result as a full rebuild.
"""

from __future__ import annotations

import hashlib
import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    trunc,
    xxhash64,
)

from broadsheet.functions.scores import idf
from broadsheet.functions.tokens import build_isin_sql, terms
from broadsheet.operators.articles import add_month_start
from broadsheet.operators.index import (
    SearchIndex,
    count_body_terms,
    index_articles,
    build_postings,
)
from broadsheet.operators.joins import fits_broadcast, partial_broadcast_join
from broadsheet.operators.retrieval import get_top_hits, scores
from broadsheet.operators.searches import SearchBatch
from broadsheet.operators.vocabulary import (
    MIN_DOC_FREQ,
    term_statistics,
    with_article_totals,
)
from broadsheet.options import DEFAULT_SIZES, Period
from broadsheet.runtime import tuned
from broadsheet.sources.collection import (
    Changes,
    Collection,
    content_version,
    read_collection,
)
from broadsheet.sources.store import Store, month_partition

# Sorting the postings for this much text uses about 150 MB of memory.
TEXT_BYTES_PER_TASK = 8 << 20
# This many stored postings use about the same amount of memory, at up to 200 bytes each.
POSTINGS_PER_TASK = 750_000
# Every refresh adds files. Compact them once the file count exceeds this multiple of what the postings need.
MAX_FILE_SURPLUS = 4


class CollectionView(ABC):
    """Base class that tracks a view's source revision. Changing ``settings`` forces a rebuild on the next refresh."""

    def __init__(self, spark: SparkSession, path: str, settings: str = "") -> None:
        self.store = Store(spark, path)
        self._settings = hashlib.sha256(settings.encode()).hexdigest()

    def rebuild(self, articles: DataFrame, **notes: object) -> None:
        """Rebuild the view from ``articles``, replacing its contents."""
        with self.store.change(**notes):
            self.store.clear()
            self._build(articles)

    def refresh(self, collection: Collection) -> None:
        """Update the view to the collection's current revision, rebuilding it if the change history is unavailable."""
        source_state = self._source(collection.identity, collection.revision)
        metadata = self.store.notes
        if source_state.items() <= metadata.items():
            return
        is_same_source = metadata.get("source") == source_state["source"]
        changes = (
            collection.changes_since(metadata["source_revision"])
            if is_same_source
            else None
        )
        if changes is None:
            self.rebuild(collection.rows(), **source_state)
        else:
            with self.store.change(**source_state):
                if changes.months:
                    self._apply(changes)

    def refresh_from(self, path: str) -> None:
        """Refresh from a collection or a plain Parquet table. Any change to a plain table triggers a full rebuild."""
        spark = self.store.spark
        collection = Collection(spark, path)
        if collection.store.version:
            self.refresh(collection)
        elif not self.reflects(path):
            self.rebuild(
                read_collection(spark, path),
                **self._source(*content_version(spark, path)),
            )

    def reflects(self, path: str) -> bool:
        """Return whether the view was last refreshed from the current version of this collection or table."""
        return (
            self._source(*content_version(self.store.spark, path)).items()
            <= self.store.notes.items()
        )

    def _source(self, identity: str, revision: int) -> dict:
        return {"source": f"{identity} {self._settings}", "source_revision": revision}

    @abstractmethod
    def _build(self, articles: DataFrame) -> None:
        """Write the view's tables from scratch."""

    @abstractmethod
    def _apply(self, changes: Changes) -> None:
        """Rewrite the table partitions affected by ``changes``."""


class StoredIndex(CollectionView):
    """A persisted inverted index: postings partitioned by month and sorted by term, plus term and corpus statistics."""

    @classmethod
    def current_for(
        cls, spark: SparkSession, path: str, collection: str
    ) -> StoredIndex:
        """Return the index at ``path``. Raises ``ValueError`` if it is stale or was not built from ``collection``."""
        index = cls(spark, path)
        if not index.reflects(collection):
            raise ValueError(
                f"the index at {path} does not reflect {collection}; refresh it first"
            )
        return index

    def open(self, words: Iterable[str] | None = None) -> SearchIndex:
        """Open the index, optionally filtered to ``words`` using Parquet predicate pushdown."""
        postings = self.store.read("postings")
        term_stats = self.store.read("terms")
        if words is not None:
            term_filter = build_isin_sql("term", set(words))
            postings = postings.filter(term_filter)
            term_stats = term_stats.filter(term_filter)
        return SearchIndex(
            postings, term_stats, self.store.notes["n_docs"], self.store.notes["avgdl"]
        )

    def postings_with_frequencies(self) -> DataFrame:
        """Return every posting with its term's document frequency, ``df``.

        Most terms occur in only one article, so they are left out of the lookup table and default to 1.
        """
        index = self.open()
        multi_doc_terms = index.term_stats.filter(col("df") > 1).select("term", "df")
        joined = partial_broadcast_join(
            index.postings, multi_doc_terms, ["term"], "df", "left"
        )
        return joined.select(
            "term",
            "id",
            "published_date",
            "tf",
            "dl",
            coalesce("df", lit(1)).alias("df"),
        )

    def term_summary(self) -> DataFrame:
        """Return per-term statistics with the corpus statistics added to each row."""
        index = self.open()
        corpus_stats = {
            "n_docs": lit(index.n_docs).cast("bigint"),
            "avgdl": lit(index.avgdl),
        }
        return index.term_stats.select(
            "term", "df", "total_tf", "last_date"
        ).withColumns(corpus_stats)

    def _build(self, articles: DataFrame) -> None:
        self._write(
            self._postings(articles).sortWithinPartitions("term"),
            months=None,
            scan_settings={},
        )

    def _apply(self, changes: Changes) -> None:
        """Rewrite the postings of the changed months while limiting sort memory per task.

        Postings are many times larger in memory than in Parquet, so a default-sized input split is too large to
        sort. A task that reads a single file preserves its order and needs no sort. When files must be compacted or
        shuffled, tasks are sized by posting count.
        """
        store, months = self.store, changes.months
        existing = store.read("postings", months)
        removed_ids = changes.removed.select("id")
        n_postings = (
            store.read("monthly_terms", months).agg(F.sum("df")).first()[0] or 1
        )
        n_tasks = math.ceil(n_postings / POSTINGS_PER_TASK)
        if fits_broadcast(removed_ids):
            unchanged = existing.join(broadcast(removed_ids), "id", "left_anti")
            needs_sort = len(existing.inputFiles()) > MAX_FILE_SURPLUS * max(
                n_tasks, len(months)
            )
        else:
            # Articles without tokens have no postings, but their ids still use memory in the join.
            n_tasks += removed_ids.count() // POSTINGS_PER_TASK
            unchanged = existing.repartition(n_tasks, "id").join(
                removed_ids.hint("shuffle_hash"), "id", "left_anti"
            )
            needs_sort = True

        added = self._postings(changes.added)
        if needs_sort:
            split_conf = {
                "spark.sql.files.minPartitionNum": str(n_tasks),
                "spark.sql.files.openCostInBytes": "64k",
            }
            self._write(
                added.unionByName(unchanged).sortWithinPartitions("term"),
                months,
                split_conf,
            )
        else:
            per_file_conf = {
                "spark.sql.files.openCostInBytes": store.spark.conf.get(
                    "spark.sql.files.maxPartitionBytes"
                )
            }
            self._write(
                added.sortWithinPartitions("term").unionByName(unchanged),
                months,
                per_file_conf,
            )

    @staticmethod
    def _postings(articles: DataFrame) -> DataFrame:
        """Build postings, range-partitioning the articles by date first to avoid shuffling the many posting rows.

        Partitions are sized by text volume so that each task can sort its postings in memory.
        """
        bodies = articles.select("id", "published_date", "body_text")
        n_bytes = bodies.agg(F.sum(octet_length("body_text"))).first()[0] or 1
        min_tasks = min(
            bodies.sparkSession.sparkContext.defaultParallelism, n_bytes >> 20
        )
        n_tasks = max(math.ceil(n_bytes / TEXT_BYTES_PER_TASK), min_tasks)
        return build_postings(
            count_body_terms(bodies.repartitionByRange(n_tasks, "published_date", "id"))
        )

    def _write(
        self,
        sorted_postings: DataFrame,
        months: list[str] | None,
        scan_settings: Mapping[str, str],
    ) -> None:
        """Write postings that are already sorted by term, then update the term and corpus statistics.

        Statistics are also stored per month because a term's latest date cannot be updated by subtraction.
        """
        store = self.store
        postings = sorted_postings.withColumn(
            "month", month_partition("published_date")
        )
        # Each task covers only a few months, so concurrent writers let Spark skip re-sorting the postings by month.
        with tuned(
            store.spark,
            {**scan_settings, "spark.sql.maxConcurrentOutputFileWriters": "48"},
        ):
            store.write_parts("postings", postings, "month", months)
        monthly_stats = (
            store.read("postings", months)
            .groupBy(trunc("published_date", "month").alias("month_start"), "term")
            .agg(
                count("*").alias("df"),
                F.sum("tf").alias("total_tf"),
                count_if("is_first").alias("n_first"),
                F.max("published_date").alias("last_date"),
            )
        )
        store.write_months("monthly_terms", monthly_stats, "month_start", months)
        sum_aggs = [F.sum(name).alias(name) for name in ("df", "total_tf", "n_first")]
        term_stats = (
            store.read("monthly_terms")
            .groupBy("term")
            .agg(*sum_aggs, F.max("last_date").alias("last_date"))
        )
        store.write("terms", term_stats.sortWithinPartitions("term"))
        n_docs, n_tokens = (
            store.read("terms").agg(F.sum("n_first"), F.sum("total_tf")).first()
        )
        store.notes.update(
            n_docs=n_docs or 0, avgdl=n_tokens / n_docs if n_docs else 0.0
        )


class TermCounts(CollectionView):
    """Monthly term statistics, used to build the vocabulary for any months without scanning the articles."""

    def __init__(
        self, spark: SparkSession, path: str, stop_words: Iterable[str]
    ) -> None:
        self._stop_words = sorted(stop_words)
        super().__init__(spark, path, settings=" ".join(self._stop_words))

    def statistics(self, period: Period | None = None) -> DataFrame:
        """Aggregate term statistics over all months, or over the months that start within ``period``."""
        counts = self._stored()
        return _sum_term_counts(
            counts.filter(period.holds("month_start")) if period else counts, "term"
        )

    def monthly_vocabularies(self) -> DataFrame:
        """Return each month's terms that meet ``MIN_DOC_FREQ``, with their ``idf``. Vocabulary size is not capped."""
        frequent_terms = self._stored().filter(col("doc_freq") >= MIN_DOC_FREQ)
        idf_column = idf(col("n_docs"), col("doc_freq")).alias("idf")
        terms_with_totals = with_article_totals(frequent_terms, ["month_start"])
        return terms_with_totals.select(
            "month_start", "term", "term_count", "doc_freq", idf_column
        )

    def _stored(self, months: list[str] | None = None) -> DataFrame:
        schema = "month_start date, term string, term_count bigint, doc_freq bigint"
        return self.store.read("counts", months, if_absent=schema)

    def _counted(self, articles: DataFrame) -> DataFrame:
        return term_statistics(
            add_month_start(articles), terms(self._stop_words), ["month_start"]
        )

    def _build(self, articles: DataFrame) -> None:
        self.store.write_months("counts", self._counted(articles), "month_start")

    def _apply(self, changes: Changes) -> None:
        negated_columns = {name: -col(name) for name in ("term_count", "doc_freq")}
        retractions = self._counted(changes.removed).withColumns(negated_columns)
        combined = (
            self._stored(changes.months)
            .unionByName(retractions)
            .unionByName(self._counted(changes.added))
        )
        updated_counts = _sum_term_counts(combined, "month_start", "term").filter(
            col("doc_freq") > 0
        )
        self.store.write_months("counts", updated_counts, "month_start", changes.months)


def _sum_term_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq")
    )


class RelatedArticlesView(CollectionView):
    """The top-ranked articles for each topic, scored with the corpus statistics captured when the view was built.

    Freezing the statistics keeps old and new scores comparable. All matches are stored, so when an update removes
    a top-ranked article, the next-highest match replaces it.
    """

    def __init__(
        self, path: str, topics: DataFrame, n_articles: int = DEFAULT_SIZES.n_articles
    ) -> None:
        self._searches = SearchBatch.of_topics(topics)
        self._n_articles = n_articles
        fingerprint = topics.agg(
            bit_xor(xxhash64("topic_id", "start_date", "end_date", "words"))
        ).first()[0]
        super().__init__(
            topics.sparkSession, path, settings=f"{fingerprint} {n_articles}"
        )

    def lists(self) -> DataFrame:
        return self.store.read("lists")

    def _build(self, articles: DataFrame) -> None:
        index = index_articles(articles, self._searches.vocabulary)
        self.store.write("term_stats", index.term_stats)
        self.store.notes.update(n_docs=index.n_docs, avgdl=index.avgdl)
        self._write(self._scored(index.postings), months=None)

    def _apply(self, changes: Changes) -> None:
        unchanged = self.store.read("matches", changes.months).join(
            changes.ids, "id", "left_anti"
        )
        added = self._scored(
            build_postings(count_body_terms(changes.added, self._searches.vocabulary))
        )
        self._write(added.unionByName(unchanged), changes.months)

    def _scored(self, postings: DataFrame) -> DataFrame:
        metadata = self.store.notes
        index = SearchIndex(
            postings,
            self.store.read("term_stats"),
            metadata["n_docs"],
            metadata["avgdl"],
        )
        return scores(index, self._searches).filter(lit(index.n_docs > 0))

    def _write(self, matches: DataFrame, months: list[str] | None) -> None:
        """Write the matches and update the rankings. Top hits are stored per month to avoid rescanning other months."""
        store = self.store
        store.write_months("matches", matches, "published_date", months)
        updated_matches = store.read("matches", months).withColumn(
            "month", month_partition("published_date")
        )
        monthly_top_hits = get_top_hits(
            updated_matches, ["topic_id", "month"], self._n_articles
        ).drop("hit_rank")
        if months is not None:
            monthly_top_hits = monthly_top_hits.unionByName(
                store.read("leaders").filter(~col("month").isin(months))
            )
        store.write("leaders", monthly_top_hits)
        top_hits = get_top_hits(store.read("leaders"), ["topic_id"], self._n_articles)
        store.write("lists", top_hits.select("topic_id", "hit_rank", "id", "score"))
