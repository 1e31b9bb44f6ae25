"""The article collection: one row per id, stored as Parquet and partitioned by publication month.

The collection is merge-on-read. A load appends only new or changed rows to an *updates* table, which reads merge with
the base table using one anti-join. Updates are compacted into the monthly partitions once they exceed a set fraction
of the base table, which bounds write amplification regardless of batch size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from broadsheet.functions.keys import digest
from broadsheet.functions.tokens import build_isin_sql
from broadsheet.operators.articles import filter_dated, decode_articles
from broadsheet.operators.joins import (
    broadcast_if_small,
    estimate_row_bytes,
    within_broadcast_limit,
)
from broadsheet.operators.loads import (
    article_key,
    version_sort_key,
    get_latest_versions,
)
from broadsheet.operators.ranking import top_n_per_group
from broadsheet.options import Period
from broadsheet.runtime import materialize
from broadsheet.schemas import (
    ARTICLE_COLUMNS,
    ARTICLE_SCHEMA,
    CONTENT_COLUMNS,
    DELIVERY_COLUMNS,
)
from broadsheet.sources.store import (
    UNDATED,
    Store,
    month_partition,
    list_month_partitions,
)

# Compact updates when they exceed this fraction of the base rows; consolidate them when they exceed the folder limit.
COMPACTION_RATIO = 0.25
MAX_UPDATE_FOLDERS = 16
# Up to this many ids are looked up with predicate pushdown, so Parquet Bloom filters can skip most rows.
MAX_FILTER_IDS = 1000
_ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

_STORED_SCHEMA = f"{ARTICLE_SCHEMA}, batch_id bigint, row_id bigint, digest string"
_NO_UPDATES = {"n_updates": 0, "update_id_bytes": 0}


@dataclass(frozen=True)
class Changes:
    """The changes to a collection since an earlier revision.

    ``removed`` and ``added`` are the old and new rows for ``ids``; ``months`` lists the affected partitions.
    """

    months: list[str]
    ids: DataFrame
    removed: DataFrame
    added: DataFrame


class Collection:
    """A named, persistent set of articles. Changes are committed atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.store = Store(spark, path, write_options=_ID_BLOOM_FILTER_OPTIONS)

    @property
    def identity(self) -> str:
        """A unique identifier for the collection that changes whenever it is overwritten."""
        return f"{self.store.path} {self.store.notes.get('generation', '')}"

    @property
    def revision(self) -> int:
        """The number of loads that have changed the collection's articles."""
        return self._count("revision")

    def rows(self, months: list[str] | None = None) -> DataFrame:
        """Return dated and undated articles with their ingestion metadata, optionally filtered to ``months``."""
        current_df = self._overlaid(
            self._read("articles", months), self._updates()
        ).drop("digest")
        return (
            current_df
            if months is None
            else current_df.filter(month_partition("published_date").isin(months))
        )

    def articles(self, period: Period | None = None) -> DataFrame:
        """Return the dated articles, optionally filtered to ``period`` with partition pruning."""
        if period is None:
            return filter_dated(self.rows()).select(*ARTICLE_COLUMNS)
        months = [
            month
            for month in self.store.folders("articles")
            if _month_overlaps_period(month, period)
        ]
        current_df = self._overlaid(self._read("articles", months), self._updates())
        return current_df.filter(period.holds()).select(*ARTICLE_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return the distinct rows quarantined for having no id."""
        return self._read("keyless").drop("digest")

    def replace(self, articles: DataFrame) -> None:
        """Overwrite the collection with ``articles``, generating missing ids and keeping the latest row per id."""
        keyed_df = _to_stored_schema(articles).withColumn("id", article_key())
        has_unique_ids = (
            keyed_df.groupBy("id").count().filter(col("count") > 1).isEmpty()
        )
        with self.store.change(generation=uuid.uuid4().hex):
            self.store.clear()
            self._write_months(
                keyed_df if has_unique_ids else get_latest_versions(keyed_df)
            )

    def upsert(
        self, batch_df: DataFrame, fold_if_due: bool = False, **metadata: Any
    ) -> None:
        """Upsert a batch by id and store ``metadata`` in the same commit.

        Rows with a ``batch_id`` never overwrite a later version, so out-of-order and replayed rows are safe.
        Rows without one replace the stored version. Rows without an id are quarantined. With ``fold_if_due``,
        a large batch is compacted directly into the base table, so views need a full rather than incremental refresh.
        """
        incoming_df = materialize(_deduplicate_deliveries(_to_stored_schema(batch_df)))
        has_id = col("id").isNotNull()
        n_keyed, n_keyless, id_bytes = incoming_df.agg(
            count("id"),
            count_if(~has_id),
            F.sum(estimate_row_bytes(incoming_df.select("id"))),
        ).first()
        keyless_df = incoming_df.filter(~has_id)
        if n_keyless and self.store.has("keyless"):
            keyless_df = materialize(keyless_df.subtract(self._read("keyless")))
            n_keyless = keyless_df.count()

        def select_ids(df: DataFrame) -> DataFrame:
            return (
                broadcast(df.select("id"))
                if within_broadcast_limit(id_bytes or 0)
                else df.select("id")
            )

        keyed_df = incoming_df.filter(has_id)
        current_df = self._overlaid(self._read("articles"), self._updates())
        if n_keyed <= MAX_FILTER_IDS:
            matched_df = current_df.filter(
                build_isin_sql(
                    "id", [row.id for row in keyed_df.select("id").collect()]
                )
            )
        else:
            matched_df = current_df.join(select_ids(keyed_df), "id", "left_semi")
        changed_ids = materialize(_find_changed_ids(keyed_df, matched_df))
        n_changed, month_pairs = changed_ids.agg(
            count("*"), collect_set("months")
        ).first()
        if self.store.version and not (n_changed or n_keyless or metadata):
            return
        with self.store.change(
            generation=self.store.notes.get("generation", uuid.uuid4().hex), **metadata
        ):
            if n_keyless:
                self.store.append("keyless", keyless_df)
            if n_changed:
                increments = {
                    "revision": 1,
                    "n_updates": n_changed,
                    "update_id_bytes": id_bytes,
                }
                self.store.notes.update(
                    {
                        name: self._count(name) + delta
                        for name, delta in increments.items()
                    }
                )
                self.store.notes["stale_months"] = sorted(
                    set(self._stale_months).union(*month_pairs)
                )
                # Skip the semi-join and its broadcast or shuffle if every row is new or changed, as in an initial load.
                changed_df = (
                    keyed_df
                    if n_changed == n_keyed
                    else keyed_df.join(select_ids(changed_ids), "id", "left_semi")
                )
                updates_df = changed_df.withColumn("revision", lit(self.revision))
                if not self.store.version or (fold_if_due and self._is_fold_due):
                    self._fold(self._updates().unionByName(updates_df))
                else:
                    self.store.append("updates", updates_df.hint("rebalance"))

    def compact(self, only_if_due: bool = False) -> None:
        """Compact updates into the base table without changing any article. Refresh views first to avoid a rebuild.

        With ``only_if_due``, updates within the compaction threshold stay in the updates table and are only
        consolidated once they span more than ``MAX_UPDATE_FOLDERS`` folders.
        """
        if self._is_fold_due or (self._count("n_updates") and not only_if_due):
            with self.store.change():
                self._fold(self._updates())
        elif len(self.store.folders("updates")) > MAX_UPDATE_FOLDERS:
            with self.store.change():
                self.store.write("updates", self._updates().hint("rebalance"))

    def changes_since(self, revision: int) -> Changes | None:
        """Return the content changes since ``revision``, or ``None`` if later updates have already been compacted."""
        if revision < self._count("folded_revision"):
            return None
        updates_df = self._updates()
        is_newer = col("revision") > revision
        after_df = self._latest(updates_df.filter(is_newer))
        snapshot_df = self._overlaid(
            self._read("articles", self._stale_months), updates_df.filter(~is_newer)
        )
        before_df = materialize(
            snapshot_df.join(self._ids(after_df), "id", "left_semi")
        )
        changed_ids = broadcast_if_small(
            materialize(
                after_df.join(before_df, ["id", "digest"], "left_anti").select("id")
            )
        )
        removed, added = (
            df.join(changed_ids, "id", "left_semi").select(*ARTICLE_COLUMNS)
            for df in (before_df, after_df)
        )
        return Changes(
            list_month_partitions(removed.union(added), "published_date"),
            changed_ids,
            removed,
            added,
        )

    @property
    def _stale_months(self) -> list[str]:
        """The month partitions affected by pending updates, including those that articles move out of."""
        return self.store.notes.get("stale_months", [])

    @property
    def _is_fold_due(self) -> bool:
        return self._count("n_updates") > COMPACTION_RATIO * self._count("n_folded")

    def _count(self, name: str) -> int:
        return self.store.notes.get(name, 0)

    def _read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.store.read(table, partitions, if_absent=_STORED_SCHEMA)

    def _updates(self) -> DataFrame:
        return self.store.read("updates", if_absent=f"{_STORED_SCHEMA}, revision int")

    def _ids(self, updates_df: DataFrame) -> DataFrame:
        ids = updates_df.select("id")
        return (
            broadcast(ids)
            if within_broadcast_limit(self._count("update_id_bytes"))
            else ids
        )

    def _latest(self, updates_df: DataFrame) -> DataFrame:
        if self.revision > self._count("folded_revision") + 1:
            updates_df = top_n_per_group(
                updates_df, ["id"], [desc("revision")], 1, "_rank"
            )
        return updates_df.drop("revision", "_rank")

    def _overlaid(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        if not self._count("n_updates"):
            return base_df
        return base_df.join(self._ids(updates_df), "id", "left_anti").unionByName(
            self._latest(updates_df)
        )

    def _fold(self, updates_df: DataFrame) -> None:
        self._write_months(
            self._overlaid(self._read("articles", self._stale_months), updates_df),
            self._stale_months,
        )
        self.store.drop("updates")
        self.store.notes.update(
            _NO_UPDATES, folded_revision=self.revision, stale_months=[]
        )

    def _write_months(self, df: DataFrame, months: list[str] | None = None) -> None:
        self.store.write_months(
            "articles", df, "published_date", months, sort_by=["published_date"]
        )
        self.store.notes["n_folded"] = self._read("articles").count()


def content_version(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return a collection's identity and revision. Plain tables are fingerprinted by file path, size and mtime."""
    collection = Collection(spark, path)
    if collection.store.version:
        return collection.identity, collection.revision
    files_df = spark.read.format("binaryFile").load(str(path))
    fingerprint = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{collection.identity}{fingerprint}", 0


def read_collection(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Read articles from a collection or plain Parquet table. Undated ones are included unless ``period`` is given.

    Fails if there is no data at ``path`` or an article column is missing.
    """
    collection = Collection(spark, path)
    if collection.store.version:
        return (
            collection.articles(period)
            if period
            else collection.rows().select(*ARTICLE_COLUMNS)
        )
    articles = decode_articles(spark.read.parquet(str(path))).select(*ARTICLE_COLUMNS)
    return articles.filter(period.holds()) if period else articles


def _to_stored_schema(articles: DataFrame) -> DataFrame:
    delivery_cols = [
        (col(name) if name in articles.columns else lit(None))
        .cast("bigint")
        .alias(name)
        for name in DELIVERY_COLUMNS
    ]
    return decode_articles(articles).select(
        *ARTICLE_COLUMNS, *delivery_cols, digest(*CONTENT_COLUMNS).alias("digest")
    )


def _deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Keep the latest row per id and each distinct row with a null id, in a single pass."""
    dedup_key = struct(
        "id", when(col("id").isNull(), struct("digest", *DELIVERY_COLUMNS))
    )
    return get_latest_versions(df.withColumn("id", dedup_key)).withColumn(
        "id", col("id.id")
    )


def _find_changed_ids(incoming_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the ids to insert or update, with their new and old ``months``, without reading text columns."""
    before_df = current_df.select(
        "id",
        month_partition("published_date").alias("old_month"),
        version_sort_key().alias("old_order"),
        col("digest").alias("old_digest"),
    )
    is_newer = version_sort_key() > col("old_order")
    content_changed = col("digest") != col("old_digest")
    should_update = when(col("batch_id").isNull(), content_changed).otherwise(is_newer)
    changed_df = incoming_df.join(before_df, "id", "left").filter(
        col("old_month").isNull() | should_update
    )
    return changed_df.select(
        "id",
        array_compact(array(month_partition("published_date"), "old_month")).alias(
            "months"
        ),
    )


def _month_overlaps_period(month: str, period: Period) -> bool:
    return (
        month != UNDATED
        and period.start.replace(day=1).isoformat()
        <= f"{month}-01"
        < period.end.isoformat()
    )
