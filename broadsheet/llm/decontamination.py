"""Detect benchmark contamination in a corpus using latent semantic indexing (LSI).

1. Split documents and benchmark items into overlapping passages, weighted by TF-IDF with corpus-wide frequencies.
   The vocabulary is limited to benchmark terms, since no other term can make a passage more similar to an item.
2. Fit a latent space with randomised SVD (Halko, Martinsson and Tropp, 2011). Spark computes the Gram matrix of all
   distinct passages and its matrix products; only the small factorisations run on the driver.
3. Embed every corpus passage and compare it with the benchmark passages by cosine similarity.
4. Verify candidates by their longest common subsequence with the item and by the presence of its answer.
   A long exact n-gram match with an item counts as a leak on its own, and is found by hash lookup in the same pass.

Large benchmarks are split into blocks of bounded size, each with its own latent space. Blocks in the same batch share
the corpus scans that compute frequencies and collect training texts, and all blocks share a single search scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from broadsheet.llm.frames import stored, text_or_empty, unnest_columns, nest_columns
from broadsheet.llm.kernels import latent, leaks
from broadsheet.llm.kernels.arrays import sizes_to_bounds, concat_ranges
from broadsheet.llm.kernels.leaks import LeakCriteria, BenchmarkIndex
from broadsheet.llm.kernels.tokens import terms

RANK = 192
BLOCK_BYTES = 256 << 10
BLOCKS_PER_WAVE = 64
OVERSAMPLING = 16
POWER_ITERATIONS = 2
FIT_TASKS = 8
# Total weight of benchmark passages relative to corpus passages in the fit, so the latent space separates the items.
ITEM_WEIGHT = 4.0
# If an item has no explicit answer, this trailing fraction of its terms is treated as the answer.
ANSWER_SHARE = 0.25
DEFAULT_CRITERIA = LeakCriteria()

LEAKS = from_arrow_type(pa.list_(leaks.LEAK_TYPE))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = DEFAULT_CRITERIA,
    rank: int = RANK,
    max_fit_passages: int | None = None,
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id``, ``cosine``, ``overlap`` and ``has_answer`` of each leaked item.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally an ``answer``. Case and punctuation are
    ignored. All passages are counted and searched. The latent space is fitted on all distinct passages, or on a
    sample of at most ``max_fit_passages`` if set.

    Null or empty texts and items never match. Each row is evaluated on its own text, regardless of ids or duplicates.
    An existing ``leaks`` column is overwritten. Empty input returns an empty DataFrame.
    """
    texts = docs.select(text_or_empty().alias("text"))
    answer = text_or_empty("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"),
        text_or_empty().alias("text"),
        answer.alias("answer"),
    )
    leak_columns = [
        _build_leaks_column(
            docs.sparkSession.sparkContext.broadcast(index._asdict()), criteria
        )
        for batch in _batch_benchmark_items(items)
        for index in build_indexes(texts, batch, rank, max_fit_passages)
    ]
    return docs.withColumn(
        "leaks", array_sort(concat(array().cast(LEAKS), *leak_columns))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks`` and return the rest unchanged."""
    return unnest_columns(
        find_leaks(nest_columns(docs, text=col("text")), benchmark, criteria).where(
            size("leaks") == 0
        )
    )


def build_indexes(
    texts: DataFrame, batch: pa.Table, rank: int, max_fit_passages: int | None
) -> Iterator[BenchmarkIndex]:
    """Yield an index for each ``block`` of items with at least one term, using two scans of the corpus ``texts``."""
    blocks = [
        batch.filter(pc.equal(batch["block"], block_id))
        for block_id in batch["block"].unique()
    ]
    blocks = [block for block in blocks if len(terms(block["text"]).hashes)]
    if not blocks:
        return
    vocabulary = _build_vocabulary(batch)
    partial_counts = texts.mapInArrow(
        partial(latent.count_passages, vocabulary=vocabulary), latent.COUNT_SCHEMA
    )
    counts = np.zeros(len(vocabulary) + 1)
    for column, n_passages in (
        partial_counts.groupBy("column").sum("n_passages").collect()
    ):
        counts[column] = n_passages
    idf = np.append(0, 1 + np.log((1 + counts[0]) / (1 + counts[1:]))).astype(
        np.float32
    )

    if max_fit_passages is not None:
        # Sample by text hash so heavily duplicated texts cannot dominate the sample.
        texts = texts.where(
            pmod(xxhash64("text"), lit(2**62)) / 2**62 * float(counts[0])
            <= max_fit_passages
        )
    if len(blocks) > 1:
        texts = stored(texts.distinct(), "fitted-texts")
    for block in blocks:
        block_vocab = _build_vocabulary(block)
        yield _fit_index(
            block,
            block_vocab,
            idf[np.append(0, 1 + vocabulary.searchsorted(block_vocab))],
            texts,
            rank,
            max_fit_passages,
        )


def _batch_benchmark_items(items: DataFrame) -> Iterator[pa.Table]:
    """Hash-partition items by ``block`` and yield them, deduplicated, in batches of ``BLOCKS_PER_WAVE`` blocks."""
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length(concat("text", "answer")))).first()[0] or 0)
        / BLOCK_BYTES
    )
    partitioned_items = items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
    )
    for first_block in range(0, n_blocks, BLOCKS_PER_WAVE):
        batch = partitioned_items.where(
            col("block").between(first_block, first_block + BLOCKS_PER_WAVE - 1)
        )
        yield batch.distinct().toArrow().sort_by("text")


def _build_vocabulary(items: pa.Table) -> np.ndarray:
    return np.unique(
        np.concatenate([terms(items[name]).hashes for name in ("text", "answer")])
    )


def _fit_index(
    block: pa.Table,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    texts: DataFrame,
    rank: int,
    max_fit_passages: int | None,
) -> BenchmarkIndex:
    items, answers = (
        latent.extract_passages(block[name], vocabulary) for name in ("text", "answer")
    )
    # Deduplicate passages so heavily duplicated texts do not bias the latent space.
    passages = texts.mapInArrow(
        partial(latent.list_passages, vocabulary=vocabulary), "passage binary"
    ).distinct()
    if max_fit_passages is not None:
        passages = (
            passages.orderBy(xxhash64("passage"))
            .limit(max_fit_passages)
            .repartition(FIT_TASKS)
        )
    term_vectors = idf[:, None] * randomised_svd(passages, items.rows(), idf, rank)[1]

    sizes = np.diff(items.bounds)
    question_sizes = np.where(
        np.diff(answers.bounds) > 0,
        sizes,
        sizes - np.ceil(ANSWER_SHARE * sizes).astype(int),
    )
    questions = latent.split_into_passages(
        items.columns[concat_ranges(items.bounds[:-1], question_sizes)],
        sizes_to_bounds(question_sizes),
    )
    queries = np.concatenate(
        [
            rows
            for source in (items, questions)
            for _, rows in latent.embed(source, term_vectors)
        ]
    )
    # A question passage duplicates the item's passage unless removing the answer truncated it.
    is_truncated = question_sizes[questions.owners] < np.minimum(
        questions.offsets + 2 * latent.STRIDE, sizes[questions.owners]
    )
    query_mask = np.append(np.ones(len(items.owners), dtype=bool), is_truncated)

    item_indices = range(len(block))
    return BenchmarkIndex(
        vocabulary,
        idf,
        term_vectors,
        queries=queries[query_mask],
        query_items=np.append(items.owners, questions.owners)[query_mask],
        query_sizes=np.append(sizes[items.owners], question_sizes[questions.owners])[
            query_mask
        ],
        item_ids=block["item_id"].to_pylist(),
        items=[items.text(i).tolist() for i in item_indices],
        questions=[questions.text(i).tolist() for i in item_indices],
        answers=[
            _get_answer_terms(items.text(i), answers.text(i)) for i in item_indices
        ],
    )


def randomised_svd(
    passages: DataFrame, item_rows: np.ndarray, idf: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of the stacked corpus and benchmark passages.

    ``passages`` is read once. Corpus rows are scaled to a total weight of 1, and ``item_rows`` to ``ITEM_WEIGHT``.
    """

    def merge_partial_bands(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return latent.sum_bands(batches, len(idf))

    bands = passages.mapInArrow(
        partial(latent.gram_bands, idf=idf, n_dense=latent.DENSE_TERMS),
        latent.GRAM_SCHEMA,
    )
    gram = stored(
        bands.groupBy("band").applyInArrow(merge_partial_bands, latent.GRAM_SCHEMA),
        "gram",
    )
    sc = gram.sparkSession.sparkContext
    n_passages = gram.agg(F.sum("n_passages")).first()[0] or 1

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        basis_bc = sc.broadcast(basis)
        parts = gram.coalesce(FIT_TASKS).mapInArrow(
            partial(latent.partial_product, shared=basis_bc), "product binary"
        )
        product = (
            ITEM_WEIGHT / len(item_rows) * latent.gram_product(item_rows, idf, basis)
        )
        for part in parts.collect():
            product += (
                np.frombuffer(part.product, dtype=np.float32).reshape(basis.shape)
                / n_passages
            )
        basis_bc.unpersist()
        return product

    product = multiply_by_gram(
        np.random.default_rng(0).standard_normal(
            (len(idf), rank + OVERSAMPLING), dtype=np.float32
        )
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.ascontiguousarray(np.linalg.qr(product).Q)
        product = multiply_by_gram(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    return (
        np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0)),
        basis @ eigenvectors[:, ::-1][:, :rank],
    )


def _get_answer_terms(item: np.ndarray, answer: np.ndarray) -> np.ndarray:
    return np.unique(
        answer if len(answer) else item[-math.ceil(ANSWER_SHARE * len(item)) :]
    )


def _build_leaks_column(index_bc, criteria: LeakCriteria) -> Column:
    @arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        return leaks.find_leaks(texts, BenchmarkIndex(**index_bc.value), criteria)

    return search.asNondeterministic()(text_or_empty())
