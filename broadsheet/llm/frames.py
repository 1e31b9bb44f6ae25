"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)

from broadsheet.operators.joins import lookup_join
from broadsheet.runtime import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def nest_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def drop_nested_text(nested_df: DataFrame) -> DataFrame:
    return nested_df.withColumn("row", col("row").dropFields("text"))


def unnest_columns(nested_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``nest_columns`` and append ``result_cols``, replacing any with the same name."""
    names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    # Compute the results first: in a single projection, a restored column could shadow a same-named working column.
    result_df = nested_df.select(
        "row", *(column.alias(f"result_{name}") for name, column in result_cols.items())
    )
    original_cols = [col("row").getField(name).alias(name) for name in names]
    return result_df.select(
        *original_cols, *(col(f"result_{name}").alias(name) for name in result_cols)
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its ``text_id``, ``digest``, ``n_bytes``, ``n_copies`` and minimum ``doc_id``.

    Duplicates are aggregated map-side before the shuffle, so heavily duplicated texts do not cause skew.
    """
    distinct_texts = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min(col("doc_id").cast("bigint")).alias("doc_id"),
        count("*").alias("n_copies"),
    )
    metadata_cols = {
        "text_id": monotonically_increasing_id(),
        "digest": digest(col("text")),
        "n_bytes": octet_length("text").cast("bigint"),
    }
    return stored(distinct_texts.withColumns(metadata_cols), "texts")


def join_by_text(
    docs: DataFrame, lookup_df: DataFrame, keep_text: bool = True
) -> DataFrame:
    """Nest ``docs`` and left join ``lookup_df`` on the text's ``digest``, salting the join key by ``n_copies``."""
    nested_df = nest_columns(docs, digest=digest(text_or_empty()))
    nested_df = nested_df if keep_text else drop_nested_text(nested_df)
    return lookup_join(
        nested_df, lookup_df, ["digest"], "left", small=False, demand="n_copies"
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning their ``text`` and binary ``label``.

    Null ids and labels are ignored. Duplicate ids resolve to their maximum label and maximum text.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("boolean")).cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
