"""Tokenise text, and filter and count the tokens within each row, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    call_function,
    coalesce,
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
)

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def tokens(text: Column | str = "body_text") -> Column:
    """Lowercase the text and split on ASCII whitespace, preserving order and duplicates. Null input returns null."""
    return array_remove(split(regexp_replace(lower(text), r"[\t-\r]", " "), " "), "")


def pieces(text: Column | str = "body_text") -> Column:
    """Tokenise like ``tokens``, but emit an empty token for each extra whitespace character before the last token.

    An empty string yields one empty token, and a whitespace-only string yields none.
    """
    trimmed = rtrim(lower(text), lit(ASCII_WHITE_SPACE))
    return when(regexp_like(text, lit(r"\A\s++\z")), array()).otherwise(
        split(trimmed, r"\s")
    )


def terms(
    stop_words: Collection[str],
    text: Column | str = "body_text",
    keep_empty: bool = False,
) -> Column:
    """Tokenise text for topic modelling and remove stop words. ``keep_empty`` retains empty tokens."""
    return remove_stop_words(pieces(text) if keep_empty else tokens(text), stop_words)


def remove_stop_words(words: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving order and duplicates. ``stop_words`` is lowercased before matching."""
    is_stop_word = build_isin_sql("word", {word.lower() for word in stop_words})
    return call_function("filter", words, expr(f"word -> NOT ({is_stop_word})"))


def filter_words(words: Column, allowed_words: Collection[str] | None) -> Column:
    """Keep only ``allowed_words``, preserving order and duplicates. ``None`` disables the filter."""
    if allowed_words is None:
        return words
    return call_function(
        "filter", words, expr(f"word -> {build_isin_sql('word', allowed_words)}")
    )


def build_isin_sql(column: str, words: Collection[str]) -> str:
    """Build the SQL equivalent of ``Column.isin``, which needs one JVM call instead of several per word.

    Words with non-alphanumeric characters are hex-encoded to prevent SQL injection.
    """
    literals = [
        f"'{word}'" if word.isalnum() else f"string(X'{word.encode().hex()}')"
        for word in sorted(words)
    ]
    return f"{column} IN ({', '.join(literals)})" if literals else "false"


def term_counts(words: Column) -> Column:
    """Count each distinct word, returning ``array<struct<term, tf>>`` in code-point order."""

    def run_length_encode(sorted_words: Column) -> Column:
        def mark_run_end(word: Column, index: Column) -> Column:
            return when(~word.eqNullSafe(get(sorted_words, index + 1)), index)

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, run_index: Column) -> Column:
                previous_end = coalesce(get(run_ends, run_index - 1), lit(-1))
                return struct(
                    get(sorted_words, end).alias("term"),
                    (end - previous_end).alias("tf"),
                )

            return transform(run_ends, encode_run)

        return _evaluate_once(
            array_compact(transform(sorted_words, mark_run_end)), encode_runs
        )

    return _evaluate_once(sort_array(words), run_length_encode)


def build_bigrams(words: Column, stop_words: Collection[str]) -> Column:
    """Build space-separated bigrams from adjacent words, skipping any that contain a stop word."""
    is_stop_word = build_isin_sql("word", {word.lower() for word in stop_words})
    masked = call_function(
        "transform", words, expr(f"word -> IF({is_stop_word}, NULL, word)")
    )

    def concat_adjacent(unigrams: Column) -> Column:
        return transform(
            unigrams,
            lambda word, index: concat(word, lit(" "), get(unigrams, index + 1)),
        )

    return array_compact(_evaluate_once(masked, concat_adjacent))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    If referenced directly inside a lambda, it would be re-evaluated for every array element.
    """
    return get(transform(array(value), lambda bound_value: func(bound_value)), 0)
